"""Ingestion and table maintenance jobs."""
