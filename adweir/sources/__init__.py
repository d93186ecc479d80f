"""Readers for HTTP endpoints, databases, watched folders and message topics."""
