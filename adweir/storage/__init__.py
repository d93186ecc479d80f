"""Parquet sinks that stay consistent when a job is retried or interrupted."""
