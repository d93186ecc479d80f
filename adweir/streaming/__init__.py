"""Streaming jobs that keep state between micro-batches."""
