"""Ingest of raw event lines and the continuous (Structured Streaming) jobs."""
