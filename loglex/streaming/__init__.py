"""Structured Streaming versions of the running reports and of the log ingest."""
