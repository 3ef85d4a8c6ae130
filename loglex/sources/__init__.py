"""Readers and writers: parquet tables, plain text lines and tab-separated reports."""
