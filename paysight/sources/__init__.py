"""Readers and writers: parquet tables, headed CSV folders, uploaded lines."""
