"""Readers and writers: declared table schemas, Parquet scans and CSV staging."""
