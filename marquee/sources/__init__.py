"""Readers and writers: parquet tables, JSON records, CSV folders and SQL tables."""
