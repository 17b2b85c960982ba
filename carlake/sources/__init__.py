"""Readers and writers: CSV dialects, Parquet tables, catalog tables, file sizes."""
