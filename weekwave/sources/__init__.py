"""Readers and writers: Parquet tables, wide CSV, text lines and upserted tables."""
