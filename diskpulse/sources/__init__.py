"""Readers and writers: Parquet tables, headed CSV files and message topics."""
