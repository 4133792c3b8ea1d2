"""Readers and writers: Parquet tables, CSV files and raw CSV upload lines."""
