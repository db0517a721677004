"""Readers and writers for Parquet tables, raw CSV files, prediction files and upserted tables."""
