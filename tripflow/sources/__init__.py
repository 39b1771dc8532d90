"""Readers: Parquet tables, headered CSV files, text folders and remote files."""
