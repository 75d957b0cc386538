"""Readers and writers: Parquet tables, JSON Lines files and the raw collector feed."""
