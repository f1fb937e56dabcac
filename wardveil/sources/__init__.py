"""Readers and writers for Parquet stores, scratch space, CSV files and SQL databases."""
