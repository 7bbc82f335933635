"""Readers and writers for input tables, CSV files, Parquet stores and catalog tables."""
