"""Readers and writers for sales data: Parquet tables, CSV files, raw lines and keyed tables."""
