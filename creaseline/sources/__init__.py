"""Readers and writers for CSV files, Parquet exports, stored tables and shared scratch space."""
