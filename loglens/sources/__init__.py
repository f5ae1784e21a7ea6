"""Readers and writers for CSV, Parquet, delivered files, JSON documents and stored tables."""
