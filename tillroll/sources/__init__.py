"""Scans and sinks: typed CSV, Parquet folders and managed catalog tables."""
