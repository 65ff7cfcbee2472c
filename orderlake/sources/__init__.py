"""Declared schemas, raw/CSV/Parquet readers and writers, and bronze landing."""
