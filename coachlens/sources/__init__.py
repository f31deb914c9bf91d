"""Readers and writers of the review tables (Parquet and CSV)."""
