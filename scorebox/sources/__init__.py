"""Readers and writers for raw and staged CSV, Parquet tables, and the three warehouse backends."""
