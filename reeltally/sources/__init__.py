"""Schemas, readers and writers for raw responses, Parquet tables and databases."""
