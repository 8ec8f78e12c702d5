"""Readers and writers for NDJSON files, versioned Parquet tables and relational databases."""
