"""Readers and writers: Parquet tables, CSV exports, JSON bodies and the relational online table."""
