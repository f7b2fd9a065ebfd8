"""Readers and writers: Parquet tables, CSV exports, JSON requests and versioned folders."""
