"""Readers and writers: Parquet tables, delimited exports, raw export lines."""
