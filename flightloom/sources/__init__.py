"""Readers for CSV feeds, SQL databases and Parquet tables."""
