"""Readers for operational databases, raw JSON files and Parquet datasets."""
