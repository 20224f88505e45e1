"""Quayhouse: keyed ingestion and warehousing on Spark."""

__version__ = "0.1.0"
