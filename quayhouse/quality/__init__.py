"""Data quality checks and reports for sources and tables."""
