"""Batch jobs: each reads a source, writes a table and registers it in the catalog."""
