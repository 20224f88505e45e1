"""Schemas, keys and merge rules for ticks, feed messages and posts."""
