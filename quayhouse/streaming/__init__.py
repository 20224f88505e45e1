"""Structured Streaming jobs that incrementally update published tables.

Ticks can arrive days late and must still be processed, so no job uses a watermark or Spark's
state store. Each job stores its state in its own tables, and writes are keyed by micro-batch
ID, which makes replays after a restart idempotent.
"""
