"""Market analytics on the tick history.

Windows partitioned by coin run on hourly or daily rows, never on raw ticks, so partition size
depends on the time range rather than on the coin's tick count.
"""
