"""Price ticks: one row per coin price reported by a venue.

``seq`` is the tick's sequence number. Delivery is at-least-once, so rows with the same ``seq`` are
exact duplicates. ``id`` is the coin id and record key, and ``batch_id`` is the ingestion batch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.types import (
    DecimalType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

from quayhouse.functions.time import utc_day
from quayhouse.operators.keyed import MergeRule

KEY = ("id",)

BY_EVENT_TIME = MergeRule(KEY, order_by=("last_updated", "batch_id", "seq"))
"""Keep the tick with the latest event time, so late-arriving older ticks have no effect."""

BY_ARRIVAL = MergeRule(KEY, order_by=("batch_id", "last_updated", "seq"))
"""Keep the tick from the latest batch, even if its event time is older."""

REQUIRED_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("last_updated", TimestampType()),
        StructField("price", DecimalType(18, 8)),
        StructField("market_cap", DecimalType(18, 2)),
    ]
)
"""The tick table columns required by downstream models."""

FEED_SCHEMA = (
    "seq bigint, id bigint, last_updated timestamp, price decimal(18,8), volume decimal(18,4), "
    "market_cap decimal(18,2), venue_id bigint, received_at timestamp, batch_id bigint"
)
"""The schema of the tick files that streaming jobs read from the landing folder."""

QUOTE_COLUMNS = ("id", "last_updated", "price", "volume", "venue_id")
TRACKED_COLUMNS = (*QUOTE_COLUMNS, "batch_id", "seq")
ALL_COLUMNS = (
    "id",
    "last_updated",
    "price",
    "volume",
    "market_cap",
    "venue_id",
    "received_at",
    "batch_id",
    "seq",
)

_UNITS_PER_PRICE = 10**8


def filter_valid_id_and_time(ticks: DataFrame) -> DataFrame:
    """Return the ticks with a non-null coin id and event time."""
    return ticks.filter("id IS NOT NULL AND last_updated IS NOT NULL")


def filter_valid_price(ticks: DataFrame) -> DataFrame:
    """Return the ticks that pass ``filter_valid_id_and_time`` and have a positive price."""
    return filter_valid_id_and_time(ticks).filter("price > 0")


def deduplicate_ticks(ticks: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``seq`` and ``columns`` and drop duplicate rows.

    This requires a shuffle, so it is only used for counts and sums: duplicates do not affect
    first, last, min or max.
    """
    return ticks.select("seq", *columns).distinct()


def with_tick_day(ticks: DataFrame) -> DataFrame:
    """Add ``tick_day``, the UTC date of ``last_updated``."""
    return ticks.withColumn("tick_day", utc_day("last_updated"))


def traded_volume() -> Column:
    """Return a tick's volume, treating null or negative values as zero."""
    return greatest("volume", lit(0))


def turnover() -> Column:
    """Return a tick's traded value: price times traded volume."""
    return col("price").cast("double") * traded_volume().cast("double")


def price_to_units(price_column: str) -> Column:
    """Convert a price to integer units of 1e-8 for fast, exact arithmetic."""
    return (col(price_column) * _UNITS_PER_PRICE).cast("bigint")


def price_from_units(units_column: str) -> Column:
    """Convert integer units to a decimal price; the inverse of ``price_to_units``."""
    return (col(units_column).cast("decimal(18,0)") / _UNITS_PER_PRICE).cast(
        "decimal(18,8)"
    )


def price_ratio(price_column: str, base_column: str) -> Column:
    """Divide a price by a base price, using integer units so equal ratios give equal doubles."""
    return price_to_units(price_column) / price_to_units(base_column)
