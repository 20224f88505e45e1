"""OHLC candles and closing prices. Within a period, ticks are ordered by time and then ``seq``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, try_divide

from quayhouse.domain.ticks import (
    deduplicate_ticks,
    filter_valid_price,
    traded_volume,
    turnover,
)
from quayhouse.functions.time import HOUR, floor_time
from quayhouse.operators.keyed import MergeRule


def get_closing_ticks(
    ticks: DataFrame, *group_cols: Column | str, value: str = "price"
) -> DataFrame:
    """Return the last tick's ``last_updated``, ``seq`` and ``value`` per coin and ``group_cols``."""
    last_tick = F.max(struct("last_updated", "seq", value)).alias("last")
    return (
        ticks.groupBy("id", *group_cols)
        .agg(last_tick)
        .select("*", "last.*")
        .drop("last")
    )


def hourly_closes(ticks: DataFrame) -> DataFrame:
    """Return each coin's ``close_price`` for every ``hour_start`` with a valid price."""
    closes = get_closing_ticks(
        filter_valid_price(ticks), floor_time("last_updated", HOUR).alias("hour_start")
    )
    return closes.select("id", "hour_start", col("price").alias("close_price"))


def candles(
    distinct_ticks: DataFrame, *group_cols: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Aggregate ticks into one candle per coin and ``group_cols``, plus any ``extra_aggs``.

    ``open`` and ``close`` include their tick's timestamp and ``seq``, so candles from separate
    loads can be merged by ``candle_merge_rule`` in any order.
    """
    tick = struct("last_updated", "seq", "price")
    return distinct_ticks.groupBy("id", *group_cols).agg(
        F.min(tick).alias("open"),
        F.max(tick).alias("close"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        count("*").alias("tick_count"),
        F.sum(traded_volume()).alias("total_volume"),
        *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
    )


def candle_merge_rule(period_col: str) -> MergeRule:
    """Return the rule for merging ``candles`` with the same coin and ``period_col``."""
    aggregations = {
        "open": "min",
        "close": "max",
        "high_price": "max",
        "low_price": "min",
        "tick_count": "sum",
        "total_volume": "sum",
    }
    return MergeRule(("id", period_col), combine=aggregations)


def candle_price_columns() -> list[Column]:
    """Return a candle's OHLC prices as top-level columns."""
    return [
        col("open.price").alias("open_price"),
        col("high_price"),
        col("low_price"),
        col("close.price").alias("close_price"),
    ]


def hourly_candles(ticks: DataFrame) -> DataFrame:
    """Compute OHLCV and volume-weighted average price (VWAP) per coin and UTC hour."""
    distinct_ticks = deduplicate_ticks(
        filter_valid_price(ticks), "id", "last_updated", "price", "volume"
    )
    hour_start = floor_time("last_updated", HOUR).alias("hour_start")
    return candles(distinct_ticks, hour_start, turnover=F.sum(turnover())).select(
        "id",
        "hour_start",
        *candle_price_columns(),
        "tick_count",
        "total_volume",
        try_divide("turnover", "total_volume").alias("weighted_price"),
    )
