"""Price series: rolling and exponential moving averages, resampling, cross rates and spreads."""

import math
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    last,
    lead,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from quayhouse.domain.ticks import price_ratio, filter_valid_price, traded_volume
from quayhouse.functions.time import DAY, HOUR, MINUTE, ceil_time, floor_time, to_micros
from quayhouse.market.candles import get_closing_ticks, hourly_closes
from quayhouse.operators.skew import join_aggregate
from quayhouse.operators.timeseries import as_of_join, trailing_sums

# The EMA is computed in runs of rows over which the weights decay by a factor of e to this
# power. That makes older terms negligible at double precision without risking overflow.
_DECAY_PER_RUN = 200


def rolling_average(ticks: DataFrame, span: timedelta = DAY) -> DataFrame:
    """Return each tick with its coin's tick count, mean price and volume over the last ``span``."""
    valid_ticks = filter_valid_price(ticks).select(
        "seq", "id", "last_updated", "price", "volume"
    )
    measures = {
        "window_ticks": lit(1),
        "prices": col("price"),
        "volumes": traded_volume(),
    }
    return trailing_sums(
        valid_ticks, "id", "last_updated", span, measures, drop_copies=True
    ).select(
        "seq",
        "id",
        "last_updated",
        "price",
        "window_ticks",
        (col("prices").cast("double") / col("window_ticks")).alias("mean_price"),
        col("volumes").cast("decimal(28,4)").alias("window_volume"),
    )


def smoothed_prices(ticks: DataFrame, spans: Mapping[str, float]) -> DataFrame:
    """Return each coin's hourly closes with an exponential moving average (EMA) per named span.

    The recurrence is unrolled into a cumulative sum of weighted closes. To keep the weights from
    overflowing, the sum restarts for each run of rows, seeded with the previous run's last value.
    """
    coin_window = Window.partitionBy("id").orderBy("hour_start")
    running_stats = {
        "_index": row_number().over(coin_window) - 1,
        "_lowest": F.min("close_price").over(coin_window),
        "_highest": F.max("close_price").over(coin_window),
    }
    closes = hourly_closes(ticks).withColumns(running_stats)
    for name, span in spans.items():
        if span <= 1:
            raise ValueError(f"The span of {name} must be greater than 1")
        alpha = 2 / (span + 1)
        decay = 1 - alpha
        run_length = math.ceil(_DECAY_PER_RUN / -math.log(decay))
        offset = col("_index") % run_length
        run_window = Window.partitionBy("id", col("_index") - offset).orderBy(
            "hour_start"
        )

        weighted_close = when(col("_index") == 0, 1.0).otherwise(alpha) * col(
            "close_price"
        )
        partial_ema = F.sum(weighted_close * F.pow(decay, -offset)).over(
            run_window
        ) * F.pow(decay, offset)
        run_end_ema = when(offset == run_length - 1, col(name))
        seed_ema = last(run_end_ema, True).over(
            coin_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        ema = col(name) + coalesce(seed_ema, lit(0.0)) * F.pow(decay, offset + 1)
        # Clamp the EMA so floating-point error cannot push it outside the range of its inputs.
        clamped_ema = least(greatest(ema, "_lowest"), "_highest")
        closes = closes.withColumn(name, partial_ema).withColumn(name, clamped_ema)
    return closes.drop(*running_stats)


def price_grid(
    ticks: DataFrame, step: timedelta = HOUR, max_age: timedelta = DAY
) -> DataFrame:
    """Resample each coin to every ``step``, forward-filling prices less than ``max_age`` old."""
    latest_ticks = get_closing_ticks(
        filter_valid_price(ticks),
        unix_micros(ceil_time("last_updated", step)).alias("first"),
    )
    next_start = lead("first").over(Window.partitionBy("id").orderBy("first"))
    valid_until = least(next_start, unix_micros("last_updated") + to_micros(max_age))
    grid_times = sequence("first", col("end") - 1, lit(to_micros(step)))
    return (
        latest_ticks.withColumn("end", valid_until)
        .filter(col("first") < col("end"))
        .withColumn("at", explode(grid_times))
        .select(
            "id",
            timestamp_micros("at").alias("grid_time"),
            "seq",
            "last_updated",
            "price",
        )
    )


def price_in_quote_coin(
    ticks: DataFrame, coins: DataFrame, max_age: timedelta = HOUR
) -> DataFrame:
    """Convert each tick's price to its quote coin via an as-of join with tolerance ``max_age``."""
    valid_ticks = filter_valid_price(ticks).select("id", "last_updated", "seq", "price")
    base_ticks = valid_ticks.join(coins.select("id", "quote_id"), "id", "left")
    quote_coins = coins.selectExpr("quote_id AS id").distinct()
    quote_ticks = join_aggregate(
        valid_ticks, quote_coins, ["id"], "semi"
    ).withColumnRenamed("id", "quote_id")
    matched = as_of_join(
        base_ticks,
        quote_ticks,
        "quote_id",
        "last_updated",
        max_age,
        drop_copies=True,
        timeline=valid_ticks,
    )
    return matched.select(
        "seq",
        "id",
        "price",
        "quote_id",
        col("match.seq").alias("quote_seq"),
        price_ratio("price", "match.price").alias("quoted_price"),
    )


def venue_spreads(ticks: DataFrame, period: timedelta = 5 * MINUTE) -> DataFrame:
    """Compute the spread of venue closes for each coin and ``period`` with at least two venues."""
    period_start = floor_time("last_updated", period).alias("period_start")
    venue_closes = get_closing_ticks(
        filter_valid_price(ticks).filter("venue_id IS NOT NULL"),
        period_start,
        "venue_id",
    )
    price_ranges = venue_closes.groupBy("id", "period_start").agg(
        count("*").alias("venue_count"),
        F.min("price").alias("low_price"),
        min_by("venue_id", struct("price", "venue_id")).alias("low_venue_id"),
        F.max("price").alias("high_price"),
        min_by("venue_id", struct(-col("price"), "venue_id")).alias("high_venue_id"),
    )
    spread = (col("high_price") - col("low_price")).cast("double") / col("low_price")
    return price_ranges.filter("venue_count >= 2").withColumn("spread", spread)
