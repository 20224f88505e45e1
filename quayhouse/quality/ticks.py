"""Quality reports for ticks: reconciliation, conflicts, freshness, outages and price outliers."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from quayhouse.domain.ticks import (
    BY_EVENT_TIME,
    KEY,
    deduplicate_ticks,
    price_ratio,
    filter_valid_price,
    filter_valid_id_and_time,
)
from quayhouse.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    timestamp_literal,
    to_micros,
    micros_between,
    utc_day,
)
from quayhouse.operators.columns import drop_null_keys
from quayhouse.operators.keyed import merge_versions
from quayhouse.operators.ordered import with_lower_median
from quayhouse.operators.skew import join_aggregate
from quayhouse.operators.timeseries import find_gaps
from quayhouse.storage import materialize


def reconcile(ticks_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Compare each coin's stored row with its latest tick in the source.

    The ``verdict`` describes the stored row: ``missing``, ``extra``, ``behind``, ``ahead``,
    ``differs`` (same timestamp, different price) or ``equal``.
    """
    versions_df = drop_null_keys(ticks_df, KEY).select(
        "id", *BY_EVENT_TIME.order_by, "price"
    )
    quote = struct("last_updated", "price")
    source_df = merge_versions(versions_df, BY_EVENT_TIME).select(
        "id", quote.alias("source")
    )
    target_df = stored_df.select("id", quote.alias("stored"))
    # Inside a struct, a null timestamp sorts before any other and compares equal to itself.
    source_time = struct("source.last_updated")
    stored_time = struct("stored.last_updated")
    status = (
        when(isnull("stored"), "missing")
        .when(isnull("source"), "extra")
        .when(stored_time < source_time, "behind")
        .when(stored_time > source_time, "ahead")
        .when(col("stored") != col("source"), "differs")
        .otherwise("equal")
    )
    return source_df.join(target_df, "id", "full").select(
        "id",
        status.alias("verdict"),
        col("source.last_updated").alias("source_updated"),
        col("stored.last_updated").alias("stored_updated"),
        col("source.price").alias("source_price"),
        col("stored.price").alias("stored_price"),
    )


def conflicting_versions(ticks_df: DataFrame) -> DataFrame:
    """Find event times at which a coin has conflicting ticks that need a tiebreaker.

    ``chosen_seq`` identifies the tick an upsert would keep. ``is_newest`` flags conflicts at
    the coin's latest event time, where that choice determines the published row.
    """
    value_cols = ["price", "volume", "market_cap", "venue_id"]
    event_key = ["id", "last_updated"]
    versions_df = filter_valid_id_and_time(ticks_df).select(
        *event_key, *value_cols, "batch_id", "seq"
    )
    # Most event keys have a single tick. Materializing the duplicate keys gives Spark their size,
    # so it can broadcast them if they are few and filter the wide rows without a shuffle.
    # Joining on a derived timestamp forces a separate shuffle for the next aggregation; Spark
    # would not split a skewed key in a join whose output partitioning is reused.
    ts = unix_micros("last_updated").alias("at")
    keys_df = versions_df.groupBy("id", ts).agg(
        (F.min("seq") < F.max("seq")).alias("is_shared")
    )
    duplicate_keys_df = materialize(
        keys_df.filter("is_shared").select("id", "at"), "shared_moments"
    )
    conflicts_df = (
        versions_df.select("*", ts)
        .join(duplicate_keys_df, ["id", "at"], "left_semi")
        .drop("at")
        .distinct()
        .groupBy(*event_key, *value_cols)
        .agg(count("*").alias("ticks"), F.max(struct("batch_id", "seq")).alias("last"))
        .groupBy(*event_key)
        .agg(
            F.sum("ticks").alias("tick_count"),
            count("*").alias("variant_count"),
            F.max("last")["seq"].alias("chosen_seq"),
        )
        .filter("variant_count > 1")
    )
    latest_times_df = versions_df.groupBy("id").agg(
        F.max("last_updated").alias("newest")
    )
    return join_aggregate(conflicts_df, latest_times_df, ["id"]).select(
        *conflicts_df.columns, (col("last_updated") == col("newest")).alias("is_newest")
    )


def source_freshness(
    ticks_df: DataFrame,
    venues_df: DataFrame,
    now: datetime,
    late_after: timedelta = HOUR,
    warn_after: timedelta = HOUR,
    error_after: timedelta = DAY,
) -> DataFrame:
    """Report total and late tick counts and freshness for each listed venue as of ``now``."""
    received_df = ticks_df.filter(
        (col("received_at") <= timestamp_literal(now)) & isnotnull("venue_id")
    )
    is_late = micros_between("last_updated", "received_at") > to_micros(late_after)
    activity_df = (
        deduplicate_ticks(
            received_df, "venue_id", "received_at", is_late.alias("is_late")
        )
        .groupBy("venue_id")
        .agg(
            count("*").alias("tick_count"),
            count_if("is_late").alias("late_count"),
            F.max("received_at").alias("last_received"),
        )
    )
    staleness = micros_between("last_received", timestamp_literal(now))
    status = (
        when(staleness.isNull(), "never")
        .when(staleness > to_micros(error_after), "error")
        .when(staleness > to_micros(warn_after), "warn")
        .otherwise("pass")
    )
    return (
        venues_df.select("venue_id", "venue_name")
        .join(activity_df, "venue_id", "left")
        .fillna(0, ["tick_count", "late_count"])
        .withColumn("verdict", status)
    )


def feed_outages(
    ticks_df: DataFrame, gap_threshold: timedelta = 30 * MINUTE
) -> DataFrame:
    """Find backfill candidates: gaps between a venue's arrivals that exceed ``gap_threshold``."""
    gaps_df = find_gaps(
        ticks_df.filter("venue_id IS NOT NULL"),
        ["venue_id"],
        "received_at",
        gap_threshold,
    )
    return gaps_df.withColumn(
        "gap_seconds", micros_between("gap_start", "gap_end") / 1e6
    )


def price_outliers(
    ticks_df: DataFrame, tolerance: Decimal = Decimal("0.2"), min_ticks: int = 3
) -> DataFrame:
    """Find ticks whose relative deviation from the coin's daily median exceeds ``tolerance``."""
    prices_df = filter_valid_price(ticks_df).select(
        "seq", "id", utc_day("last_updated").alias("tick_day"), "price"
    )
    return (
        with_lower_median(prices_df, "id", ["tick_day"], "price", drop_copies=True)
        .filter(col("group_size") >= min_ticks)
        .filter(F.abs(col("price") - col("median")) > col("median") * lit(tolerance))
        .select(
            *prices_df.columns,
            col("median").alias("median_price"),
            price_ratio("price", "median").alias("price_ratio"),
        )
    )
