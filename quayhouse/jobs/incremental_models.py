"""Materialized aggregates that are updated incrementally from new batches."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    isnull,
    lead,
    lit,
    struct,
)

from quayhouse.domain.ticks import (
    BY_EVENT_TIME,
    KEY,
    deduplicate_ticks,
    filter_valid_price,
    with_tick_day,
)
from quayhouse.market.candles import candle_merge_rule, candles
from quayhouse.operators.columns import drop_null_keys
from quayhouse.operators.history import change_feed
from quayhouse.operators.keyed import merge_versions
from quayhouse.sources.datasets import batch_ids
from quayhouse.storage import discarding_intermediates, materialize
from quayhouse.tables import CopyOnWriteTable, MergeOnReadTable, Target, catalog


def update_daily_candles(
    spark: SparkSession, ticks: DataFrame, target: Target
) -> CopyOnWriteTable:
    """Merge batches newer than the table's high-water mark into one candle per coin and day.

    Only day partitions with new ticks are rewritten, regardless of age. Each candle stores its
    ``last_batch_id`` and skips batches at or below it, so retries are idempotent even if the
    failed attempt had already committed some partitions.
    """
    rule = candle_merge_rule("tick_day")
    rule = replace(rule, combine={**rule.combine, "last_batch_id": "max"})
    table = CopyOnWriteTable(spark, target, partition_by=("tick_day",))
    if high_water_mark := catalog.properties(spark, table.name).get("last_batch"):
        ticks = ticks.filter(col("batch_id") > int(high_water_mark))
    max_batch_id = ticks.agg(F.max("batch_id")).first()[0]
    valid_ticks = with_tick_day(
        filter_valid_price(ticks.filter(col("batch_id") <= max_batch_id))
    )
    deduplicated = deduplicate_ticks(
        valid_ticks, *rule.key, "last_updated", "price", "volume", "batch_id"
    )

    def merge_new_batches(existing_candles: DataFrame) -> DataFrame:
        batch_candles = candles(
            deduplicated, "tick_day", col("batch_id").alias("last_batch_id")
        )
        partial_candles = existing_candles.withColumn(
            "stored_through", col("last_batch_id")
        ).unionByName(batch_candles, allowMissingColumns=True)
        candles_to_merge = (
            partial_candles.withColumn(
                "seen", F.max("stored_through").over(Window.partitionBy(*rule.key))
            )
            .filter("stored_through <=> seen OR last_batch_id > seen")
            .select(*existing_candles.columns)
        )
        return merge_versions(candles_to_merge, rule)

    if not table.exists():
        table.overwrite(
            candles(deduplicated, "tick_day", last_batch_id=F.max("batch_id"))
        )
    elif max_batch_id is not None:
        table.rewrite_partitions(valid_ticks, merge_new_batches)
    if max_batch_id is not None:
        catalog.set_properties(spark, table.name, last_batch=max_batch_id)
    return table


def update_venue_totals(
    spark: SparkSession, ticks: DataFrame, target: Target
) -> CopyOnWriteTable:
    """Upsert new batches into the keyed table ``<name>_ticks`` and store venue totals as of each.

    Totals are updated with deltas: each upserted row adds its contribution and subtracts that of
    the row it replaces. The keyed table holds the high-water mark and is written last, so a retry
    starts from the same totals and is idempotent.
    """
    ticks_table = MergeOnReadTable(spark, target.sibling("ticks"), BY_EVENT_TIME)
    totals_table = CopyOnWriteTable(spark, target, partition_by=("batch_id",))
    new_ticks = drop_null_keys(ticks, KEY)
    high_water_mark = ticks_table.last_batch()
    if high_water_mark is not None:
        new_ticks = new_ticks.filter(col("batch_id") > high_water_mark)
    batches = batch_ids(new_ticks)
    if not batches and totals_table.exists():
        return totals_table

    with discarding_intermediates(spark):
        batch_ticks = new_ticks.filter(col("batch_id").isin(batches))
        existing_ticks = (
            None if high_water_mark is None else ticks_table.lookup(batch_ticks)
        )
        changes = materialize(
            change_feed(batch_ticks, BY_EVENT_TIME, existing_ticks), "writes"
        )
        deltas = changes.select(
            "batch_id", inline(array(_row_delta("", 1), _row_delta("before.", -1)))
        )
        if high_water_mark is not None:
            deltas = deltas.unionByName(
                totals_table.read().filter(col("batch_id") == high_water_mark)
            )
        totals_table.replace_partitions(_compute_running_totals(batches, deltas))
        ticks_table.append(
            changes.select(*new_ticks.columns), through_batch=max(batches, default=None)
        )
    return totals_table


def _row_delta(row_prefix: str, sign: int) -> Column:
    """Return a row's signed contribution to its venue's totals."""
    return struct(
        col(f"{row_prefix}venue_id").alias("venue_id"),
        lit(sign).alias("coin_count"),
        (coalesce(f"{row_prefix}market_cap", lit(0)) * sign).alias("total_market_cap"),
    )


def _compute_running_totals(batches: list[int], deltas: DataFrame) -> DataFrame:
    """Compute running totals of ``deltas`` at each of ``batches``, forward-filling unchanged venues."""
    venue_window = Window.partitionBy("venue_id").orderBy("batch_id")
    running_totals = (
        deltas.filter("venue_id IS NOT NULL")
        .groupBy("venue_id", "batch_id")
        .agg(
            F.sum("coin_count").alias("coins"), F.sum("total_market_cap").alias("value")
        )
        .select(
            "venue_id",
            col("batch_id").alias("since"),
            lead("batch_id").over(venue_window).alias("until"),
            F.sum("coins").over(venue_window).alias("coin_count"),
            F.sum("value")
            .over(venue_window)
            .cast("decimal(28,2)")
            .alias("total_market_cap"),
        )
    )
    batches_in_range = F.filter(
        lit(batches).cast("array<bigint>"),
        lambda batch_id: (batch_id >= col("since"))
        & (isnull("until") | (batch_id < col("until"))),
    )
    return running_totals.filter("coin_count > 0").select(
        explode(batches_in_range).alias("batch_id"),
        "venue_id",
        "coin_count",
        "total_market_cap",
    )
