"""Incremental tick stream aggregates that handle arbitrarily late and duplicate ticks.

Each micro-batch appends partial aggregates of its new ticks to a merge-on-read table, so its cost
scales with the batch size. Periodic compaction merges them, and for candles rewrites only the
changed day partitions. ``<name>_ticks`` tracks processed sequence numbers for deduplication.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode

from quayhouse.domain.ticks import filter_valid_price, turnover, with_tick_day
from quayhouse.functions.time import HOUR, MINUTE, floor_time, shift_time
from quayhouse.market.candles import candle_merge_rule, candles
from quayhouse.market.reports import with_category
from quayhouse.operators.keyed import MergeRule
from quayhouse.streaming.runner import StreamRun
from quayhouse.tables import AppendOnceTable, MergeOnReadTable, Target


def maintain_minute_candles(
    stream: DataFrame, target: Target, run: StreamRun
) -> MergeOnReadTable:
    """Maintain one candle per coin and UTC minute, partitioned by ``tick_day``."""
    minute_start = floor_time("last_updated", MINUTE).alias("minute_start")
    rule = candle_merge_rule("minute_start").within("tick_day")
    table = run.keyed_table(stream.sparkSession, target, rule, "tick_day")
    return _maintain_aggregate(
        stream,
        table,
        run,
        lambda df: candles(with_tick_day(df), minute_start, "tick_day"),
    )


def maintain_category_turnover(
    stream: DataFrame,
    coins_df: DataFrame,
    target: Target,
    run: StreamRun,
    window_size: timedelta = HOUR,
    slide: timedelta = 15 * MINUTE,
) -> MergeOnReadTable:
    """Maintain tick count and turnover per category over sliding windows."""
    if window_size % slide:
        raise ValueError("A window must be a whole number of slides long")
    window_starts = array(
        *[shift_time("slot", -slide * i) for i in range(window_size // slide)]
    )

    def aggregate_batch(ticks_df: DataFrame) -> DataFrame:
        slot_totals_df = ticks_df.groupBy(
            "id", floor_time("last_updated", slide).alias("slot")
        ).agg(count("*").alias("tick_count"), F.sum(turnover()).alias("turnover"))
        return with_category(slot_totals_df, coins_df).select(
            "category",
            explode(window_starts).alias("window_start"),
            "tick_count",
            "turnover",
        )

    rule = MergeRule(
        ("category", "window_start"), combine={"tick_count": "sum", "turnover": "sum"}
    )
    return _maintain_aggregate(
        stream, run.keyed_table(stream.sparkSession, target, rule), run, aggregate_batch
    )


def _maintain_aggregate(
    stream: DataFrame,
    table: MergeOnReadTable,
    run: StreamRun,
    aggregate_batch: Callable[[DataFrame], DataFrame],
) -> MergeOnReadTable:
    dedup_table = AppendOnceTable(
        stream.sparkSession, table.target.sibling("ticks"), "seq"
    )

    def write_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        new_keys_df = run.append_once(
            dedup_table, batch_df.select("seq", "batch_id"), micro_batch_id
        )
        run.merge(
            table,
            aggregate_batch(batch_df.distinct().join(new_keys_df, "seq", "left_semi")),
            micro_batch_id,
        )

    valid_df = filter_valid_price(stream).select(
        "seq", "id", "last_updated", "price", "volume", "batch_id"
    )
    run.process(valid_df, table.target, write_batch)
    return table
