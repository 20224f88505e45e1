"""Alerts for coins whose price moves a given fraction from the anchor (the last alert price).

Each alert depends on the previous one, but a hot key must not bottleneck on a single task. Its
ticks are range-partitioned into ordered slices, which are summarized in parallel. A sequential
scan of the small summaries finds each slice's initial anchor, then all slices run in parallel.

A coin's first tick initializes its anchor, so an anchor carried over from an earlier
micro-batch or slice is prepended to the ticks as a row with a null ``batch_id``.
"""

import functools
import itertools
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lead,
    lit,
    row_number,
    size,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from quayhouse.domain.ticks import price_from_units, price_to_units, filter_valid_price
from quayhouse.operators.keyed import MergeRule
from quayhouse.operators.ordered import assign_range_slices
from quayhouse.operators.skew import hot_key_condition
from quayhouse.storage import materialize
from quayhouse.streaming import anchors
from quayhouse.streaming.runner import MICRO_BATCH, StreamRun, is_batch_committed
from quayhouse.tables import AppendOnceTable, Target
from quayhouse.tables.append_once import APPEND_NO

# Pickle the module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(anchors)

_TICK_ORDER = ["batch_id", "at", "seq"]
_SHORT_SUMMARY = 4096


def raise_price_alerts(
    stream: DataFrame,
    target: Target,
    run: StreamRun,
    threshold: Fraction = Fraction(5, 100),
) -> AppendOnceTable:
    """Append an alert whenever a price deviates from its coin's anchor by at least ``threshold``.

    Loads must arrive complete and in order. Ticks older than the coin's latest processed tick
    are skipped. ``<name>_anchors`` stores each coin's anchor and latest event time. It is written
    last, so a replayed micro-batch starts from the same state and overwrites its own alerts.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1")
    spark = stream.sparkSession
    alerts_table = AppendOnceTable(spark, target, "seq")
    state_table = run.keyed_table(spark, target.sibling("anchors"), MergeRule(("id",)))

    def write_batch(rows: DataFrame, micro_batch_id: int) -> None:
        if is_batch_committed(state_table, micro_batch_id):
            return
        is_hot_key = hot_key_condition(rows, "id")
        if state_table.exists():
            state_df = state_table.lookup(rows).drop(MICRO_BATCH)
            rows = rows.unionByName(state_df, allowMissingColumns=True)
        events_df = materialize(
            _track_slice_anchors(
                _assign_slices(rows, is_hot_key, threshold), threshold
            ),
            "events",
        )
        alerts_df = events_df.filter("NOT is_first AND after <> before").select(
            "seq",
            "id",
            timestamp_micros("at").alias("last_updated"),
            price_from_units("after").alias("price"),
            price_from_units("before").alias("anchor_price"),
            when(col("after") > col("before"), "up")
            .otherwise("down")
            .alias("direction"),
            "batch_id",
            lit(micro_batch_id).cast("bigint").alias(APPEND_NO),
        )
        run.tidy(alerts_table, micro_batch_id)
        alerts_table.store(alerts_df)
        latest = F.max(struct(*_TICK_ORDER, "after"))
        new_state_df = events_df.groupBy("id").agg(
            latest["at"].alias("at"), latest["after"].alias("units")
        )
        run.merge(state_table, new_state_df, micro_batch_id)

    event_time = unix_micros("last_updated").alias("at")
    price_units = price_to_units("price").alias("units")
    run.process(
        filter_valid_price(stream).select(
            "id", "batch_id", event_time, "seq", price_units
        ),
        target,
        write_batch,
    )
    return alerts_table


def _assign_slices(
    rows: DataFrame, is_hot_key: Column | None, threshold: Fraction
) -> DataFrame:
    """Add ``slice_no`` so that each slice of each coin can be processed independently."""
    if is_hot_key is None:
        return rows.withColumn("slice_no", lit(0))
    slices_df = assign_range_slices(
        _drop_late_ticks(rows.filter(is_hot_key)).distinct(), ["id", *_TICK_ORDER]
    )
    return (
        rows.filter(~is_hot_key)
        .withColumn("slice_no", lit(0))
        .unionByName(slices_df)
        .unionByName(
            _compute_initial_anchors(slices_df, threshold), allowMissingColumns=True
        )
    )


def _drop_late_ticks(rows: DataFrame) -> DataFrame:
    """Drop rows older than their coin's latest event time across all earlier loads."""
    prior_loads = (
        Window.partitionBy("id")
        .orderBy("load")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Stored anchors have a null batch_id; wrapping it in a struct makes the join null-safe.
    keyed_df = rows.withColumn("load", struct("batch_id"))
    cutoffs_df = (
        keyed_df.groupBy("id", "load")
        .agg(F.max("at").alias("newest"))
        .select("id", "load", F.max("newest").over(prior_loads).alias("handled"))
    )
    # Materialize the cutoffs so Spark knows their size and can broadcast them to avoid a shuffle.
    joined_df = keyed_df.join(materialize(cutoffs_df, "marks"), ["id", "load"])
    return joined_df.filter("handled IS NULL OR at >= handled").select(*rows.columns)


def _compute_initial_anchors(slices_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute the anchor carried into each of a coin's slices after the first.

    A steadily rising price produces summaries as large as the input. Each pass therefore loads
    at most one large summary per coin and defers the next one to the following pass.
    """

    def summarize_group(group: pa.Table) -> pa.Table:
        sort_keys = [(name, "ascending") for name in _TICK_ORDER]
        prices = (
            group.sort_by(sort_keys, null_placement="at_start")["units"]
            .to_numpy()
            .tolist()
        )
        summary = pa.array(
            [anchors.summarize_slice(prices, threshold)], pa.list_(pa.list_(pa.int64()))
        )
        return (
            group.select(["id", "slice_no"])
            .slice(0, 1)
            .append_column("summary", summary)
        )

    def propagate_anchors(group: pa.Table) -> pa.Table:
        rows = group.sort_by("slice_no")
        initial_anchors = [rows["units"][0].as_py()]
        for summary in itertools.takewhile(
            lambda scalar: scalar.is_valid, rows["summary"][:-1]
        ):
            initial_anchors.append(
                anchors.compute_final_anchor(
                    summary.as_py(), initial_anchors[-1], threshold
                )
            )
        pending_flags = [False] * (len(initial_anchors) - 1) + [
            len(initial_anchors) < len(rows)
        ]
        resolved = rows.select(["id", "slice_no"])[: len(initial_anchors)]
        resolved = resolved.append_column("units", pa.array(initial_anchors, "int64"))
        return resolved.append_column("waits", pa.array(pending_flags))[1:]

    schema = "id bigint, slice_no int, summary array<array<bigint>>"
    summaries_df = slices_df.groupBy("id", "slice_no").applyInArrow(
        summarize_group, schema
    )
    summaries_df = materialize(summaries_df, "summaries")
    include_summary = (col("slice_no") == col("next")) | (
        size("summary") <= _SHORT_SUMMARY
    )
    pending_df = summaries_df.groupBy("id").agg(
        F.min("slice_no"), lit(None).cast("bigint")
    )
    pass_results = []
    while not pass_results or not pending_df.isEmpty():
        anchors_df = (
            summaries_df.join(pending_df.toDF("id", "next", "units"), "id")
            .filter("slice_no >= next")
            .withColumn("summary", when(include_summary, col("summary")))
            .groupBy("id")
            .applyInArrow(
                propagate_anchors,
                "id bigint, slice_no int, units bigint, waits boolean",
            )
        )
        pass_results.append(materialize(anchors_df, "anchors"))
        pending_df = pass_results[-1].filter("waits").drop("waits")
    return functools.reduce(lambda acc, df: acc.union(df), pass_results).drop("waits")


def _track_slice_anchors(slices_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ticks that change the anchor or end a slice, with ``before`` and ``after`` anchors."""
    slice_window = Window.partitionBy("id", "slice_no").orderBy(*_TICK_ORDER)
    max_event_time = F.max("at").over(
        slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    boundary_flags = {
        "is_first": row_number().over(slice_window) == 1,
        "is_last": lead("units").over(slice_window).isNull(),
    }
    ticks_df = (
        slices_df.withColumn("handled", max_event_time)
        .filter("at <=> handled")
        .withColumns(boundary_flags)
        .sortWithinPartitions("id", "slice_no", *_TICK_ORDER)
        .select("id", *_TICK_ORDER, "units", *boundary_flags)
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor = 0
        for batch in batches:
            prices, is_first, is_last = map(np.asarray, batch.columns[-3:])
            history = [
                anchor,
                *anchors.track_anchors(
                    prices.tolist(), is_first.tolist(), anchor, threshold
                ),
            ]
            anchor = history[-1]
            before = np.array(history[:-1])
            after = np.array(history[1:])
            annotated = batch.append_column("before", pa.array(before))
            yield annotated.append_column("after", pa.array(after)).filter(
                (before != after) | is_last
            )

    schema = f"{ticks_df.schema.toNullable().toDDL()}, before bigint, after bigint"
    return ticks_df.mapInArrow(scan_partition, schema).filter("batch_id IS NOT NULL")
