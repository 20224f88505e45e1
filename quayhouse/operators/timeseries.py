"""Trailing windows, as-of joins and gap detection for keyed time series.

These operators avoid sorting a hot key's entire series in one task. Rows are first aggregated
to one per timestamp and then split into time blocks, so the work per task is bounded by
timestamp resolution rather than by the key's row count.
"""

import math
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    explode,
    lag,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import DecimalType

from quayhouse.functions.time import (
    HOUR,
    floor_time,
    to_micros,
    micros_between,
    shift_time,
)
from quayhouse.operators.columns import drop_null_keys
from quayhouse.operators.skew import join_group_results, apply_with_skew_split
from quayhouse.storage import materialize

_BLOCKS_PER_SPAN = 1000
# Leaves headroom to add and subtract decimal sums without Spark reducing their scale.
_SUM_PRECISION = 35


def trailing_sums(
    df: DataFrame,
    key: str,
    time_column: str,
    span: timedelta,
    measures: Mapping[str, Column],
    *,
    drop_copies: bool = False,
) -> DataFrame:
    """Add per-key sums of ``measures`` over a trailing window of ``span``, both bounds inclusive.

    Each sum is the difference of two running sums, so its cost does not depend on the number
    of rows in the window. Measures should be integers or decimals so the subtraction is exact.
    The key and time columns must not be null.
    """
    if span <= timedelta(0):
        raise ValueError("The span of a trailing window must be positive")
    span_micros = to_micros(span)
    time_micros = unix_micros(time_column)
    blocks_per_span = math.gcd(span_micros, _BLOCKS_PER_SPAN)
    block_start = unix_micros(floor_time(time_column, span / blocks_per_span))
    sum_exprs = [F.sum(value).alias(name) for name, value in measures.items()]
    sum_types = {
        field.name: (
            DecimalType(_SUM_PRECISION, field.dataType.scale)
            if isinstance(field.dataType, DecimalType)
            else field.dataType
        )
        for field in df.agg(*sum_exprs).schema
    }

    def build_range_sums(
        window: WindowSpec, start_exclusive: int, end_inclusive: int
    ) -> dict[str, Column]:
        def running_sum(name: str, end: int) -> Column:
            total = F.sum(name).over(
                window.rangeBetween(Window.unboundedPreceding, end)
            )
            return coalesce(total, lit(0)).cast(sum_types[name])

        return {
            name: running_sum(name, end_inclusive) - running_sum(name, start_exclusive)
            for name in measures
        }

    def sum_regular_keys(subset_df: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(key).orderBy("_at")
        prepared_df = subset_df.withColumns({"_at": time_micros, **measures})
        return prepared_df.withColumns(
            build_range_sums(key_window, -span_micros - 1, 0)
        ).drop("_at")

    def sum_over_blocks(totals_df: DataFrame) -> DataFrame:
        # A window covers full blocks between two partial edge blocks. The edges are exactly one
        # span apart, so partitioning by block start modulo the span co-locates them in one task.
        blocked_df = totals_df.withColumns({"_at": time_micros, "_block": block_start})
        edge_window = Window.partitionBy(key, pmod("_block", lit(span_micros))).orderBy(
            "_at"
        )
        interior_sums_df = (
            blocked_df.groupBy(key, "_block")
            .agg(*[F.sum(name).alias(name) for name in measures])
            .withColumns(
                build_range_sums(
                    Window.partitionBy(key).orderBy("_block"), -span_micros, -1
                )
            )
            .select(key, "_block", struct(*measures).alias("_middle"))
        )
        return (
            blocked_df.withColumns(build_range_sums(edge_window, -span_micros - 1, 0))
            .join(interior_sums_df, [key, "_block"])
            .withColumns({name: col(name) + col("_middle")[name] for name in measures})
            .drop("_at", "_block", "_middle")
        )

    def sum_hot_keys(subset_df: DataFrame) -> DataFrame:
        return join_group_results(
            subset_df, [key, time_column], sum_exprs, sum_over_blocks
        )

    return apply_with_skew_split(
        df, key, sum_regular_keys, sum_hot_keys, drop_copies=drop_copies
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_column: str,
    tolerance: timedelta,
    block_size: timedelta = HOUR / 4,
    *,
    drop_copies: bool = False,
    timeline: DataFrame | None = None,
) -> DataFrame:
    """Add ``match``: the latest ``right`` row with the same key at or before each ``left`` row.

    ``match`` is null if that row is older than ``tolerance``. If ``right`` rows tie on timestamp,
    the greatest by the remaining columns is used. Both sides are unioned and sorted per key and
    time block of ``block_size``, which avoids generating row pairs. If both sides derive from one
    table, pass it as ``timeline`` to detect skewed blocks without evaluating either side.
    """
    value_columns = [name for name in right.columns if name not in (key, time_column)]
    block_start = floor_time(time_column, block_size).alias("_block")
    candidates_df = drop_null_keys(right, [key, time_column]).select(
        key,
        time_column,
        block_start,
        struct(time_column, *value_columns).alias("_offer"),
    )
    candidates_df = materialize(candidates_df, "offers")
    # Carry each block's latest candidate forward to the later blocks within the tolerance.
    num_blocks = math.ceil(tolerance / block_size) or 1
    later_blocks = array(
        *[shift_time("_block", block_size * step) for step in range(1, num_blocks + 1)]
    )
    carried_forward_df = (
        candidates_df.groupBy(key, "_block")
        .agg(F.max("_offer").alias("_offer"))
        .withColumn("_block", explode(later_blocks))
    )
    running_window = Window.partitionBy(key, "_block").orderBy(
        asc_nulls_first(time_column)
    )
    within_tolerance = micros_between(f"match.{time_column}", time_column) <= to_micros(
        tolerance
    )

    def add_match(events_df: DataFrame) -> DataFrame:
        latest_df = events_df.withColumn("match", F.max("_offer").over(running_window))
        return latest_df.withColumn("match", when(within_tolerance, col("match")))

    def add_match_per_timestamp(events_df: DataFrame) -> DataFrame:
        aggregates = [F.max("_offer").alias("_offer")]
        return join_group_results(
            events_df,
            [key, time_column, "_block"],
            aggregates,
            lambda df: add_match(df).drop("_offer"),
        )

    combined_df = (
        left.select("*", block_start)
        .unionByName(candidates_df, allowMissingColumns=True)
        .unionByName(carried_forward_df, allowMissingColumns=True)
    )
    blocks_df = None if timeline is None else timeline.select(block_start)
    matched_df = apply_with_skew_split(
        combined_df,
        "_block",
        add_match,
        add_match_per_timestamp,
        drop_copies=drop_copies,
        sized_by=blocks_df,
    )
    return matched_df.filter("_offer IS NULL").select(*left.columns, "match")


def find_gaps(
    df: DataFrame, key: Sequence[str], time_column: str, threshold: timedelta
) -> DataFrame:
    """Return ``gap_start`` and ``gap_end`` for each per-key gap longer than ``threshold``.

    Such a gap cannot fit inside a block of that length, so only each block's first and last
    timestamps are needed.
    """
    blocks_df = df.groupBy(
        *key, floor_time(time_column, threshold).alias("_block")
    ).agg(F.min(time_column).alias("_first"), F.max(time_column).alias("_last"))
    key_window = Window.partitionBy(*key).orderBy("_block")
    return blocks_df.select(
        *key,
        lag("_last").over(key_window).alias("gap_start"),
        col("_first").alias("gap_end"),
    ).filter(micros_between("gap_start", "gap_end") > to_micros(threshold))
