"""Running sums, ranks and medians for groups that are too large for one task.

A standard window processes an entire group in one task. These operators split each group
into ordered blocks that are scanned in parallel. Only the per-block totals are shuffled
together, to compute the starting offset of each block's running sums.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    first,
    floor,
    lit,
    log,
    row_number,
    signum,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from quayhouse.operators.skew import apply_with_skew_split
from quayhouse.storage import materialize

# When computing medians, values in the same block are within about 0.01% of each other.
_BLOCKS_PER_LOG_UNIT = 10_000


def running_sums(
    df: DataFrame,
    group_by: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    sum_columns: Sequence[str],
) -> DataFrame:
    """Add ``running_<column>`` and the group's ``total_<column>`` for each of ``sum_columns``.

    ``block`` must be non-decreasing when sorted by ``order_by``. Rows that tie on ``order_by``
    get the same running sums.
    """
    blocked_df = df.withColumn("_block", block)
    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Union one offset row per block with the data so it shares the shuffle and avoids a join.
    offsets_df = (
        blocked_df.groupBy(*group_by, "_block")
        .agg(*[F.sum(name).alias(f"_sum_{name}") for name in sum_columns])
        .select(
            *group_by,
            "_block",
            *[
                F.sum(f"_sum_{name}").over(preceding_window).alias(f"_add_{name}")
                for name in sum_columns
            ],
            *[
                F.sum(f"_sum_{name}").over(group_window).alias(f"total_{name}")
                for name in sum_columns
            ],
            lit(False).alias("_is_row"),
        )
    )
    records_df = blocked_df.withColumns(
        {"_is_row": lit(True), **{f"_add_{name}": col(name) for name in sum_columns}}
    )
    running_window = Window.partitionBy(*group_by, "_block").orderBy(
        "_is_row", *order_by
    )
    return (
        records_df.unionByName(offsets_df, allowMissingColumns=True)
        .select(
            *df.columns,
            "_is_row",
            *[
                F.sum(f"_add_{name}").over(running_window).alias(f"running_{name}")
                for name in sum_columns
            ],
            *[
                first(f"total_{name}").over(running_window).alias(f"total_{name}")
                for name in sum_columns
            ],
        )
        .filter("_is_row")
        .drop("_is_row")
    )


def assign_range_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order_by`` into similarly sized slices, identified by ``slice_no``.

    Range boundaries are sampled, so the result is materialized to keep them consistent
    across downstream reads and task retries.
    """
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "slice_no", spark_partition_id()
    )
    return materialize(partitioned_df, "slices")


def rank_by_size(
    df: DataFrame, group_by: Sequence[str], size_column: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Add ``rank`` by descending ``size_column``, with its ``share`` and ``cumulative_share``."""
    order_by = [col(size_column).desc(), *tiebreakers]
    sliced_df = assign_range_slices(df, [*group_by, *order_by]).withColumn(
        "rows", lit(1)
    )
    sums_df = running_sums(
        sliced_df, group_by, col("slice_no"), order_by, ["rows", size_column]
    )
    total = col(f"total_{size_column}").cast("double")
    return sums_df.select(
        *df.columns,
        col("running_rows").alias("rank"),
        try_divide(col(size_column), total).alias("share"),
        try_divide(col(f"running_{size_column}"), total).alias("cumulative_share"),
    )


def with_lower_median(
    df: DataFrame,
    key: str,
    within: Sequence[str],
    value_column: str,
    *,
    drop_copies: bool = False,
) -> DataFrame:
    """Add ``group_size`` and the exact lower ``median`` of ``value_column`` for each group.

    Rows are grouped by ``key`` and ``within``. The grouping and value columns must not be null.
    """
    group_by = [key, *within]

    def add_median_by_window(subset_df: DataFrame) -> DataFrame:
        ordered_window = Window.partitionBy(*group_by).orderBy(value_column)
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        median_value = when(
            col("_place") == ceil(col("group_size") / 2), col(value_column)
        )
        return subset_df.withColumns(
            {
                "_place": row_number().over(ordered_window),
                "group_size": count("*").over(full_window),
            }
        ).select(
            *subset_df.columns,
            F.max(median_value).over(full_window).alias("median"),
            "group_size",
        )

    def add_median_by_histogram(subset_df: DataFrame) -> DataFrame:
        histogram_df = subset_df.groupBy(*group_by, value_column).agg(
            count("*").alias("rows")
        )
        sign = signum(value_column)
        log_block = struct(
            sign, floor(sign * log(F.abs(value_column)) * _BLOCKS_PER_LOG_UNIT)
        )
        medians_df = (
            running_sums(histogram_df, group_by, log_block, [value_column], ["rows"])
            .filter(
                "2 * running_rows >= total_rows AND 2 * (running_rows - rows) < total_rows"
            )
            .withColumnsRenamed({value_column: "median", "total_rows": "group_size"})
            .select(*group_by, "median", "group_size")
        )
        # Materialize the medians so Spark knows their size and can broadcast them to avoid a shuffle.
        return subset_df.join(materialize(medians_df, "medians"), group_by)

    return apply_with_skew_split(
        df, key, add_median_by_window, add_median_by_histogram, drop_copies=drop_copies
    )
