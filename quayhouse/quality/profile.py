"""Data profiling with exact column statistics and scalable approximate sketches."""

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from quayhouse.tables import CopyOnWriteTable

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is about 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# Integers of this magnitude or larger may lose precision when cast to double.
_MAX_EXACT_DOUBLE_INT = 2**53


def profile_columns(df: DataFrame, batch_column: str = "batch_id") -> DataFrame:
    """Compute row, null and distinct counts and the top value's frequency per batch and column.

    Each column is aggregated in its native type, with column pruning on columnar sources.
    """

    def count_values(name: str) -> DataFrame:
        counts_df = df.groupBy(batch_column, col(name).alias("value")).count()
        not_null = isnotnull("value").alias("known")
        return counts_df.select(
            batch_column, lit(name).alias("column_name"), not_null, "count"
        )

    value_count_dfs = [
        count_values(name) for name in df.columns if name != batch_column
    ]
    non_null_count = when(col("known"), col("count")).otherwise(0)
    return (
        functools.reduce(lambda a, b: a.union(b), value_count_dfs)
        .groupBy(batch_column, "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(col("count") - non_null_count).alias("null_count"),
            count_if("known").alias("distinct_count"),
            F.max(non_null_count).alias("top_value_rows"),
        )
    )


def store_key_sketches(
    table: CopyOnWriteTable, df: DataFrame, key: str, group_by: Sequence[str]
) -> None:
    """Write a mergeable HLL key sketch per group and batch to the batch-partitioned ``table``."""
    sketches_df = df.groupBy(*group_by, *table.partition_by).agg(
        count("*").alias("row_count"), hll_sketch_agg(key, _SKETCH_BITS).alias("sketch")
    )
    table.replace_partitions(sketches_df)


def estimate_distinct_keys(
    table: CopyOnWriteTable, group_by: Sequence[str]
) -> DataFrame:
    """Estimate each group's per-batch and cumulative distinct keys using only stored sketches."""
    window = Window.partitionBy(*group_by).orderBy(*table.partition_by)
    return table.read().select(
        *group_by,
        *table.partition_by,
        "row_count",
        hll_sketch_estimate("sketch").alias("approx_ids"),
        hll_sketch_estimate(hll_union_agg("sketch").over(window)).alias(
            "approx_ids_so_far"
        ),
    )


def approx_quantiles(
    df: DataFrame, group_by: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return ``row_count`` and the named approximate quantiles of an integer column per group.

    Each estimate is an actual value from its group.
    """
    estimates = percentile_approx(column, list(quantiles.values()), _QUANTILE_ACCURACY)
    summary_df = (
        df.groupBy(*group_by)
        .agg(
            count(column).alias("row_count"),
            estimates.cast("array<double>").alias("at"),
        )
        .select(*group_by, "row_count", posexplode("at").alias("index", "estimate"))
    )
    # The sketch stores doubles, which round large integers, so map those back to source values.
    estimate = col(column).cast("double").alias("estimate")
    large_values_df = df.filter(F.abs(estimate) >= _MAX_EXACT_DOUBLE_INT).select(
        *group_by, estimate, column
    )
    original_value = coalesce(column, col("estimate").try_cast("bigint"))
    return (
        summary_df.join(large_values_df.distinct(), [*group_by, "estimate"], "left")
        .groupBy(*group_by, "row_count")
        .pivot("index", list(range(len(quantiles))))
        .agg(F.min(original_value))
        .toDF(*group_by, "row_count", *quantiles)
    )


def hot_keys(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Find keys that account for at least ``min_share`` of the rows with a non-null key.

    A frequent-items sketch yields at most ``2 / min_share`` candidates with no false negatives.
    A second pass counts each candidate and buckets the rest together to avoid shuffling all keys.
    """
    keys_df = df.select(key).filter(col(key).isNotNull())
    candidates = keys_df.freqItems([key], min_share / 2).first()[0]
    candidate_key = when(col(key).isin(candidates), col(key))
    counts = keys_df.groupBy(candidate_key.alias(key)).agg(
        count("*").alias("approx_rows")
    )
    return (
        counts.agg(
            collect_list(struct("*")).alias("all"), F.sum("approx_rows").alias("total")
        )
        .select(inline("all"), col("total").alias("total_rows"))
        .filter(
            col(key).isNotNull() & (col("approx_rows") / col("total_rows") >= min_share)
        )
    )
