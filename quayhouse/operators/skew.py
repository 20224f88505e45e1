"""Hot key detection and skew handling, so only skewed keys incur the cost of a skew-safe plan."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    xxhash64,
)

from quayhouse.session import temporary_setting
from quayhouse.storage import materialize

HOT_KEY_ROWS_SETTING = "spark.quayhouse.hotKeyRows"
"""Session config key for the row count above which a key is considered hot."""

ROWS_PER_TASK_SETTING = "spark.quayhouse.rowsPerTask"
"""Session config key for the target average row count per sort or aggregation task."""

_DEFAULT_HOT_KEY_ROWS = 50_000
_DEFAULT_ROWS_PER_TASK = 250_000
_MAX_LISTED_KEYS = 1_000
_NUM_SALT_BUCKETS = 64

Transform = Callable[[DataFrame], DataFrame]


def hot_key_condition(df: DataFrame, key: str) -> Column | None:
    """Return a predicate matching rows with hot keys, or None if there are no hot keys.

    The predicate lists up to 1,000 keys. If more keys are hot, it matches every row.
    """
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )
    # Hashing handles nulls and any key type. A collision only marks an extra key as hot.
    key_hash = xxhash64(key)
    counts_df = df.groupBy(key_hash).count().filter(col("count") > threshold)
    hot_keys = counts_df.orderBy(desc("count")).take(_MAX_LISTED_KEYS + 1)
    if not hot_keys:
        return None
    if len(hot_keys) > _MAX_LISTED_KEYS:
        return lit(True)
    return key_hash.isin([value for value, _ in hot_keys])


def apply_with_skew_split(
    df: DataFrame,
    key: str,
    regular_transform: Transform,
    hot_transform: Transform,
    *,
    drop_copies: bool = False,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply ``hot_transform`` to rows with hot keys and ``regular_transform`` to the rest.

    The two transforms must be equivalent. ``regular_transform`` receives rows already partitioned
    by ``key``, so windows and aggregates on the key need no further shuffle. ``drop_copies``
    removes exact duplicates, reusing that shuffle for regular keys. Pass ``sized_by`` to count
    keys in a DataFrame that has a similar key distribution and is cheaper to read.

    The task count scales with the row count, so per-task memory does not grow with the input.
    """
    spark = df.sparkSession
    sizing_df = df if sized_by is None else sized_by

    def maybe_deduplicate(subset_df: DataFrame) -> DataFrame:
        return subset_df.distinct() if drop_copies else subset_df

    def process_regular_keys(subset_df: DataFrame, row_count: int) -> DataFrame:
        num_tasks = _required_task_count(spark, row_count)
        return regular_transform(
            maybe_deduplicate(
                subset_df.repartition(num_tasks, key)
                if num_tasks
                else subset_df.repartition(key)
            )
        )

    def process_hot_keys(subset_df: DataFrame, row_count: int) -> DataFrame:
        num_tasks = _required_task_count(spark, row_count)
        if num_tasks is None:
            return hot_transform(maybe_deduplicate(subset_df))
        # Repartitioning would shuffle a hot key's rows before partial aggregation. The plan's own
        # shuffles are sized by the session config, so materialize it while these overrides apply.
        with (
            temporary_setting(spark, "spark.sql.shuffle.partitions", num_tasks),
            temporary_setting(
                spark, "spark.sql.adaptive.coalescePartitions.enabled", False
            ),
        ):
            return materialize(hot_transform(maybe_deduplicate(subset_df)), "hot-keys")

    is_hot = hot_key_condition(sizing_df, key)
    if is_hot is None:
        return process_regular_keys(df, sizing_df.count())
    regular_row_count, hot_row_count = sizing_df.agg(
        count_if(~is_hot), count_if(is_hot)
    ).first()
    hot_result_df = process_hot_keys(df.filter(is_hot), hot_row_count)
    return process_regular_keys(df.filter(~is_hot), regular_row_count).unionByName(
        hot_result_df
    )


def join_aggregate(
    df: DataFrame, aggregated_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a skewed DataFrame to an aggregate grouped by the join key.

    Spark splits a skewed join only if each side has its own shuffle. The rebalance hint
    forces one, since Spark would otherwise reuse the aggregate's partitioning.
    """
    return df.join(aggregated_df.hint("rebalance"), list(key), how)


def join_group_results(
    df: DataFrame,
    group_by: Sequence[str],
    aggregates: Sequence[Column],
    finalize: Transform,
) -> DataFrame:
    """Join each group's aggregated result back to its rows, using salting to handle skew.

    ``finalize`` turns one row of ``aggregates`` per group into the columns to add, and must
    pass through any other columns. Each result is replicated only for the salt values present
    in its group, so small groups incur no extra cost.
    """
    salted_df = df.withColumn(
        "_salt", pmod(xxhash64(*df.columns), lit(_NUM_SALT_BUCKETS))
    )
    aggregated_df = salted_df.groupBy(*group_by).agg(
        *aggregates, collect_set("_salt").alias("_salt")
    )
    # AQE can split a sort-merge join further at runtime, but not one converted to a broadcast join.
    results_df = (
        finalize(aggregated_df).withColumn("_salt", explode("_salt")).hint("merge")
    )
    return salted_df.join(results_df, [*group_by, "_salt"], "left").drop("_salt")


def _required_task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the task count for ``row_count`` rows, or None if session parallelism is enough."""
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK))
    )
    num_tasks = math.ceil(row_count / rows_per_task)
    # AQE coalesces partitions by their compressed size, down to one per core.
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        num_tasks
        if num_tasks > min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        else None
    )
