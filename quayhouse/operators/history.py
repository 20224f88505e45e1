"""Change tracking for a keyed table, computed for a series of batches in a single job.

Each batch is first deduplicated by key, so downstream windows process at most one row
per key and batch, regardless of how many duplicates the input contains.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    first,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from quayhouse.operators.columns import all_not_null
from quayhouse.operators.keyed import MergeRule, insert, latest_per_key, merge_versions


def classify_batch_changes(
    batches_df: DataFrame,
    rule: MergeRule,
    current_df: DataFrame | None = None,
    batch_column: str = "batch_id",
) -> DataFrame:
    """Classify the latest record per key and batch as if upserted into ``current_df`` in order.

    ``change_kind`` is ``insert``, ``update`` or ``stale``; ``before`` is the previous version.
    """
    return _compare_with_previous(
        latest_per_key(batches_df, rule.within(batch_column)),
        current_df,
        rule,
        batch_column,
    )


def change_feed(
    batches_df: DataFrame,
    rule: MergeRule,
    current_df: DataFrame | None = None,
    batch_column: str = "batch_id",
) -> DataFrame:
    """Return the inserts and updates from ``classify_batch_changes``.

    Replaying them in order rebuilds the table.
    """
    return classify_batch_changes(batches_df, rule, current_df, batch_column).filter(
        "change_kind <> 'stale'"
    )


def batch_statistics(
    batches_df: DataFrame,
    rule: MergeRule,
    current_df: DataFrame,
    batch_column: str = "batch_id",
) -> DataFrame:
    """Return each batch's row counts by upsert outcome and the resulting table row count.

    ``null_keys``, ``superseded`` (deduplicated within the batch), ``inserts``, ``updates`` and
    ``stale`` (no newer than the stored row) add up to ``row_count``.
    """
    required_columns = list(dict.fromkeys([*rule.key, *rule.order_by, batch_column]))
    count_rule = MergeRule(rule.key, rule.order_by, {"deliveries": "sum"}).within(
        batch_column
    )
    incoming_df = batches_df.select(
        *required_columns, lit(1).cast("bigint").alias("deliveries")
    )
    stored_df = current_df.select(
        *[name for name in current_df.columns if name in required_columns]
    )
    changes_df = _compare_with_previous(
        merge_versions(incoming_df, count_rule), stored_df, rule, batch_column
    )

    has_key = all_not_null(rule.key)
    change_kind = col("change_kind")
    stats_df = changes_df.groupBy(batch_column).agg(
        F.sum("deliveries").alias("row_count"),
        F.sum(when(has_key, 0).otherwise(col("deliveries"))).alias("null_keys"),
        F.sum(when(has_key, col("deliveries") - 1).otherwise(0)).alias("superseded"),
        count_if(has_key & (change_kind == "insert")).alias("inserts"),
        count_if(has_key & (change_kind == "update")).alias("updates"),
        count_if(has_key & (change_kind == "stale")).alias("stale"),
    )
    # An unpartitioned window is safe here because there is only one row per batch.
    cumulative_inserts = F.sum("inserts").over(Window.orderBy(batch_column))
    return stats_df.withColumn(
        "table_rows", cumulative_inserts + current_df.select(count("*")).scalar()
    )


def build_scd2_updates(
    open_versions_df: DataFrame | None,
    batches_df: DataFrame,
    key: Sequence[str],
    tracked_columns: Sequence[str],
    batch_column: str = "batch_id",
) -> DataFrame:
    """Return the SCD Type 2 rows that ``batches_df`` opens or closes.

    A batch opens a version when a key's ``tracked_columns`` differ from the previous version.
    A version is valid from ``from_batch`` until ``to_batch``. ``open_versions_df`` holds the
    existing history rows whose ``to_batch`` is null.
    """
    rule = MergeRule((*key, "from_batch"), tuple(tracked_columns))
    incoming_df = batches_df.select(
        *key, *tracked_columns, col(batch_column).alias("from_batch")
    )
    versions_df = latest_per_key(incoming_df, rule).withColumn(
        "version_no", lit(None).cast("bigint")
    )
    if open_versions_df is not None:
        versions_df = versions_df.unionByName(
            open_versions_df.select(*versions_df.columns)
        )

    key_window = Window.partitionBy(*key).orderBy("from_batch")
    tracked_values = struct(*tracked_columns)
    flagged_df = versions_df.withColumn(
        "_same", tracked_values.eqNullSafe(lag(tracked_values).over(key_window))
    )
    first_version_no = coalesce(first("version_no").over(key_window), lit(1))
    numbered_df = flagged_df.filter(~col("_same")).select(
        *key,
        (first_version_no + row_number().over(key_window) - 1).alias("version_no"),
        *tracked_columns,
        "from_batch",
        lead("from_batch").over(key_window).alias("to_batch"),
        flagged_df["version_no"].isNull().alias("_new"),
    )
    return numbered_df.filter(col("_new") | col("to_batch").isNotNull()).drop("_new")


def _compare_with_previous(
    incoming_df: DataFrame,
    current_df: DataFrame | None,
    rule: MergeRule,
    batch_column: str,
) -> DataFrame:
    """Compare each incoming row with the version stored at that point: the greatest prior row."""
    versions_df = incoming_df.withColumn("_incoming", lit(True))
    if current_df is not None:
        versions_df = insert(
            versions_df, current_df.withColumn("_incoming", lit(False))
        )

    order_by = rule.then_by(batch_column).order_by
    rule_columns = {name.lower() for name in (*rule.key, *order_by)}
    payload_columns = [
        name for name in incoming_df.columns if name.lower() not in rule_columns
    ]
    preceding_window = (
        Window.partitionBy(*rule.key)
        .orderBy("_incoming", batch_column)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    row_struct = struct(*order_by, *payload_columns)
    change_kind = (
        when(col("before").isNull(), "insert")
        .when(row_struct > col("before"), "update")
        .otherwise("stale")
    )
    return (
        versions_df.withColumn("before", F.max(row_struct).over(preceding_window))
        .filter("_incoming")
        .select(*incoming_df.columns, change_kind.alias("change_kind"), "before")
    )
