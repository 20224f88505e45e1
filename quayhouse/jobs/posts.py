"""Jobs that ingest posts from raw JSON files and typed batches."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quayhouse.domain.posts import (
    BY_LOAD,
    CONTENT_COLUMNS,
    DECLARED_SCHEMA,
    KEY,
    WIDE_SCHEMA,
    parse_posts,
)
from quayhouse.operators.columns import (
    DEFAULT_PARTITION,
    add_constant,
    drop_null_keys,
    stamp_ingest_time,
)
from quayhouse.operators.history import build_scd2_updates
from quayhouse.operators.keyed import MergeRule, latest_per_key
from quayhouse.sources.datasets import batch_ids
from quayhouse.sources.json_files import read_json_files, read_json_lines
from quayhouse.storage import discarding_intermediates, materialize
from quayhouse.tables import CopyOnWriteTable, MergeOnReadTable, Target, catalog
from quayhouse.tables.rejects import quarantine_null_keys

log = logging.getLogger(__name__)


def ingest_posts(
    spark: SparkSession,
    input_folder: str,
    target: Target,
    load_time: datetime | None = None,
) -> CopyOnWriteTable:
    """Run a full refresh from line-delimited JSON, deduplicating by id and keeping all fields.

    Posts with a null id are dropped. ``created_at`` is set to ``load_time`` on every row.
    """
    posts = read_json_lines(spark, input_folder, required=WIDE_SCHEMA)
    timestamped_df = _add_load_metadata(
        drop_null_keys(posts.withColumnRenamed("userId", "userid"), KEY), load_time
    )
    table = _open_partitioned_posts_table(spark, target)
    table.overwrite(
        latest_per_key(timestamped_df, MergeRule(KEY, ("created_at", *CONTENT_COLUMNS)))
    )
    log.info("Published %s", table.name)
    return table


def ingest_posts_typed(
    spark: SparkSession,
    input_folder: str,
    target: Target,
    load_time: datetime | None = None,
    parallelism: int | None = None,
) -> CopyOnWriteTable:
    """Run a full refresh from multi-line JSON with the declared schema, keeping duplicate ids.

    ``ingest_time`` is set to ``load_time`` on every row. ``parallelism`` sets the number of
    write tasks; if omitted, each read task writes its own rows without a shuffle.
    """
    posts = read_json_files(spark, input_folder, DECLARED_SCHEMA)
    timestamped_df = stamp_ingest_time(
        posts.withColumnRenamed("userId", "userid"), "ingest_time", load_time
    )
    table = CopyOnWriteTable(spark, target)
    with discarding_intermediates(spark):
        materialized_df = materialize(timestamped_df, "posts")
        table.overwrite(
            quarantine_null_keys(spark, materialized_df, KEY, target), parallelism
        )
    log.info("Published %s", table.name)
    return table


def insert_posts(
    spark: SparkSession, delivery: DataFrame, target: Target
) -> CopyOnWriteTable:
    """Append a batch without deduplicating. Existing rows with the same id are not replaced."""
    table = CopyOnWriteTable(spark, target)
    table.insert(quarantine_null_keys(spark, delivery, KEY, target, "batch_id"))
    return table


def ingest_new_posts(
    spark: SparkSession, posts: DataFrame, target: Target
) -> CopyOnWriteTable:
    """Upsert each batch above the table's high-water mark in order; the latest batch wins.

    Each batch gets a single ``created_at``, which is non-decreasing even if the clock moves back.
    """
    table = _open_partitioned_posts_table(spark, target)
    properties = catalog.properties(spark, table.name)
    valid_df = drop_null_keys(posts, KEY)
    loaded_at = datetime.now(UTC)
    if "last_batch" in properties:
        valid_df = valid_df.filter(col("batch_id") > int(properties["last_batch"]))
        loaded_at = datetime.fromisoformat(properties["loaded_at"])

    for batch_id in batch_ids(valid_df):
        loaded_at = max(loaded_at, datetime.now(UTC))
        table.upsert(
            _add_load_metadata(valid_df.filter(col("batch_id") == batch_id), loaded_at),
            BY_LOAD,
        )
        catalog.set_properties(
            spark, table.name, last_batch=batch_id, loaded_at=loaded_at
        )
    if not table.exists():
        table.overwrite(_add_load_metadata(valid_df, loaded_at))
    return table


def merge_post_sources(
    spark: SparkSession, lines_df: DataFrame, files_df: DataFrame, target: Target
) -> CopyOnWriteTable:
    """Run a full refresh from the archives of both raw formats, deduplicating by id.

    The latest batch wins. Within a batch, ``lines_df`` takes precedence over ``files_df``.
    """
    line_posts = add_constant(
        parse_posts(lines_df, "raw_line", "batch_id"), "origin", "lines"
    )
    file_posts = add_constant(
        parse_posts(files_df, "raw_text", "batch_id"), "origin", "files"
    )
    posts = drop_null_keys(line_posts.unionByName(file_posts), KEY)
    table = CopyOnWriteTable(spark, target)
    table.overwrite(
        latest_per_key(posts, MergeRule(KEY, ("batch_id", "origin", *CONTENT_COLUMNS)))
    )
    return table


def extend_post_history(
    spark: SparkSession, posts: DataFrame, target: Target
) -> MergeOnReadTable:
    """Apply batches above the table's high-water mark to the SCD Type 2 post history.

    The history is scanned, but only versions of the incoming posts are shuffled, and only newly
    opened or closed versions are written.
    """
    table = MergeOnReadTable(spark, target, MergeRule((*KEY, "version_no")))
    pending_df = drop_null_keys(posts, KEY)
    if (high_water_mark := table.last_batch()) is not None:
        pending_df = pending_df.filter(col("batch_id") > high_water_mark)
    max_batch_id = pending_df.agg(F.max("batch_id")).first()[0]
    if max_batch_id is None and table.exists():
        return table

    incoming_df = pending_df.filter(col("batch_id") <= max_batch_id)
    with discarding_intermediates(spark):
        current_df = (
            None
            if high_water_mark is None
            else table.lookup(incoming_df, KEY).filter("is_current")
        )
        updates_df = build_scd2_updates(
            current_df, incoming_df, KEY, CONTENT_COLUMNS
        ).withColumns(
            {
                "is_current": col("to_batch").isNull(),
                "batch_id": lit(max_batch_id).cast("bigint"),
            }
        )
        table.append(updates_df, through_batch=max_batch_id)
    return table


def _open_partitioned_posts_table(
    spark: SparkSession, target: Target
) -> CopyOnWriteTable:
    return CopyOnWriteTable(
        spark, target, ("partition_col",), "snappy", cluster_writes=False
    )


def _add_load_metadata(posts: DataFrame, load_time: datetime | None) -> DataFrame:
    timestamped_df = stamp_ingest_time(posts, "created_at", load_time)
    return add_constant(timestamped_df, "partition_col", DEFAULT_PARTITION)
