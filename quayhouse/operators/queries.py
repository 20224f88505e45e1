"""Queries that apply the operators to a directory of datasets."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayhouse.domain.ticks import BY_ARRIVAL, BY_EVENT_TIME, KEY, TRACKED_COLUMNS
from quayhouse.operators import columns, history, keyed
from quayhouse.operators.chains import resolve_chains
from quayhouse.sources.datasets import LOAD_TIME, read_dataset


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source posts with a non-null ID."""
    return columns.drop_null_keys(read_dataset(spark, data_dir, "posts"), KEY)


def stamp_ingest_time(
    spark: SparkSession, data_dir: str, ingest_time: datetime = LOAD_TIME
) -> DataFrame:
    """Add the same ``ingest_time`` to every source post."""
    return columns.stamp_ingest_time(
        read_dataset(spark, data_dir, "posts"), "ingest_time", ingest_time
    )


def add_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the post table's single partition value to every source post as ``partition_col``."""
    posts_df = read_dataset(spark, data_dir, "posts")
    return columns.add_constant(posts_df, "partition_col", columns.DEFAULT_PARTITION)


def derive_record_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each tick's record key and its venue partition path for each directory layout."""
    derived_df = columns.derive_record_keys(
        _read_keyed_ticks(spark, data_dir), "id", "venue_id"
    )
    return derived_df.select(
        "seq", "record_key", "plain_path", "named_path", "flat_path"
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest tick for each coin without writing anything."""
    return keyed.latest_per_key(_read_keyed_ticks(spark, data_dir), BY_EVENT_TIME)


def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run an upsert of all source ticks and return the change kind for each coin."""
    batch_df = _read_keyed_ticks(spark, data_dir).select("id", *BY_EVENT_TIME.order_by)
    return keyed.classify_changes(
        _read_stored_ticks(spark, data_dir), batch_df, BY_EVENT_TIME
    ).select(
        "id",
        "change_kind",
        "seq",
        "last_updated",
        col("stored.last_updated").alias("stored_last_updated"),
    )


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored ticks after an upsert ordered by event time, regardless of arrival."""
    batch_df = _read_keyed_ticks(spark, data_dir).select(*TRACKED_COLUMNS)
    return keyed.upsert(_read_stored_ticks(spark, data_dir), batch_df, BY_EVENT_TIME)


def upsert_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored ticks after an upsert ordered by batch, regardless of event time."""
    batch_df = _read_keyed_ticks(spark, data_dir).select(*TRACKED_COLUMNS)
    return keyed.upsert(_read_stored_ticks(spark, data_dir), batch_df, BY_ARRIVAL)


def upsert_keeping_known_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's last non-null price, volume and market cap.

    Each value may come from a different tick.
    """
    value_columns = ["last_updated", "price", "volume", "market_cap"]
    versions_df = keyed.insert(
        _read_stored_ticks(spark, data_dir), _read_keyed_ticks(spark, data_dir)
    )
    return keyed.last_known_values(versions_df, BY_EVENT_TIME, value_columns).select(
        "id",
        *[col(name)["value"].alias(name) for name in value_columns],
        col("price.last_updated").alias("price_updated"),
    )


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes from upserting each batch into an empty tick table, with old values."""
    value_columns = ["seq", "last_updated", "price"]
    batches_df = _read_keyed_ticks(spark, data_dir).select(
        "batch_id", "id", *value_columns
    )
    old_values = [col("before")[name].alias(f"old_{name}") for name in value_columns]
    changes_df = history.change_feed(batches_df, BY_EVENT_TIME)
    return changes_df.select(
        "batch_id", "id", "change_kind", *value_columns, *old_values
    )


def batch_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts by outcome for each batch when upserted into the stored ticks."""
    batches_df = read_dataset(spark, data_dir, "crypto_ticks")
    return history.batch_statistics(
        batches_df, BY_EVENT_TIME, _read_stored_ticks(spark, data_dir)
    )


def resolve_coin_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each listed coin to its final successor and add that successor's stored price."""
    resolved_df = resolve_chains(
        read_dataset(spark, data_dir, "coins"), "id", "successor_id"
    )
    prices_df = _read_stored_ticks(spark, data_dir).selectExpr(
        "id AS final_id", "price AS final_price"
    )
    return resolved_df.join(prices_df, "final_id", "left").select(
        *resolved_df.columns, "final_price"
    )


def _read_keyed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return columns.drop_null_keys(read_dataset(spark, data_dir, "crypto_ticks"), KEY)


def _read_stored_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "stored_ticks")
