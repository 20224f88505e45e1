"""Queries that run the data quality reports on a data directory."""

import functools
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quayhouse.domain.posts import DECLARED_SCHEMA
from quayhouse.domain.ticks import REQUIRED_SCHEMA
from quayhouse.functions.time import micros_between
from quayhouse.quality import profile, raw_json, ticks, validation
from quayhouse.sources.datasets import LOAD_TIME, read_dataset
from quayhouse.tables import CopyOnWriteTable, Target

EXPECTED_SCHEMAS = {
    "crypto_ticks": REQUIRED_SCHEMA,
    "stored_ticks": REQUIRED_SCHEMA,
    "posts": DECLARED_SCHEMA,
}

RELATIONSHIPS = {
    "crypto_ticks.id": "coins.id",
    "stored_ticks.id": "coins.id",
    "coins.quote_id": "coins.id",
    "coins.successor_id": "coins.id",
    "crypto_ticks.venue_id": "venues.venue_id",
    "stored_ticks.venue_id": "venues.venue_id",
}


def validate_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count column, type and key violations per table and check."""
    reports = [
        validation.validate_schema(
            read_dataset(spark, data_dir, name), schema, ["id"]
        ).select(lit(name).alias("table_name"), "*")
        for name, schema in EXPECTED_SCHEMAS.items()
    ]
    return functools.reduce(lambda a, b: a.union(b), reports)


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coin and venue foreign keys that are missing from their parent tables."""
    read = functools.cache(functools.partial(read_dataset, spark, data_dir))
    reports = []
    for child, parent in RELATIONSHIPS.items():
        (table, column), (parent_table, parent_column) = child.split("."), parent.split(
            "."
        )
        orphans_df = validation.find_orphan_keys(
            read(table), column, read(parent_table), parent_column
        )
        reports.append(orphans_df.select(lit(child).alias("child_column"), "*"))
    return functools.reduce(lambda a, b: a.union(b), reports)


def reconcile_source_and_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored table with the source for each coin."""
    source_df = read_dataset(spark, data_dir, "crypto_ticks")
    return ticks.reconcile(source_df, read_dataset(spark, data_dir, "stored_ticks"))


def conflicting_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event times at which a coin has ticks with conflicting values."""
    return ticks.conflicting_versions(read_dataset(spark, data_dir, "crypto_ticks"))


def source_freshness(
    spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Report feed freshness and the number of late-arriving ticks per venue."""
    source_df = read_dataset(spark, data_dir, "crypto_ticks")
    return ticks.source_freshness(
        source_df, read_dataset(spark, data_dir, "venues"), now
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than 30 minutes in each venue's feed."""
    return ticks.feed_outages(read_dataset(spark, data_dir, "crypto_ticks"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks whose price deviates from the coin's daily median by more than 20%."""
    return ticks.price_outliers(read_dataset(spark, data_dir, "crypto_ticks"))


def profile_tick_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts, cardinality and skew for each source column and batch."""
    return profile.profile_columns(read_dataset(spark, data_dir, "crypto_ticks"))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each venue's per-batch and cumulative distinct coins from stored sketches."""
    ticks_df = read_dataset(spark, data_dir, "crypto_ticks").dropna(
        subset=["id", "venue_id"]
    )
    sketch_table = CopyOnWriteTable(
        spark, Target.scratch(spark, "sketches"), ("batch_id",)
    )
    profile.store_key_sketches(sketch_table, ticks_df, "id", ["venue_id"])
    return profile.estimate_distinct_keys(sketch_table, ["venue_id"])


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 tick arrival lag per venue, in microseconds."""
    lag_df = (
        read_dataset(spark, data_dir, "crypto_ticks")
        .filter("venue_id IS NOT NULL AND last_updated IS NOT NULL")
        .select("venue_id", micros_between("last_updated", "received_at").alias("lag"))
    )
    quantiles = {"lag_p50": 0.5, "lag_p95": 0.95, "lag_p99": 0.99}
    return profile.approx_quantiles(lag_df, ["venue_id"], "lag", quantiles)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coins that account for at least 1% of the source rows with a non-null id."""
    return profile.hot_keys(read_dataset(spark, data_dir, "crypto_ticks"), "id")


def infer_posts_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the field names and types of the line-delimited posts."""
    return raw_json.infer_fields(
        read_dataset(spark, data_dir, "post_lines"), "raw_line"
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's fields and their types per batch."""
    return raw_json.schema_drift(read_dataset(spark, data_dir, "tick_messages"))


def quarantine_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid feed messages and read them back with their rejection reasons."""
    messages_df = read_dataset(spark, data_dir, "tick_messages")
    return raw_json.quarantine_messages(
        spark, messages_df, Target.scratch(spark, "quarantine")
    )


def audit_post_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each post file's parse status and its missing, mistyped and duplicate id counts."""
    return raw_json.audit_post_files(read_dataset(spark, data_dir, "post_files"))
