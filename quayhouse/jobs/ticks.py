"""Jobs that ingest the operational tick table into a keyed table of the latest tick per coin."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quayhouse.domain.ticks import BY_EVENT_TIME
from quayhouse.operators.columns import drop_null_keys, preview
from quayhouse.operators.keyed import MergeRule
from quayhouse.sources.jdbc import Source, extracted, read_source
from quayhouse.storage import discarding_intermediates, materialize
from quayhouse.tables import MergeOnReadTable, Target
from quayhouse.tables.merge_on_read import WRITE_COUNT
from quayhouse.tables.rejects import quarantine_null_keys

log = logging.getLogger(__name__)

_WRITE_COUNT_RULE = replace(BY_EVENT_TIME, combine={WRITE_COUNT: "sum"})


def preview_source(
    spark: SparkSession, source: Source, n: int = 10, order_by: Sequence[str] = ()
) -> DataFrame:
    """Print and return ``n`` untruncated source rows to check the connection."""
    preview_df = materialize(
        preview(read_source(spark, source), n, order_by), "preview"
    )
    preview_df.show(n, truncate=False)
    return preview_df


def ingest_ticks(
    spark: SparkSession,
    source: Source,
    target: Target,
    rule: MergeRule = BY_EVENT_TIME,
    *,
    buckets: int | None = None,
    drop_first: bool = True,
    audit: Callable[[DataFrame], None] | None = None,
) -> MergeOnReadTable:
    """Run a full refresh, overwriting the table with the latest tick per key from ``source``.

    Uses write-audit-publish: all rows are staged before the catalog changes, so a run that fails
    before publishing leaves the old table readable and is safe to retry. ``audit`` receives the
    staged rows and can reject them by raising. The old table and its ``_ro`` and ``_rt`` catalog
    entries are then dropped and re-registered. With ``drop_first=False`` they are updated in
    place, without interrupting readers.
    """
    table = MergeOnReadTable(spark, target, rule, buckets=buckets)
    with discarding_intermediates(spark):
        source_df = extracted(read_source(spark, source), source)
        staged = table.stage(drop_null_keys(source_df, rule.key))
        if audit is not None:
            audit(staged.read(spark))
        quarantine_null_keys(spark, source_df, rule.key, target)
    table.publish(staged, drop_first=drop_first)
    log.info("Published %s", ", ".join(table.names))
    return table


def start_incremental_ticks(
    spark: SparkSession, existing_df: DataFrame, target: Target
) -> MergeOnReadTable:
    """Bootstrap a table for ``ingest_new_ticks`` from ``existing_df``, adding ``write_count``.

    ``write_count`` is the number of batches that inserted or updated each key. Maintaining it
    requires a key lookup on every run, which a table created by a full refresh avoids.
    """
    table = MergeOnReadTable(spark, target, _WRITE_COUNT_RULE)
    missing_columns = {
        name: lit(None)
        for name in ("batch_id", "seq")
        if name not in existing_df.columns
    }
    defaults = {**missing_columns, WRITE_COUNT: lit(0)}
    table.overwrite(
        existing_df.withColumns(
            {name: value.cast("bigint") for name, value in defaults.items()}
        )
    )
    return table


def ingest_new_ticks(
    spark: SparkSession, source: Source, target: Target
) -> MergeOnReadTable:
    """Read batches above the table's high-water mark and upsert them by event time.

    Batches must appear in the source atomically and in order. The high-water mark advances only
    after the rows are published, so a failed run is safe to retry. A run with no new batches is
    a no-op. An existing table keeps its own merge rule.
    """
    table = MergeOnReadTable.open(spark, target, rule_if_new=BY_EVENT_TIME)
    pending_df = read_source(spark, source)
    if (high_water_mark := table.last_batch()) is not None:
        pending_df = pending_df.filter(col("batch_id") > high_water_mark)
    max_batch_id = pending_df.agg(F.max("batch_id")).first()[0]
    if max_batch_id is None:
        log.info("%s is up to date", table.name)
        return table

    with discarding_intermediates(spark):
        # The upper bound excludes batches that arrive in a live source during this run.
        incoming_df = extracted(
            pending_df.filter(col("batch_id") <= max_batch_id), source
        )
        valid_df = quarantine_null_keys(
            spark, incoming_df, table.rule.key, target, "batch_id"
        )
        if table.rule == _WRITE_COUNT_RULE:
            valid_df = table.with_write_counts(valid_df)
        table.append(valid_df, through_batch=max_batch_id)
    log.info("Loaded %s through batch %s", table.name, max_batch_id)
    return table
