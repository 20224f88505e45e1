"""Example queries that write, read and maintain tables using a folder of datasets.

Batch arguments are 1-based positions: 1 is the source's first batch, whatever its ``batch_id``.
"""

import functools
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    struct,
    unix_seconds,
    when,
)

from quayhouse.domain.ticks import (
    ALL_COLUMNS,
    BY_EVENT_TIME,
    KEY,
    QUOTE_COLUMNS,
    TRACKED_COLUMNS,
    filter_valid_id_and_time,
    with_tick_day,
)
from quayhouse.functions.time import HOUR, floor_time, timestamp_literal
from quayhouse.operators.columns import add_constant, drop_null_keys
from quayhouse.operators.keyed import latest_per_key
from quayhouse.operators.schema import align_to_schema
from quayhouse.sources.datasets import (
    batch_ids,
    nth_batch_id,
    read_dataset,
    split_last_batch,
)
from quayhouse.storage import materialize
from quayhouse.tables import (
    AppendOnceTable,
    CopyOnWriteTable,
    MergeOnReadTable,
    Target,
    catalog,
)
from quayhouse.tables.append_once import APPEND_NO
from quayhouse.tables.rejects import quarantine_null_keys

DELETED_AT = datetime(2024, 1, 29, tzinfo=UTC)


def overwrite_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table of stored ticks with the raw source and return its contents."""
    table = CopyOnWriteTable(spark, Target.scratch(spark, "ticks"))
    table.overwrite(read_dataset(spark, data_dir, "stored_ticks"))
    table.overwrite(
        read_dataset(spark, data_dir, "crypto_ticks").select(*QUOTE_COLUMNS)
    )
    return table.read()


def write_unpartitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered post, from a flat table that was written with one task per core."""
    table = CopyOnWriteTable(spark, Target.scratch(spark, "posts"))
    table.overwrite(
        read_dataset(spark, data_dir, "posts"), spark.sparkContext.defaultParallelism
    )
    return table.read()


def upsert_copy_on_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last batch and return each coin's latest daily tick, flagging rewritten days."""
    earlier_df, last_batch_df = split_last_batch(_read_ticks(spark, data_dir))
    table = CopyOnWriteTable(spark, Target.scratch(spark, "daily_ticks"), ("tick_day",))
    table.upsert(with_tick_day(filter_valid_id_and_time(earlier_df)), BY_EVENT_TIME)
    rewritten_partitions = table.upsert(
        with_tick_day(filter_valid_id_and_time(last_batch_df)), BY_EVENT_TIME
    )
    is_rewritten = table.is_in(rewritten_partitions).alias("touched")
    return table.read().select("tick_day", *TRACKED_COLUMNS, is_rewritten)


def upsert_across_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into a table partitioned by venue and flag the coins that changed partition."""
    updates_df = drop_null_keys(_read_ticks(spark, data_dir), KEY)
    stored_df = align_to_schema(
        read_dataset(spark, data_dir, "stored_ticks"), updates_df.schema
    )
    table = CopyOnWriteTable(spark, Target.scratch(spark, "venue_ticks"), ("venue_id",))
    table.overwrite(stored_df)
    table.upsert(updates_df, BY_EVENT_TIME, across_partitions=True)

    original_venues_df = stored_df.select("id", struct("venue_id").alias("origin"))
    has_moved = coalesce(col("origin") != struct("venue_id"), lit(False))
    return (
        table.read()
        .join(original_venues_df, "id", "left")
        .select(*TRACKED_COLUMNS, has_moved.alias("moved"))
    )


def evolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert data with four new columns into the stored ticks and return the result."""
    table = CopyOnWriteTable(spark, Target.scratch(spark, "ticks"))
    table.overwrite(read_dataset(spark, data_dir, "stored_ticks"))
    table.upsert(
        drop_null_keys(read_dataset(spark, data_dir, "crypto_ticks"), KEY),
        BY_EVENT_TIME,
    )
    return table.read().select(*ALL_COLUMNS)


def append_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all batches without rewriting the base, retry the last, and return the changes."""
    source_df = read_dataset(spark, data_dir, "crypto_ticks")
    table = _create_table_from_stored_ticks(spark, data_dir, source_df)
    valid_df = quarantine_null_keys(spark, source_df, KEY, table.target, "batch_id")
    table.append(valid_df)
    table.append(valid_df.filter(col("batch_id") == table.last_batch()))
    return table.changes().select(*ALL_COLUMNS)


def read_views(spark: SparkSession, data_dir: str, base_through: int = 4) -> DataFrame:
    """Return the read-optimized and real-time views of a table with pending batches."""
    source_df = _read_ticks(spark, data_dir)
    in_base = col("batch_id") <= nth_batch_id(batch_ids(source_df), base_through)
    table = _create_empty_table(spark)
    table.overwrite(drop_null_keys(source_df.filter(in_base), KEY))
    table.append(drop_null_keys(source_df.filter(~in_base), KEY))
    return _union_with_labels(
        "reading", ro=table.read_optimized(), rt=table.real_time()
    )


def compaction_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each pending batch that are merged and then discarded at read time."""
    source_df = _read_ticks(spark, data_dir)
    table = _create_table_from_stored_ticks(spark, data_dir, source_df)
    table.append(drop_null_keys(source_df, KEY))
    return table.backlog()


def compact_changes(spark: SparkSession, data_dir: str, through: int = 6) -> DataFrame:
    """Compact the first ``through`` batches into the base and return the read-optimized table."""
    source_df = _read_ticks(spark, data_dir)
    table = _create_table_from_stored_ticks(spark, data_dir, source_df)
    table.append(drop_null_keys(source_df, KEY))
    table.compact(nth_batch_id(batch_ids(source_df), through))
    return table.read_optimized()


def read_snapshot(spark: SparkSession, data_dir: str, as_of: int = 5) -> DataFrame:
    """Load all batches, then time travel to the snapshot after batch ``as_of``."""
    table, source_batch_ids = _create_table_with_all_batches(spark, data_dir)
    return table.snapshot(nth_batch_id(source_batch_ids, as_of))


def read_incremental(
    spark: SparkSession, data_dir: str, after: int = 3, through: int = 6
) -> DataFrame:
    """Return the rows changed between batches ``after`` (exclusive) and ``through`` (inclusive)."""
    table, source_batch_ids = _create_table_with_all_batches(spark, data_dir)
    return table.changed_between(
        nth_batch_id(source_batch_ids, after), nth_batch_id(source_batch_ids, through)
    )


def retain_latest_batches(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Expire all but the latest ``num_batches`` snapshots and return every row still stored."""
    table, source_batch_ids = _create_table_with_all_batches(spark, data_dir)
    table.retain_from(nth_batch_id(source_batch_ids, -num_batches))
    return _union_with_labels(
        "layer", base=table.read_optimized(), changes=table.changes()
    )


def withdraw_bad_batch(
    spark: SparkSession, data_dir: str, position: int = 7
) -> DataFrame:
    """Roll back one batch and return its published rows along with their replacements."""
    table, source_batch_ids = _create_table_with_all_batches(spark, data_dir)
    offset_past_end = max(position - len(source_batch_ids), 0)
    rolled_back_df = table.withdraw(
        nth_batch_id(source_batch_ids, position) + offset_past_end
    )
    table.clean()
    return rolled_back_df.select(
        "id",
        when(isnull("restored"), "removed").otherwise("restored").alias("outcome"),
        col("seq").alias("withdrawn_seq"),
        *[f"restored.{name}" for name in ("seq", "last_updated", "price", "batch_id")],
    )


def read_during_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demonstrate snapshot isolation for SQL readers during upserts and compaction.

    Upserts the earlier batches, upserts the last batch, then compacts the table. Before each
    step, a query resolves the table by name and then runs concurrently with that step.
    Each query returns exactly the snapshot it started with.
    """
    source_df = _read_ticks(spark, data_dir)
    earlier_df, last_batch_df = split_last_batch(drop_null_keys(source_df, KEY))
    table = _create_table_from_stored_ticks(spark, data_dir, source_df)
    steps = {
        "first_upsert": lambda: table.append(earlier_df),
        "second_upsert": lambda: table.append(last_batch_df),
        "compaction": table.compact,
    }
    futures = {}
    with ThreadPoolExecutor(len(steps)) as pool:
        for name, step in steps.items():
            snapshot_df = spark.sql(f"SELECT * FROM {table.name}")
            run_query = inheritable_thread_target(spark)(materialize)
            futures[name] = pool.submit(run_query, snapshot_df, "reading")
            step()
    return _union_with_labels(
        "during", **{name: future.result() for name, future in futures.items()}
    )


def sync_catalog_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the catalog's partitions after registering, syncing and re-registering a folder."""
    earlier_df, last_batch_df = split_last_batch(read_dataset(spark, data_dir, "posts"))
    table = CopyOnWriteTable(spark, Target.scratch(spark, "posts"), ("batch_id",))

    def count_by_partition() -> DataFrame:
        counts = count("*").alias("row_count"), count_distinct("id").alias("id_count")
        return table.read().groupBy("batch_id").agg(*counts)

    table.overwrite(earlier_df)
    folder = table.location()
    registered_df = materialize(count_by_partition(), "registered")

    last_batch_df.write.partitionBy("batch_id").parquet(folder, mode="append")
    catalog.sync_partitions(spark, table.name)
    synced_df = materialize(count_by_partition(), "synced")

    catalog.drop_tables(spark, [table.name])
    catalog.register_table(
        spark, table.name, folder, last_batch_df.schema, table.partition_by
    )
    return _union_with_labels(
        "stage",
        registered=registered_df,
        synced=synced_df,
        restored=count_by_partition(),
    )


def publish_plain_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``_ro`` files as an external engine would, after a refresh and after an upsert.

    No view, merge or filter is needed because the files contain only current rows.
    """
    earlier_df, last_batch_df = split_last_batch(
        read_dataset(spark, data_dir, "crypto_ticks")
    )
    table = _create_empty_table(spark)

    def read_base_files() -> DataFrame:
        location = catalog.describe_table(spark, f"{table.name}_ro")["Location"]
        return spark.read.parquet(location).select(*ALL_COLUMNS)

    table.overwrite(drop_null_keys(earlier_df, KEY))
    refreshed_df = read_base_files()
    table.append(drop_null_keys(last_batch_df, KEY))
    table.compact()
    return _union_with_labels(
        "moment", refreshed=refreshed_df, republished=read_base_files()
    )


def reopen_table_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover both keyed table types from their folders after dropping their catalog entries.

    Each table is refreshed twice and upserted once, so its folder also contains obsolete rows
    that must not reappear.
    """
    stored_df = read_dataset(spark, data_dir, "stored_ticks")
    splits = split_last_batch(_read_ticks(spark, data_dir))
    earlier_df, last_batch_df = (drop_null_keys(df, KEY) for df in splits)
    mor_table = _create_empty_table(spark)
    cow_table = CopyOnWriteTable(
        spark, Target.scratch(spark, "venue_ticks"), ("venue_id",)
    )
    for df in (align_to_schema(stored_df, earlier_df.schema), earlier_df):
        mor_table.overwrite(df)
        cow_table.overwrite(latest_per_key(df, BY_EVENT_TIME))
    mor_table.append(last_batch_df)
    cow_table.upsert(last_batch_df, BY_EVENT_TIME, across_partitions=True)

    def drop_and_recover(table: MergeOnReadTable | CopyOnWriteTable) -> DataFrame:
        catalog.drop_tables(
            spark, catalog.list_tables_with_prefix(spark, "default", table.target.name)
        )
        folder_df = table.read_folder()
        table.reopen()
        return _union_with_labels("route", folder=folder_df, name=table.read())

    return _union_with_labels(
        "table_type",
        merge_on_read=drop_and_recover(mor_table),
        copy_on_write=drop_and_recover(cow_table),
    )


def delete_keys(
    spark: SparkSession, data_dir: str, after: int = 5, as_of: datetime = DELETED_AT
) -> DataFrame:
    """Delete superseded coins between batches, compact, load the rest and return the table."""
    source_df = _read_ticks(spark, data_dir)
    is_before_delete = col("batch_id") <= nth_batch_id(batch_ids(source_df), after)
    superseded_coins_df = read_dataset(spark, data_dir, "coins").filter(
        "successor_id IS NOT NULL"
    )
    table = _create_table_from_stored_ticks(spark, data_dir, source_df)
    table.append(drop_null_keys(source_df.filter(is_before_delete), KEY))
    table.delete(superseded_coins_df, timestamp_literal(as_of))
    table.compact()
    table.append(drop_null_keys(source_df.filter(~is_before_delete), KEY))
    return table.read()


def compact_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the completed batches of a history table written as hourly appends.

    Returns each tick with its batch's partition counts before and after compaction, and its
    batch's final file count.
    """
    ticks_df = read_dataset(spark, data_dir, "crypto_ticks")
    hour = unix_seconds(floor_time("received_at", HOUR))
    history = AppendOnceTable(spark, Target.scratch(spark, "history"), "seq")
    history.store(
        ticks_df.distinct().withColumn(APPEND_NO, hour).hint("rebalance", APPEND_NO)
    )

    before_df = history.layout().select(
        "batch_id", col("partitions").alias("partitions_before")
    )
    before_df = materialize(before_df, "layout")
    history.compact()
    after_df = history.layout().toDF("batch_id", "partitions_after", "files_after")
    counts_df = materialize(before_df.join(after_df, "batch_id"), "layout")
    return (
        history.read()
        .join(counts_df, "batch_id")
        .select(*ticks_df.columns, *counts_df.columns[1:])
    )


def drop_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop a table's three catalog entries twice; report the results and rows left in its files."""
    table = _create_table_from_stored_ticks(
        spark, data_dir, _read_ticks(spark, data_dir)
    )
    labels = dict(zip(table.names, ("table", "ro", "rt"), strict=True))
    dfs_by_name = {name: spark.table(name) for name in labels}
    first_drop, second_drop = (
        catalog.drop_tables(spark, table.names) for _ in range(2)
    )
    reports = {
        label: dfs_by_name[name].agg(
            lit(first_drop[name]).alias("first_drop"),
            lit(second_drop[name]).alias("second_drop"),
            count("*").alias("rows_in_files"),
        )
        for name, label in labels.items()
    }
    return _union_with_labels("reading", **reports)


def _read_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "crypto_ticks").select(*TRACKED_COLUMNS)


def _create_empty_table(spark: SparkSession) -> MergeOnReadTable:
    return MergeOnReadTable(spark, Target.scratch(spark, "ticks"), BY_EVENT_TIME)


def _create_table_from_stored_ticks(
    spark: SparkSession, data_dir: str, reference_df: DataFrame
) -> MergeOnReadTable:
    table = _create_empty_table(spark)
    table.overwrite(
        align_to_schema(
            read_dataset(spark, data_dir, "stored_ticks"), reference_df.schema
        )
    )
    return table


def _create_table_with_all_batches(
    spark: SparkSession, data_dir: str
) -> tuple[MergeOnReadTable, list[int]]:
    """Create a table with every source batch pending and return it with the batch IDs."""
    source_df = _read_ticks(spark, data_dir)
    table = _create_empty_table(spark)
    table.append(drop_null_keys(source_df, KEY))
    return table, batch_ids(source_df)


def _union_with_labels(label_column: str, **parts: DataFrame) -> DataFrame:
    """Union ``parts``, adding a leading ``label_column`` that holds each part's name."""
    labelled_dfs = [
        add_constant(df, label_column, label).select(label_column, *df.columns)
        for label, df in parts.items()
    ]
    return functools.reduce(lambda a, b: a.unionByName(b), labelled_dfs)
