"""Streaming ingestion of ticks, raw feed messages and post files."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    regexp_extract,
    timestamp_micros,
    unix_micros,
    when,
)

from quayhouse.domain import feed, posts, ticks
from quayhouse.functions.time import MINUTE, to_micros
from quayhouse.operators.columns import drop_null_keys
from quayhouse.operators.keyed import MergeRule
from quayhouse.sources.datasets import expecting_small_files, stream_parquet
from quayhouse.sources.json_files import stream_json_files
from quayhouse.storage import discarding_intermediates, materialize
from quayhouse.streaming.runner import (
    MICRO_BATCH,
    StreamRun,
    is_batch_committed,
    with_micro_batch_id,
)
from quayhouse.tables import (
    AppendOnceTable,
    CopyOnWriteTable,
    MergeOnReadTable,
    Target,
    catalog,
)
from quayhouse.tables.rejects import quarantine_null_keys

_FILE_ID_PATTERN = r"[/=](-?\d+)\.json(/[^/]+)?$"


def ingest_feed(
    spark: SparkSession, feed_folder: str, target: Target, run: StreamRun
) -> MergeOnReadTable:
    """Upsert the latest valid tick per coin from a folder of raw messages stored as Parquet."""
    messages_df = stream_parquet(
        spark, feed_folder, feed.MESSAGE_SCHEMA, run.batch_bytes
    )
    return ingest_messages(messages_df, target, run)


def ingest_messages(
    messages_df: DataFrame, target: Target, run: StreamRun
) -> MergeOnReadTable:
    """Upsert the latest valid tick per coin. Invalid messages go to ``<name>_quarantine`` once."""
    spark = messages_df.sparkSession
    table = run.keyed_table(spark, target, feed.BY_EVENT_TIME)
    quarantine_table = AppendOnceTable(
        spark, target.sibling("quarantine"), "message_id"
    )

    def write_batch(parsed_df: DataFrame, micro_batch_id: int) -> None:
        parsed_df.persist()
        try:
            run.append_once(
                quarantine_table, feed.get_invalid_messages(parsed_df), micro_batch_id
            )
            run.merge(table, feed.get_valid_ticks(parsed_df), micro_batch_id)
        finally:
            parsed_df.unpersist()

    invalid_payload = when(isnotnull("reason"), col("payload"))
    run.process(
        feed.parse_messages(messages_df).withColumn("payload", invalid_payload),
        target,
        write_batch,
    )
    return table


def replay_quarantine(spark: SparkSession, target: Target) -> DataFrame:
    """Repair and upsert quarantined messages whose only error is a known timestamp format.

    Repaired messages move to ``<name>_repaired``, whose ticks are returned. Each step is idempotent
    and the quarantine is updated last, so an interrupted replay is safe to rerun. The stream's
    offsets are unchanged, but the stream must be stopped during the replay.
    """
    quarantine_table = AppendOnceTable(
        spark, target.sibling("quarantine"), "message_id"
    )
    repaired_table = AppendOnceTable(spark, target.sibling("repaired"), "message_id")
    with discarding_intermediates(spark):
        repaired_df = materialize(
            feed.repair_quarantined_ticks(quarantine_table.read()), "repaired"
        )
        repaired_table.append(repaired_df)
        if not repaired_df.isEmpty():
            MergeOnReadTable.open(spark, target).amend(repaired_df)
            quarantine_table.remove(repaired_df)
    return repaired_table.read()


def ingest_tick_stream(
    stream: DataFrame,
    target: Target,
    run: StreamRun,
    rule: MergeRule = ticks.BY_EVENT_TIME,
) -> MergeOnReadTable:
    """Upsert the latest row per key from any stream, with a running row count in ``rows_seen``."""
    spark = stream.sparkSession
    rule_with_count = replace(rule, combine={**rule.combine, "rows_seen": "sum"})
    table = run.keyed_table(spark, target, rule_with_count)

    def write_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        if is_batch_committed(table, micro_batch_id):
            return
        valid_df = quarantine_null_keys(
            spark,
            with_micro_batch_id(batch_df, micro_batch_id),
            rule.key,
            target,
            MICRO_BATCH,
        )
        run.merge(
            table,
            valid_df.withColumn("rows_seen", lit(1).cast("bigint")),
            micro_batch_id,
        )

    run.process(stream, target, write_batch)
    return table


def land_ticks(stream: DataFrame, target: Target, run: StreamRun) -> AppendOnceTable:
    """Append every tick to a history table exactly once, without validating its values."""
    table = AppendOnceTable(stream.sparkSession, target, "seq")
    run.process(
        stream,
        target,
        lambda df, micro_batch_id: run.append_once(table, df, micro_batch_id),
    )
    return table


def route_late_ticks(
    stream: DataFrame,
    target: Target,
    run: StreamRun,
    allowance: timedelta = 10 * MINUTE,
) -> tuple[CopyOnWriteTable, CopyOnWriteTable]:
    """Write on-time ticks to ``target`` and late ticks to ``<name>_late``; return both tables.

    Loads must arrive complete and in order. A tick is late if it is more than ``allowance`` behind
    the high-water mark: the latest event time in any earlier load. Event times are capped at arrival
    time when computing the mark, so one skewed clock cannot make all subsequent ticks late.
    """
    spark = stream.sparkSession
    on_time_table = CopyOnWriteTable(spark, target, ("batch_id",), cluster_writes=False)
    late_table = CopyOnWriteTable(
        spark, target.sibling("late"), ("batch_id",), cluster_writes=False
    )
    capped_time = unix_micros(least("last_updated", "received_at"))

    def write_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        state = catalog.properties(spark, on_time_table.name)
        last_micro_batch_id, last_load_id, high_water_mark = (
            int(state[key]) if key in state else None
            for key in ("routed", "load", "progress")
        )
        if last_micro_batch_id is not None and micro_batch_id <= last_micro_batch_id:
            return
        cutoffs = {}
        for load_id, max_time in sorted(
            batch_df.groupBy("batch_id").agg(F.max(capped_time)).collect()
        ):
            if last_load_id is not None:
                if load_id <= last_load_id:
                    raise ValueError(
                        f"Ticks of load {load_id} came after load {last_load_id} was routed"
                    )
                cutoffs[load_id], max_time = high_water_mark - to_micros(
                    allowance
                ), max(high_water_mark, max_time)
            last_load_id, high_water_mark = load_id, max_time

        load_ids, cutoff_times = (
            lit(list(v)).cast("array<bigint>") for v in (cutoffs, cutoffs.values())
        )
        cutoff = timestamp_micros(
            map_from_arrays(load_ids, cutoff_times)[col("batch_id")]
        )
        is_late = coalesce(col("last_updated") < cutoff, lit(False))
        for table, condition in ((late_table, is_late), (on_time_table, ~is_late)):
            routed_df = batch_df.filter(condition).dropDuplicates(["seq"])
            table.replace_partitions(routed_df.withColumn("cutoff", cutoff))
        if last_load_id is not None:
            catalog.set_properties(
                spark,
                on_time_table.name,
                routed=micro_batch_id,
                load=last_load_id,
                progress=high_water_mark,
            )

    run.process(ticks.filter_valid_id_and_time(stream), target, write_batch)
    return on_time_table, late_table


def ingest_post_files(
    spark: SparkSession, landing_folder: str, target: Target, run: StreamRun
) -> MergeOnReadTable:
    """Upsert posts by id from multi-line JSON files in a landing folder, processing each file once.

    Each file or its parent folder is named ``<file_id>.json``. The highest ``file_id`` takes
    precedence regardless of arrival order; files without one rank last. Malformed files are skipped.
    """
    table = run.keyed_table(
        spark, target, MergeRule(posts.KEY, ("file_id", *posts.CONTENT_COLUMNS))
    )
    file_id = regexp_extract("file_path", _FILE_ID_PATTERN, 1).try_cast("bigint")
    with expecting_small_files(spark):
        raw_df = stream_json_files(
            spark, landing_folder, posts.DECLARED_SCHEMA, run.batch_bytes
        )
        posts_df = raw_df.select(
            "id",
            col("userId").alias("userid"),
            "title",
            "body",
            file_id.alias("file_id"),
        )
        valid_df = drop_null_keys(posts_df, posts.KEY)
        run.process(
            valid_df,
            target,
            lambda df, micro_batch_id: run.merge(table, df, micro_batch_id),
        )
    return table
