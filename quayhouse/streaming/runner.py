"""Write streams to tables with ``foreachBatch``, tracking writes by micro-batch ID."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quayhouse.operators.keyed import MergeRule
from quayhouse.sources.datasets import limit_listing_parallelism
from quayhouse.storage import discarding_intermediates
from quayhouse.tables import AppendOnceTable, MergeOnReadTable, Target, catalog

MICRO_BATCH = "micro_batch"

# Thread-local property through which Spark exposes the checkpoint's query ID to the sink.
_STREAM_ID_PROPERTY = "sql.streaming.queryId"
# Sentinel micro-batch ID used to create empty tables when a stream has had no input yet.
_NO_BATCH_ID = -1


class CheckpointMismatch(RuntimeError):
    """Raised when a checkpoint does not match its table, so their batch IDs are not comparable."""


@dataclass(frozen=True)
class StreamRun:
    """Run configuration and write helpers for a streaming job.

    With a trigger ``interval``, such as ``"30 seconds"``, the job runs until stopped; otherwise it
    processes the available input and returns. Keyed tables are compacted once ``compact_every``
    micro-batches are pending, into ``buckets`` if set; append-only tables are compacted as often.
    ``batch_bytes`` is a soft limit on micro-batch size for jobs that create their own source.
    ``after_write`` is called with each micro-batch ID after the write and before the checkpoint.
    """

    checkpoint: str
    interval: str | None = None
    compact_every: int = 16
    buckets: int | None = None
    after_write: Callable[[int], None] | None = None
    batch_bytes: int | None = None

    def keyed_table(
        self, spark: SparkSession, target: Target, rule: MergeRule, *partition_by: str
    ) -> MergeOnReadTable:
        """Return a merge-on-read table that uses the micro-batch ID as its batch column."""
        layout = {"buckets": self.buckets, "partition_by": partition_by}
        return MergeOnReadTable(spark, target, rule, MICRO_BATCH, **layout)

    def process(
        self,
        stream: DataFrame,
        target: Target,
        write_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Pass each micro-batch and its ID to ``write_batch``, which must publish ``target``."""
        spark = stream.sparkSession

        def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
            stream_id = spark.sparkContext.getLocalProperty(_STREAM_ID_PROPERTY)
            owner_id = catalog.properties(spark, target.table).get("stream_id")
            if owner_id != stream_id and (owner_id is not None or micro_batch_id > 0):
                raise CheckpointMismatch(
                    f"{target.table} was not written from {self.checkpoint}"
                )
            with discarding_intermediates(spark):
                write_batch(batch_df, micro_batch_id)
            if owner_id is None:
                catalog.set_properties(spark, target.table, stream_id=stream_id)
            if self.after_write is not None:
                self.after_write(micro_batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.option("checkpointLocation", self.checkpoint)
        with limit_listing_parallelism(spark):
            query = writer.foreachBatch(process_batch).trigger(**trigger).start()
            try:
                query.awaitTermination()
            finally:
                query.stop()
        if not spark.catalog.tableExists(target.table):
            write_batch(spark.createDataFrame([], stream.schema), _NO_BATCH_ID)

    def merge(
        self, table: MergeOnReadTable, batch_df: DataFrame, micro_batch_id: int
    ) -> None:
        """Append a micro-batch to a keyed table, skipping it if already committed."""
        if is_batch_committed(table, micro_batch_id):
            return
        table.append(
            with_micro_batch_id(batch_df, micro_batch_id), through_batch=micro_batch_id
        )
        if len(table.pending_batches()) >= self.compact_every:
            # Clean first: readers of files superseded by the previous compaction finished long ago.
            table.clean()
            table.compact()

    def append_once(
        self, table: AppendOnceTable, batch_df: DataFrame, micro_batch_id: int
    ) -> DataFrame:
        """Append a micro-batch to an append-only table and return the new records."""
        self.tidy(table, micro_batch_id)
        return table.append(batch_df, micro_batch_id)

    def tidy(self, table: AppendOnceTable, micro_batch_id: int) -> None:
        """Clean the table and compact its completed loads, if due, before writing a micro-batch."""
        if micro_batch_id > 0 and micro_batch_id % self.compact_every == 0:
            table.clean()
            table.compact(unfinished_append=micro_batch_id)


def is_batch_committed(table: MergeOnReadTable, micro_batch_id: int) -> bool:
    """Return whether the micro-batch is already committed, which indicates a replay."""
    last_committed_id = table.last_batch()
    return last_committed_id is not None and micro_batch_id <= last_committed_id


def with_micro_batch_id(df: DataFrame, micro_batch_id: int) -> DataFrame:
    """Add the micro-batch ID column to ``df``."""
    return df.withColumn(MICRO_BATCH, lit(micro_batch_id).cast("bigint"))
