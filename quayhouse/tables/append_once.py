"""An append-only table that deduplicates records delivered more than once."""

import itertools
import math
import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    pmod,
)

from quayhouse import storage
from quayhouse.operators.schema import added_fields
from quayhouse.tables import catalog
from quayhouse.tables.entry import CatalogEntry, Partition
from quayhouse.tables.target import Target

APPEND_NO = "append_no"
FILE_BYTES = 128 * 2**20

# Sentinel append number for a batch's compacted partition. Regular appends never reach it.
_COMPACTED_APPEND_NO = 2**63 - 1


@dataclass(frozen=True)
class AppendOnceTable:
    """Stores each ``record_id`` exactly once, no matter how late a duplicate arrives.

    Records are deduplicated against the table itself, so there is no state to expire. Duplicates
    must have the same ``batch_column`` value: rows are partitioned by batch and append number,
    and an append checks only its own ID range within the batches it contains.

    The table is exposed as a view over a partitioned backing table. Compaction registers a new
    backing table and repoints the view, so readers always see a consistent snapshot.
    """

    spark: SparkSession
    target: Target
    record_id: str
    batch_column: str = "batch_id"

    def read(self) -> DataFrame:
        """Read all records through the catalog."""
        return self.spark.table(self.target.table)

    def layout(self) -> DataFrame:
        """Return the number of ``partitions`` and ``files`` for each batch."""
        df = self.spark.table(self._parts())
        files_df = df.select(*self._partition_by, "_metadata.file_path").distinct()
        return files_df.groupBy(self.batch_column).agg(
            count_distinct(APPEND_NO).alias("partitions"), count("*").alias("files")
        )

    def append(self, df: DataFrame, append_no: int | None = None) -> DataFrame:
        """Append and return the records in ``df`` that no earlier append has stored.

        Reusing an ``append_no`` redoes that append, so replaying a micro-batch is idempotent.
        Batch jobs omit it and are assigned the next available number below -1, a range that
        streams never use.
        """
        backing_table = self._find_parts()
        if append_no is None:
            existing = (
                catalog.partitions(self.spark, backing_table)
                if backing_table
                else set()
            )
            append_no = min([-1, *(int(number) for _, number in existing)]) - 1

        new_df = df.dropDuplicates([self.record_id])
        if backing_table:
            batch_col = col(self.batch_column)
            id_col = col(self.record_id)
            batch_ids, min_id, max_id = df.agg(
                collect_set(batch_col), F.min(id_col), F.max(id_col)
            ).first()
            in_scope = (
                batch_col.isin(batch_ids)
                & id_col.between(min_id, max_id)
                & (col(APPEND_NO) != append_no)
            )
            new_df = new_df.join(
                self.spark.table(backing_table).filter(in_scope),
                self.record_id,
                "left_anti",
            )

        self.store(
            new_df.select(*df.columns, lit(append_no).cast("bigint").alias(APPEND_NO))
        )
        existing = self.spark.table(backing_table or self._parts())
        return existing.filter(col(APPEND_NO) == append_no).select(*df.columns)

    def store(self, df: DataFrame) -> None:
        """Write records already known to be new and unique, each under its ``append_no``."""
        new_entry = self._write(df)
        if backing_table := self._find_parts():
            new_fields = added_fields(self.spark.table(backing_table).schema, df.schema)
            catalog.add_columns(self.spark, backing_table, new_fields)
            catalog.set_partition_locations(
                self.spark, backing_table, self._partition_by, new_entry.partitions
            )
            if new_fields:
                self._show(backing_table)
        else:
            self._switch_to(new_entry)

    def compact(
        self, file_bytes: int = FILE_BYTES, unfinished_append: int | None = None
    ) -> None:
        """Compact each batch except the latest into one partition, targeting ``file_bytes`` per file.

        Skips batches that are already compacted, as well as ``unfinished_append``, which a stream
        may still replay. Replaced files are retained for running queries until ``clean`` is called.
        """
        backing_table = self._parts()
        entry = catalog.read_entry(self.spark, backing_table)
        latest_batch_id = max(
            (int(batch_id) for batch_id, _ in entry.partitions), default=None
        )
        closed_partitions = {
            (batch_id, append_no)
            for batch_id, append_no in entry.partitions
            if int(batch_id) != latest_batch_id and int(append_no) != unfinished_append
        }
        pending_batches = {
            batch_id
            for batch_id, append_no in closed_partitions
            if int(append_no) != _COMPACTED_APPEND_NO
        }
        if not pending_batches:
            return
        to_compact = {
            partition
            for partition in closed_partitions
            if partition[0] in pending_batches
        }
        batch_bytes = Counter()
        for partition in to_compact:
            batch_bytes[int(partition[0])] += storage.folder_size_bytes(
                self.spark, entry.partitions[partition]
            )

        file_counts = [
            max(1, math.ceil(size / file_bytes)) for size in batch_bytes.values()
        ]
        batch_index = (
            array_position(lit(list(batch_bytes)), col(self.batch_column)).cast("int")
            - 1
        )
        file_offset = lit([0, *itertools.accumulate(file_counts)])[batch_index]
        file_index = file_offset + pmod(
            F.hash(self.record_id), lit(file_counts)[batch_index]
        )
        needs_compaction = col(self.batch_column).isin(list(batch_bytes))
        compacted_df = (
            self.spark.table(backing_table)
            .filter(needs_compaction & ~col(APPEND_NO).eqNullSafe(unfinished_append))
            .withColumn(APPEND_NO, lit(_COMPACTED_APPEND_NO))
            .repartitionById(sum(file_counts), file_index)
        )
        self._replace(entry, to_compact, compacted_df)

    def remove(self, df: DataFrame) -> None:
        """Delete records whose IDs appear in ``df``, rewriting only the affected partitions."""
        backing_table = self._parts()
        ids_df = df.select(self.record_id)
        existing_df = self.spark.table(backing_table)
        matched_df = existing_df.join(ids_df, self.record_id, "left_semi")
        if affected_partitions := catalog.collect_partitions(
            matched_df, self._partition_by
        ):
            is_affected = catalog.partition_filter(
                existing_df.schema, self._partition_by, affected_partitions
            )
            remaining_df = existing_df.filter(is_affected).join(
                ids_df, self.record_id, "left_anti"
            )
            self._replace(
                catalog.read_entry(self.spark, backing_table),
                affected_partitions,
                remaining_df,
            )

    def clean(self) -> list[str]:
        """Clean up stale backing tables and files. See ``Target.free_storage`` for the return value."""
        backing_table = self._parts()
        database = self.target.database
        name = self.target.name.lower()
        is_backing_table = re.compile(
            rf"{name}__parts_{storage.SUFFIX_PATTERN}"
        ).fullmatch
        tables = filter(
            is_backing_table,
            catalog.list_tables_with_prefix(self.spark, database, f"{name}__"),
        )
        stale_tables = [
            table for table in tables if not backing_table.lower().endswith(table)
        ]
        catalog.drop_tables(
            self.spark, [f"{database}.{table}" for table in stale_tables]
        )
        return self.target.free_storage(
            self.spark, catalog.read_entry(self.spark, backing_table).folders
        )

    @property
    def _partition_by(self) -> tuple[str, str]:
        return self.batch_column, APPEND_NO

    def _find_parts(self) -> str | None:
        return (
            self._parts() if self.spark.catalog.tableExists(self.target.table) else None
        )

    def _parts(self) -> str:
        """Return the name of the view's partitioned backing table."""
        return catalog.describe_table(self.spark, self.target.table)[
            "View Text"
        ].split()[-1]

    def _show(self, backing_table: str) -> None:
        query = f"SELECT * EXCEPT ({APPEND_NO}) FROM {backing_table}"
        catalog.publish_view(self.spark, self.target.table, query)

    def _switch_to(self, entry: CatalogEntry) -> None:
        backing_table = f"{self.target.table}__parts_{storage.unique_suffix()}"
        catalog.create_from_entry(self.spark, backing_table, entry)
        self._show(backing_table)

    def _replace(
        self, entry: CatalogEntry, replaced: Collection[Partition], df: DataFrame
    ) -> None:
        unchanged = {
            values: folder
            for values, folder in entry.partitions.items()
            if values not in replaced
        }
        new_entry = self._write(df)
        self._switch_to(
            replace(
                new_entry,
                schema=entry.schema,
                partitions=unchanged | new_entry.partitions,
            )
        )

    def _write(self, df: DataFrame) -> CatalogEntry:
        folder = self.target.new_folder(self.spark)
        df.write.parquet(folder, "append", list(self._partition_by), "snappy")
        return catalog.build_entry_from_folder(
            self.spark, folder, df.schema, self._partition_by
        )
