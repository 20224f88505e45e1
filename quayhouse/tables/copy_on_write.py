"""A copy-on-write table that merges at write time, so readers scan plain Parquet."""

import logging
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from quayhouse import storage
from quayhouse.operators.columns import require_non_null_keys
from quayhouse.operators.keyed import MergeRule, merge_versions, upsert_matched
from quayhouse.operators.schema import added_fields, align_to_schema
from quayhouse.tables import catalog
from quayhouse.tables.entry import Partition, SavedTable
from quayhouse.tables.target import Target

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CopyOnWriteTable:
    """An external Parquet table whose changed partitions are rewritten into new folders.

    Each partition switches to its new folder in one catalog statement, and old files are retained
    until ``free_storage`` is called. An interrupted job therefore leaves each partition either
    unchanged or fully updated, and is safe to rerun. Assumes a single writer.

    Writes are shuffled by partition to avoid small files. Disable ``cluster_writes`` to skip the
    shuffle when each write touches very few partitions. When ``reopenable`` is enabled, each
    change also backs up the catalog entry, including the full partition list.
    """

    spark: SparkSession
    target: Target
    partition_by: tuple[str, ...] = ()
    compression: str = "snappy"
    cluster_writes: bool = True
    reopenable: bool = True

    @property
    def name(self) -> str:
        """The table name to use in SQL."""
        return self.target.table

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read the table through the catalog."""
        return self.spark.table(self.name)

    def location(self) -> str:
        """Return the last ``overwrite`` folder, which holds all rows until a partition is replaced."""
        return storage.qualify_path(
            self.spark, catalog.describe_table(self.spark, self.name)["Location"]
        )

    def overwrite(self, df: DataFrame, parallelism: int | None = None) -> None:
        """Replace the table's schema and rows.

        ``parallelism`` sets the number of write tasks, which by default depends on the data.
        """
        output_df = df.repartition(parallelism) if parallelism else self._clustered(df)
        folder = self._write(output_df)
        self._switch_to(folder, df.schema)
        log.info("The files of %s are in %s", self.name, folder)

    def insert(self, df: DataFrame) -> None:
        """Append ``df`` as new files, without looking up keys or modifying existing files."""
        if not self.exists():
            self.overwrite(df)
            return
        catalog.add_columns(
            self.spark, self.name, added_fields(self.read().schema, df.schema)
        )
        output_df = self._clustered(align_to_schema(df, self.read().schema))
        output_df.write.option("compression", self.compression).insertInto(self.name)
        self._save()

    def upsert(
        self, batch_df: DataFrame, rule: MergeRule, *, across_partitions: bool = False
    ) -> set[Partition]:
        """Merge ``batch_df`` into the table and return the rewritten partitions.

        Keys are unique within a partition. With ``across_partitions`` they are unique across the
        table, and a row moves when a newer version has different partition values. Until both
        partitions have switched, readers may miss that row or see it twice.
        New columns are added to the table. Type changes are rejected, leaving the table unchanged.
        """
        scope_cols = () if across_partitions else self.partition_by
        if not self.exists():
            self.overwrite(
                merge_versions(
                    require_non_null_keys(batch_df, rule.key), rule.within(*scope_cols)
                )
            )
            return (
                catalog.partitions(self.spark, self.name)
                if self.partition_by
                else set()
            )
        with storage.discarding_intermediates(self.spark):
            # Materialize the updates so Spark knows their size when choosing a broadcast join.
            updates_df = merge_versions(
                require_non_null_keys(batch_df, rule.key), rule.within(*scope_cols)
            )
            updates_df = storage.materialize(updates_df, "winners")
            if not self.partition_by:
                merged_df = upsert_matched(self.read(), updates_df, rule)
                self._switch_to(self._write(merged_df), merged_df.schema)
                return set()
            affected_df = updates_df.select(*self.partition_by)
            if across_partitions:
                matched_df = self.read().join(updates_df, list(rule.key), "left_semi")
                affected_df = affected_df.union(matched_df.select(*self.partition_by))
            return self.rewrite_partitions(
                affected_df,
                lambda existing_df: upsert_matched(
                    existing_df, updates_df, rule, scope_cols
                ),
            )

    def rewrite_partitions(
        self, affected_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> set[Partition]:
        """Rewrite the partitions present in ``affected_df`` by applying ``transform`` to their rows.

        No other partition is read or written. Returns the affected partitions.
        """
        partitions = catalog.collect_partitions(affected_df, self.partition_by)
        self.replace_partitions(
            transform(self.read().filter(self.is_in(partitions))), partitions
        )
        return partitions

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[Partition] | None = None
    ) -> set[Partition]:
        """Overwrite whole partitions with ``df`` and return the partitions written.

        By default, overwrites the partitions present in ``df``. If ``partitions`` is given, any
        left empty are dropped, and rows outside those partitions raise a ``ValueError``.
        """
        table_exists = self.exists()
        new_fields = added_fields(self.read().schema, df.schema) if table_exists else []
        folder = self._write(self._clustered(df))
        written_partitions = catalog.discover_partitions(
            self.spark, folder, len(self.partition_by)
        )
        if partitions is not None and (
            unexpected := set(written_partitions).difference(partitions)
        ):
            raise ValueError(
                f"Rows fall outside the partitions being replaced: {unexpected}"
            )

        empty_partitions = set(partitions or ()).difference(written_partitions)
        if table_exists:
            catalog.mark_superseded(self.spark, folder)
            if written_partitions or empty_partitions:
                self._supersede(empty_partitions)
            catalog.add_columns(self.spark, self.name, new_fields)
        else:
            catalog.create_table(
                self.spark, self.name, folder, df.schema, self.partition_by
            )
        catalog.set_partition_locations(
            self.spark, self.name, self.partition_by, written_partitions
        )
        catalog.drop_partitions(
            self.spark, self.name, self.partition_by, empty_partitions
        )
        self._save()
        return set(written_partitions)

    def is_in(self, partitions: Iterable[Partition]) -> Column:
        """Return a predicate that matches ``partitions`` and prunes all others."""
        return expr(
            catalog.partition_filter(self.read().schema, self.partition_by, partitions)
        )

    def read_folder(self) -> DataFrame:
        """Read the current rows from the target folder without using the catalog."""
        return self._saved().parts[""].read(self.spark)

    def reopen(self) -> None:
        """Re-register the table from the backup in its target folder. Data files are unchanged."""
        backup = self._saved()
        catalog.publish_entry(self.spark, self.name, backup.parts[""])
        if backup.properties:
            catalog.set_properties(self.spark, self.name, **backup.properties)

    def free_storage(self) -> list[str]:
        """Release superseded folders. Call once no reader needs them; see ``Target.free_storage``."""
        active_folders = catalog.read_entry(self.spark, self.name).folders
        return self.target.free_storage(self.spark, active_folders)

    def _switch_to(self, folder: str, schema: StructType) -> None:
        self._supersede()
        catalog.register_table(self.spark, self.name, folder, schema, self.partition_by)
        self._save()

    def _supersede(self, empty_partitions: Collection[Partition] = ()) -> None:
        """Mark the last overwrite folder and its ``empty_partitions`` to prevent re-registration."""
        if (
            not self.reopenable
            or catalog.get_table_type(self.spark, self.name) != "EXTERNAL"
        ):
            return
        folder = self.location()
        is_under_target = folder.startswith(
            storage.qualify_path(self.spark, self.target.folder)
        )
        if is_under_target and storage.exists(self.spark, folder):
            catalog.mark_superseded(self.spark, folder)
            if empty_partitions:
                partition_folders = catalog.discover_partitions(
                    self.spark, folder, len(self.partition_by)
                )
                for partition in partition_folders.keys() & empty_partitions:
                    catalog.mark_superseded(self.spark, partition_folders[partition])

    def _save(self) -> None:
        if self.reopenable:
            entries = {"": catalog.read_entry(self.spark, self.name)}
            backup = SavedTable(catalog.properties(self.spark, self.name), entries)
            backup.save(self.spark, self.target)

    def _saved(self) -> SavedTable:
        if "" not in (backup := SavedTable.load(self.spark, self.target)).parts:
            raise LookupError(
                f"{self.name} in {self.target.folder} is not a copy-on-write table"
            )
        return backup

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by partition. Spark splits large partitions and coalesces small ones."""
        if self.partition_by and self.cluster_writes:
            return df.hint("rebalance", *self.partition_by)
        return df

    def _write(self, df: DataFrame) -> str:
        folder = self.target.new_folder(self.spark)
        writer = (
            df.write.partitionBy(*self.partition_by) if self.partition_by else df.write
        )
        writer.parquet(folder, mode="append", compression=self.compression)
        return folder
