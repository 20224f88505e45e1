"""A keyed table that appends each batch to a changes table and merges at read time."""

import json
import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct
from pyspark.sql.types import StructType

from quayhouse import storage
from quayhouse.functions.text import identifier
from quayhouse.operators.history import classify_batch_changes
from quayhouse.operators.keyed import MergeRule, latest_per_key, merge_versions
from quayhouse.operators.schema import added_fields, align_to_schema
from quayhouse.tables import catalog
from quayhouse.tables.entry import CatalogEntry, Partition, SavedTable
from quayhouse.tables.published import Published
from quayhouse.tables.target import Target

log = logging.getLogger(__name__)

WRITE_COUNT = "write_count"
"""Sum this column in a merge rule to count the batches that inserted or updated each key."""


class HistoryExpired(ValueError):
    """Raised when a batch has been compacted into the base and is no longer addressable."""


@dataclass(frozen=True)
class StagedBase:
    """A fully written base that is not yet visible to readers."""

    folder: str
    schema: StructType
    through_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the staged rows."""
        return spark.read.schema(self.schema).parquet(self.folder)


@dataclass(frozen=True)
class MergeOnReadTable:
    """A Parquet base table and batch-partitioned changes, exposed under three catalog names.

    ``<name>_ro`` exposes only the base, which may be stale, as an external table that any engine
    can read. The views ``<name>_rt`` and ``<name>`` merge in the pending changes. They pin a
    specific base and batch range, so queries get snapshot isolation from concurrent loads and
    compactions. Write cost depends only on the size of the batch. Assumes a single writer.

    For large tables, set ``buckets`` to bucket the base by key, so that reads and compactions
    shuffle only the pending changes. If changes affect only part of the table, list key columns
    in ``partition_by`` so that compaction rewrites only the affected partitions.
    """

    spark: SparkSession
    target: Target
    rule: MergeRule
    batch_column: str = "batch_id"
    compression: str = "snappy"
    buckets: int | None = None
    partition_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not set(self.partition_by) < set(self.rule.key):
            raise ValueError(
                "A keyed table can be partitioned only by a part of its key"
            )

    @classmethod
    def open(
        cls, spark: SparkSession, target: Target, rule_if_new: MergeRule | None = None
    ) -> "MergeOnReadTable":
        """Open a published table with the merge rule and settings from its last write."""
        if definition := catalog.properties(spark, target.table).get("definition"):
            return cls(spark, target, **_deserialize_definition(definition))
        if rule_if_new is None:
            raise LookupError(
                f"{target.table} is not a merge-on-read table in this catalog"
            )
        return cls(spark, target, rule_if_new)

    @classmethod
    def in_folder(cls, spark: SparkSession, target: Target) -> "MergeOnReadTable":
        """Load the table definition from its target folder, for ``read_folder`` and ``reopen``."""
        if definition := SavedTable.load(spark, target).properties.get("definition"):
            return cls(spark, target, **_deserialize_definition(definition))
        raise LookupError(
            f"{target.table} in {target.folder} is not a merge-on-read table"
        )

    @property
    def name(self) -> str:
        """The table name to use in SQL."""
        return self.target.table

    @property
    def names(self) -> tuple[str, str, str]:
        """The table's main, read-optimized and real-time catalog names."""
        return self.name, f"{self.name}_ro", f"{self.name}_rt"

    def exists(self) -> bool:
        """Return whether the table has been published."""
        return self._find_state() is not None

    def last_batch(self) -> int | None:
        """Return the high-water mark: the highest batch ID written and published."""
        state = self._find_state()
        return state.last_batch if state else None

    def folded_through(self) -> int | None:
        """Return the last batch compacted into the base, which is the oldest readable snapshot."""
        return self._state().folded_through

    def pending_batches(self) -> list[int]:
        """Return the sorted IDs of the batches awaiting compaction."""
        return self._pending(self._state())

    def read(self) -> DataFrame:
        """Read the current rows through the table's catalog name."""
        return self.spark.table(self.name)

    def read_optimized(self) -> DataFrame:
        """Read only the base, through the ``_ro`` table."""
        return self.spark.table(f"{self.name}_ro")

    def real_time(self) -> DataFrame:
        """Read the base merged with the pending changes, through the ``_rt`` view."""
        return self.spark.table(f"{self.name}_rt")

    def changes(self) -> DataFrame:
        """Return the pending changes as stored, with one row per key and batch."""
        state = self._state()
        return self.spark.sql(
            self._changes_sql(state, self._schema(state), state.last_batch)
        )

    def snapshot(self, as_of: int | None = None) -> DataFrame:
        """Return the snapshot after batch ``as_of``, which defaults to the latest batch."""
        state = self._state()
        return self.spark.sql(self._snapshot_sql(state, self._readable(state, as_of)))

    def lookup(
        self, df: DataFrame, join_keys: Sequence[str] = (), as_of: int | None = None
    ) -> DataFrame:
        """Return the snapshot rows matching ``df`` on ``join_keys`` (default: the record key).

        Row versions are filtered before the merge. If Spark can broadcast the keys, only the
        matching versions are shuffled, regardless of table size.
        """
        state = self._state()
        join_keys = list(join_keys or self.rule.key)
        keys_df = storage.materialize(df.select(*join_keys).distinct(), "keys")
        base_df = self.spark.table(self._base(state))
        changes_sql = self._changes_sql(
            state, base_df.schema, self._readable(state, as_of)
        )
        versions_df = base_df.union(self.spark.sql(changes_sql)).join(
            keys_df, join_keys, "left_semi"
        )
        return self._merged(
            state,
            align_to_schema(versions_df, base_df.schema),
            self._stored_deletes(state),
        )

    def read_folder(self) -> DataFrame:
        """Read the current rows from the target folder without using the catalog."""
        metadata = SavedTable.load(self.spark, self.target)
        state = self._state(metadata.properties)
        base_entry, changes_entry, deletes_entry = map(metadata.parts.get, state.parts)
        versions_df = base_entry.read(self.spark)
        if changes_entry:
            pending = {
                p: path
                for p, path in changes_entry.partitions.items()
                if state.is_pending(int(p[0]))
            }
            changes_df = replace(changes_entry, partitions=pending).read(self.spark)
            versions_df = versions_df.union(
                align_to_schema(changes_df, versions_df.schema)
            )
        return self._merged(
            state, versions_df, deletes_entry and deletes_entry.read(self.spark)
        )

    def reopen(self) -> None:
        """Restore all catalog entries from the target folder without modifying data files."""
        metadata = SavedTable.load(self.spark, self.target)
        state = self._state(metadata.properties)
        for suffix, entry in metadata.parts.items():
            name = self.name + suffix
            catalog.drop(self.spark, name)
            buckets = self.buckets if name == self._base(state) else None
            catalog.create_from_entry(self.spark, name, entry, self._bucket_by, buckets)
        self._show(state, metadata.properties)

    def changed_between(self, after_batch: int, through_batch: int) -> DataFrame:
        """Return the rows of snapshot ``through_batch`` written after ``after_batch``.

        Versions are merged before filtering, so a late-arriving row is excluded if an earlier
        batch holds a newer version.
        """
        return self.snapshot(through_batch).filter(col(self.batch_column) > after_batch)

    def backlog(self) -> DataFrame:
        """Count each pending batch's ``stored_rows`` and the ``dead_rows`` compaction would drop."""
        stored_counts_df = (
            self.changes()
            .groupBy(self.batch_column)
            .agg(count("*").alias("stored_rows"))
        )
        live_counts_df = self.snapshot().groupBy(self.batch_column).count()
        dead_count = (col("stored_rows") - coalesce("count", lit(0))).alias("dead_rows")
        return stored_counts_df.join(live_counts_df, self.batch_column, "left").select(
            *stored_counts_df.columns, dead_count
        )

    def stage(self, df: DataFrame) -> StagedBase:
        """Start a full refresh by deduplicating ``df`` by key and writing an unpublished base."""
        has_batch_column = self.batch_column.lower() in map(str.lower, df.columns)
        base_df = latest_per_key(df, self._rule if has_batch_column else self.rule)
        if self.buckets:
            base_df = base_df.repartition(self.buckets, *self._bucket_by)
        staged = StagedBase(self._write_base(base_df), base_df.schema)
        if not has_batch_column:
            return staged
        max_batch_id = staged.read(self.spark).agg(F.max(self.batch_column)).first()[0]
        return replace(staged, through_batch=max_batch_id)

    def publish(self, staged: StagedBase, *, drop_first: bool = False) -> None:
        """Finish a full refresh by pointing the catalog at ``staged`` and resetting history.

        Each catalog entry is swapped atomically, though ``_ro`` only if its columns are
        unchanged. ``drop_first`` drops and recreates the entries instead, which also clears
        their grants and properties but leaves them briefly unavailable.
        """
        if drop_first:
            catalog.drop_tables(self.spark, self.names)
        # Keep the previous version registered for readers that are still resolving it.
        previous_properties = catalog.properties(self.spark, self.name)
        suffix = self._register_base(self._base_entry(staged.folder, staged.schema))
        self._show(
            Published(suffix, suffix, staged.through_batch, staged.through_batch)
        )
        self._drop_parts_except(
            {suffix, previous_properties.get("base_suffix")},
            previous_properties.get("changes_suffix"),
        )
        log.info("The files of %s are in %s", self.name, staged.folder)

    def overwrite(self, df: DataFrame) -> None:
        """Replace the table and its history with ``df``, deduplicated by key."""
        self.publish(self.stage(df))

    def append(self, df: DataFrame, through_batch: int | None = None) -> None:
        """Deduplicate each batch in ``df`` by key and write it to the changes table.

        Existing batches are overwritten, so retries are idempotent. New columns are added to
        the schema; type changes are rejected. ``through_batch`` advances the high-water mark
        past trailing empty batches.
        """
        changes_df = latest_per_key(df, self.rule.within(self.batch_column))
        state = self._find_state()
        table_exists, _, is_partially_published = map(
            self.spark.catalog.tableExists, self.names
        )
        if state is None and table_exists and not is_partially_published:
            raise LookupError(f"{self.name} exists but is not a merge-on-read table")
        existing_schema = self._schema(state) if state else StructType()
        new_fields = added_fields(existing_schema, changes_df.schema)
        schema = StructType([*existing_schema, *new_fields])

        folder = self._write(align_to_schema(changes_df, schema), self.batch_column)
        written_partitions = catalog.discover_partitions(self.spark, folder, depth=1)
        batch_ids = [int(value) for (value,) in written_partitions]
        if state is None:
            empty_base = self._base_entry(self.target.new_folder(self.spark), schema)
            suffix = self._register_base(empty_base)
            state = Published(suffix, suffix, None, None)
        else:
            self._refuse_folded(state, min(batch_ids, default=None))
            catalog.add_columns(self.spark, self._base(state), new_fields)

        table = self._changes(state)
        partition_by = [self.batch_column]
        if not self.spark.catalog.tableExists(table):
            catalog.create_table(self.spark, table, folder, schema, partition_by)
        else:
            missing_fields = added_fields(self.spark.table(table).schema, schema)
            catalog.add_columns(self.spark, table, missing_fields)
            self._drop_batches(state, self._unpublished(state))
        catalog.set_partition_locations(
            self.spark, table, partition_by, written_partitions
        )
        high_water_marks = [
            b for b in (state.last_batch, through_batch) if b is not None
        ]
        self._show(
            replace(state, last_batch=max(batch_ids + high_water_marks, default=None))
        )

    def amend(self, df: DataFrame) -> None:
        """Upsert ``df`` into the latest batch without advancing the high-water mark.

        This is idempotent unless the merge rule sums a column.
        """
        state = self._state()
        schema = self._schema(state)
        last_batch = lit(state.last_batch).cast(schema[self.batch_column].dataType)
        updates_df = align_to_schema(
            df.withColumn(self.batch_column, last_batch), schema
        )
        if state.last_batch == state.folded_through:
            merged_df = self._merged(
                state, self.snapshot().union(updates_df), self._stored_deletes(state)
            )
            self._fold(state, state.last_batch, merged_df, {})
        else:
            self.append(
                self.changes()
                .filter(col(self.batch_column) == last_batch)
                .union(updates_df)
            )

    def delete(self, keys_df: DataFrame, as_of: Column) -> None:
        """Delete rows matching ``keys_df`` whose first ordering column is null or <= ``as_of``.

        Tombstones are written in a separate commit. They apply to every snapshot, to
        late-arriving rows, and to ``_ro`` after the next compaction. A newer row reinserts the
        key. Only a full refresh clears the tombstones.
        """
        if not self.rule.order_by:
            raise ValueError(f"{self.name} has no ordering column to delete up to")
        state = self._state()
        delete_no = state.deletes + 1
        table = self._deletes(state)
        tombstones_df = keys_df.select(*self.rule.key).dropna().distinct()
        tombstones_df = tombstones_df.withColumns(
            {"deleted_through": as_of, "delete_no": lit(delete_no)}
        )
        folder = self._write(tombstones_df, "delete_no")
        entry = catalog.build_entry_from_folder(
            self.spark, folder, tombstones_df.schema, ["delete_no"]
        )
        if not entry.partitions:
            return
        if self.spark.catalog.tableExists(table):
            catalog.set_partition_locations(
                self.spark, table, entry.partition_by, entry.partitions
            )
        else:
            catalog.create_from_entry(self.spark, table, entry)
        self._show(replace(state, deletes=delete_no))

    def with_write_counts(
        self, batches_df: DataFrame, as_of: int | None = None
    ) -> DataFrame:
        """Return the latest row per key and batch, with ``write_count`` 0 if stale and 1 otherwise.

        The batches are assumed to follow snapshot ``as_of``, which defaults to the latest.
        """
        batches_df = batches_df.drop(WRITE_COUNT)
        rule = replace(self.rule, combine={})
        classified_df = classify_batch_changes(
            batches_df, rule, self.lookup(batches_df, as_of=as_of), self.batch_column
        )
        write_count = (col("change_kind") != "stale").cast("bigint")
        return classified_df.select(*batches_df.columns, write_count.alias(WRITE_COUNT))

    def compact(self, through_batch: int | None = None) -> None:
        """Compact the pending batches up to ``through_batch`` (default: all) into a new base.

        The old base and compacted changes remain available to running queries until ``clean``.
        """
        state = self._state()
        batches_to_compact = [
            b
            for b in self._pending(state)
            if through_batch is None or b <= through_batch
        ]
        if not batches_to_compact and state.deletes == state.folded_deletes:
            return
        cutoff_batch = (
            self._readable(state, through_batch)
            if batches_to_compact
            else state.folded_through
        )
        base_filter, unchanged_partitions = "true", {}
        if self.partition_by and state.deletes == state.folded_deletes:
            old_base = catalog.read_entry(self.spark, self._base(state))
            changes_df = self.spark.sql(
                self._changes_sql(state, old_base.schema, cutoff_batch)
            )
            affected_partitions = catalog.collect_partitions(
                changes_df, self.partition_by
            )
            base_filter = catalog.partition_filter(
                old_base.schema, self.partition_by, affected_partitions
            )
            unchanged_partitions = {
                p: path
                for p, path in old_base.partitions.items()
                if p not in affected_partitions
            }
        self._fold(
            state,
            cutoff_batch,
            self.spark.sql(self._snapshot_sql(state, cutoff_batch, base_filter)),
            unchanged_partitions,
        )

    def clean(self) -> list[str]:
        """Drop old bases and compacted changes. See ``Target.free_storage`` for the result."""
        state = self._state()
        # An interrupted job may have left the views ahead of the committed state.
        self._show(state)
        self._drop_parts_except({state.base_suffix}, state.changes_suffix)
        self._drop_batches(
            state, set(self._stored_batches(state)).difference(self._pending(state))
        )
        live_folders = [
            folder
            for entry in self._save(state).parts.values()
            for folder in entry.folders
        ]
        return self.target.free_storage(self.spark, live_folders)

    def retain_from(self, oldest_batch: int) -> list[str]:
        """Expire the row versions that no snapshot from ``oldest_batch`` onwards needs.

        Old batches are compacted into the base before removal, so no live key is lost.
        """
        self.compact(oldest_batch)
        return self.clean()

    def retain_latest(self, num_batches: int) -> list[str]:
        """Call ``retain_from`` with the oldest of the latest ``num_batches`` stored batches."""
        if num_batches < 1:
            raise ValueError("At least the current snapshot must be kept")
        pending = self.pending_batches()
        return (
            self.retain_from(pending[-num_batches])
            if len(pending) >= num_batches
            else self.clean()
        )

    def withdraw(self, batch_id: int) -> DataFrame:
        """Roll back a pending batch, removing it from the table's history.

        Returns the batch's rows that were in the current snapshot. ``restored`` holds each row's
        replacement, or null if the key no longer exists. Write counts are recomputed for later
        batches.
        """
        state = self._state()
        self._refuse_folded(state, batch_id)
        published_df = self.snapshot().filter(col(self.batch_column) == batch_id)
        rolled_back_df = storage.materialize(published_df, "withdrawn")
        self._drop_batches(state, {batch_id}.intersection(self._stored_batches(state)))
        if WRITE_COUNT in self.rule.combine:
            later_batches_df = self.changes().filter(col(self.batch_column) > batch_id)
            self.append(self.with_write_counts(later_batches_df, as_of=batch_id))
        else:
            self._save(state)
        restored_df = self.snapshot().select(
            *self.rule.key, struct("*").alias("restored")
        )
        return rolled_back_df.join(restored_df, list(self.rule.key), "left")

    @property
    def _rule(self) -> MergeRule:
        """The merge rule, with ties broken in favor of the later batch."""
        return self.rule.then_by(self.batch_column)

    @property
    def _bucket_by(self) -> list[str]:
        return [name for name in self.rule.key if name not in self.partition_by]

    def _base(self, state: Published) -> str:
        return self.name + state.parts[0]

    def _changes(self, state: Published) -> str:
        return self.name + state.parts[1]

    def _deletes(self, state: Published) -> str:
        return self.name + state.parts[2]

    def _stored_deletes(self, state: Published) -> DataFrame | None:
        return self.spark.table(self._deletes(state)) if state.deletes else None

    def _schema(self, state: Published) -> StructType:
        return self.spark.table(self._base(state)).schema

    def _find_state(
        self, properties: Mapping[str, str] | None = None
    ) -> Published | None:
        """Parse the state from ``properties``, which default to those in the catalog."""
        properties = (
            catalog.properties(self.spark, self.name)
            if properties is None
            else properties
        )
        if "base_suffix" not in properties:
            return None
        stored_settings = _deserialize_definition(properties["definition"])
        if replace(self, **stored_settings) != self:
            raise ValueError(f"{self.name} was written with {stored_settings}")
        return Published.parse(properties)

    def _state(self, properties: Mapping[str, str] | None = None) -> Published:
        if (state := self._find_state(properties)) is None:
            raise LookupError(f"{self.name} is not a merge-on-read table")
        return state

    def _readable(self, state: Published, as_of: int | None) -> int | None:
        """Return the last batch ID in snapshot ``as_of``, raising if the snapshot has expired."""
        if as_of is None or state.last_batch is None:
            return state.last_batch
        if state.has_folded(as_of + 1):
            raise HistoryExpired(
                f"{self.name} keeps no snapshot before batch {state.folded_through}"
            )
        return min(as_of, state.last_batch)

    def _show(
        self, state: Published, properties: Mapping[str, str] | None = None
    ) -> None:
        """Point the views at ``state``. Commit the state last, so an interrupted job starts over."""
        name, read_optimized, real_time = self.names
        snapshot_sql = self._snapshot_sql(state, state.last_batch)
        catalog.publish_view(self.spark, real_time, snapshot_sql)
        base_entry = catalog.read_entry(self.spark, self._base(state))
        catalog.publish_entry(self.spark, read_optimized, base_entry)
        catalog.publish_view(self.spark, name, snapshot_sql)
        new_properties = {
            **(properties or {}),
            "definition": _serialize_definition(self),
            **asdict(state),
        }
        # Save the folder metadata first: once the high-water mark is committed, a retry is a no-op.
        self._save(state, new_properties)
        catalog.set_properties(self.spark, name, **new_properties)

    def _save(
        self, state: Published, overrides: Mapping[str, object] | None = None
    ) -> SavedTable:
        properties = catalog.properties(self.spark, self.name) | dict(overrides or {})
        existing_suffixes = [
            suffix
            for suffix in state.parts
            if self.spark.catalog.tableExists(self.name + suffix)
        ]
        metadata = SavedTable(
            {name: str(value) for name, value in properties.items()},
            {
                suffix: catalog.read_entry(self.spark, self.name + suffix)
                for suffix in existing_suffixes
            },
        )
        metadata.save(self.spark, self.target)
        return metadata

    def _fold(
        self,
        state: Published,
        cutoff_batch: int | None,
        df: DataFrame,
        unchanged_partitions: Mapping[Partition, str],
    ) -> None:
        """Publish ``df`` and ``unchanged_partitions`` as the new base through ``cutoff_batch``."""
        entry = self._base_entry(self._write_base(df), df.schema)
        suffix = self._register_base(
            replace(entry, partitions={**unchanged_partitions, **entry.partitions})
        )
        state_updates = {
            "folded_through": cutoff_batch,
            "folded_deletes": state.deletes,
        }
        self._show(replace(state, base_suffix=suffix, **state_updates))

    def _is_voided(self, state: Published) -> str:
        """Build the SQL condition under which tombstone ``gone`` deletes the merged row ``won``.

        A match also deletes every version that the row superseded.
        """
        key_conditions = [
            f"won.{name} = gone.{name}" for name in map(identifier, self.rule.key)
        ]
        cutoff_condition = f"coalesce(won.{identifier(self.rule.order_by[0])} <= gone.deleted_through, true)"
        return " AND ".join(
            [*key_conditions, cutoff_condition, f"gone.delete_no <= {state.deletes}"]
        )

    def _merged(
        self, state: Published, versions_df: DataFrame, tombstones_df: DataFrame | None
    ) -> DataFrame:
        merged_df = merge_versions(versions_df, self._rule)
        if tombstones_df is None:
            return merged_df
        is_deleted = expr(self._is_voided(state))
        return merged_df.alias("won").join(
            tombstones_df.alias("gone"), is_deleted, "left_anti"
        )

    def _snapshot_sql(
        self, state: Published, as_of: int | None, base_filter: str = "true"
    ) -> str:
        merged_sql = self._winners_sql(state, as_of, base_filter)
        if not state.deletes:
            return merged_sql
        return (
            f"SELECT * FROM ({merged_sql}) won "
            f"LEFT ANTI JOIN {self._deletes(state)} gone ON {self._is_voided(state)}"
        )

    def _winners_sql(
        self, state: Published, as_of: int | None, base_filter: str
    ) -> str:
        schema = self._schema(state)
        base_sql = f"SELECT {_column_list(schema)} FROM {self._base(state)} WHERE {base_filter}"
        if as_of == state.folded_through:
            return base_sql
        rule = self._rule
        changes_sql = self._changes_sql(state, schema, as_of)
        if not self.buckets:
            return rule.select_from(f"{base_sql} UNION ALL {changes_sql}", schema)
        # Without this hint, Spark reshuffles the base if there are more partitions than buckets.
        bucket_columns = ", ".join(map(identifier, self._bucket_by))
        repartitioned_sql = f"SELECT /*+ REPARTITION({self.buckets:d}, {bucket_columns}) */ * FROM ({changes_sql})"
        return rule.select_from_join(
            base_sql, rule.select_from(repartitioned_sql, schema), schema
        )

    def _changes_sql(
        self, state: Published, schema: StructType, as_of: int | None
    ) -> str:
        if as_of == state.folded_through:
            return f"SELECT * FROM {self._base(state)} WHERE false"
        batch_column = identifier(self.batch_column)
        lower_bound_sql = (
            ""
            if state.folded_through is None
            else f" AND {batch_column} > {state.folded_through}"
        )
        return (
            f"SELECT {_column_list(schema)} FROM {self._changes(state)} "
            f"WHERE {batch_column} <= {as_of}{lower_bound_sql}"
        )

    def _stored_batches(self, state: Published) -> list[int]:
        table = self._changes(state)
        if not self.spark.catalog.tableExists(table):
            return []
        return sorted(int(value) for (value,) in catalog.partitions(self.spark, table))

    def _pending(self, state: Published) -> list[int]:
        return list(filter(state.is_pending, self._stored_batches(state)))

    def _unpublished(self, state: Published) -> set[int]:
        """Return the IDs of batches that an interrupted load wrote but never published."""
        return {
            batch_id
            for batch_id in self._stored_batches(state)
            if not state.shows(batch_id)
        }

    def _refuse_folded(self, state: Published, batch_id: int | None) -> None:
        if batch_id is not None and state.has_folded(batch_id):
            raise HistoryExpired(
                f"Batch {batch_id} of {self.name} cannot change: "
                f"the base already covers batch {state.folded_through}"
            )

    def _write(self, df: DataFrame, *partition_by: str) -> str:
        folder = self.target.new_folder(self.spark)
        df.write.parquet(folder, "append", list(partition_by) or None, self.compression)
        return folder

    def _write_base(self, df: DataFrame) -> str:
        if not self.buckets:
            output_df = (
                df.hint("rebalance", *self.partition_by) if self.partition_by else df
            )
            return self._write(output_df, *self.partition_by)
        # Spark can only write bucketed files through a table, so create one and drop it afterwards.
        folder = self.target.new_folder(self.spark)
        temp_table = f"{self.name}__base_{storage.unique_suffix()}"
        writer = df.write.bucketBy(self.buckets, *self._bucket_by)
        writer = writer.partitionBy(*self.partition_by) if self.partition_by else writer
        writer.saveAsTable(
            temp_table, "parquet", path=folder, compression=self.compression
        )
        catalog.drop(self.spark, temp_table)
        return folder

    def _base_entry(self, folder: str, schema: StructType) -> CatalogEntry:
        return catalog.build_entry_from_folder(
            self.spark, folder, schema, self.partition_by
        )

    def _register_base(self, entry: CatalogEntry) -> str:
        suffix = storage.unique_suffix()
        name = f"{self.name}__base_{suffix}"
        catalog.create_from_entry(
            self.spark, name, entry, self._bucket_by, self.buckets
        )
        return suffix

    def _drop_batches(self, state: Published, batch_ids: set[int]) -> None:
        partitions = [(str(batch_id),) for batch_id in batch_ids]
        catalog.drop_partitions(
            self.spark, self._changes(state), [self.batch_column], partitions
        )

    def _drop_parts_except(
        self, base_suffixes: set[str | None], changes_suffix: str | None
    ) -> None:
        """Drop the base, changes and deletes tables, except those with the given suffixes."""
        database = self.target.database
        name = self.target.name.lower()
        retained_tables = {f"{name}__base_{suffix}" for suffix in base_suffixes}
        retained_tables |= {
            f"{name}__changes_{changes_suffix}",
            f"{name}__deletes_{changes_suffix}",
        }
        is_backing_table = re.compile(
            rf"{name}__(base|changes|deletes)_{storage.SUFFIX_PATTERN}"
        ).fullmatch
        backing_tables = filter(
            is_backing_table,
            catalog.list_tables_with_prefix(self.spark, database, f"{name}__"),
        )
        catalog.drop_tables(
            self.spark,
            [f"{database}.{t}" for t in backing_tables if t not in retained_tables],
        )


def _serialize_definition(table: MergeOnReadTable) -> str:
    """Serialize the table settings as hex-encoded JSON.

    Hex is needed because Spark redacts properties containing words such as "url" or "token".
    """
    settings = {
        "rule": [table.rule.key, table.rule.order_by, dict(table.rule.combine)],
        "batch_column": table.batch_column,
        "compression": table.compression,
        "buckets": table.buckets,
        "partition_by": table.partition_by,
    }
    return json.dumps(settings).encode().hex()


def _deserialize_definition(encoded: str) -> dict[str, object]:
    settings = json.loads(bytes.fromhex(encoded))
    key, order_by, combine = settings["rule"]
    rule = MergeRule(tuple(key), tuple(order_by), combine)
    return {
        **settings,
        "rule": rule,
        "partition_by": tuple(settings.get("partition_by", ())),
    }


def _column_list(schema: StructType) -> str:
    return ", ".join(identifier(name) for name in schema.names)
