"""Tests for copy-on-write tables, the catalog and the underlying storage."""

from datetime import UTC, datetime
from pathlib import Path

import pytest

from quayhouse import storage
from quayhouse.operators.keyed import MergeRule
from quayhouse.operators.schema import SchemaConflictError
from quayhouse.tables import AppendOnceTable, CopyOnWriteTable, Target, catalog
from tests.support import list_data_files, inject_catalog_failures, tuples

RULE = MergeRule(("key",), ("time",))


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "key int, time int, part string"
    )


@pytest.fixture
def table(spark, target, rows):
    table = CopyOnWriteTable(spark, target, ("part",))
    table.overwrite(rows((1, 1, "a"), (2, 1, "b"), (3, 1, None)))
    return table


def test_overwrite_replaces_rows_and_partitioning(spark, target, table, rows):
    unpartitioned = CopyOnWriteTable(spark, target)
    for key in (7, 8):
        unpartitioned.overwrite(rows((key, 1, "z")))
        assert tuples(unpartitioned.read()) == [(key, 1, "z")]
    table.overwrite(rows((9, 1, "y"), (9, 1, None)))
    folder = table.location()
    assert (
        tuples(table.read())
        == tuples(spark.read.parquet(folder))
        == [(9, 1, None), (9, 1, "y")]
    )
    assert all(
        file.name.endswith(".snappy.parquet") for file in list_data_files(folder)
    )


def test_write_parallelism_is_configurable(spark, target):
    CopyOnWriteTable(spark, target).overwrite(spark.range(100), parallelism=2)
    assert len(list_data_files(target.folder)) == 2


def test_insert_keeps_existing_files_and_allows_duplicates(table, rows):
    table.upsert(rows((1, 2, "a")), RULE)
    files_before = set(table.read().inputFiles())
    table.insert(rows((1, 2, "a"), (4, 1, "new")))
    assert files_before < set(table.read().inputFiles())
    assert tuples(table.read(), "key") == [(1,), (1,), (2,), (3,), (4,)]


def test_upsert_rewrites_only_affected_partitions(table, rows):
    files_before = set(table.read().inputFiles())
    assert table.upsert(rows((1, 0, "a"), (1, 5, "c")), RULE) == {("a",), ("c",)}
    unchanged_files = files_before & set(table.read().inputFiles())
    assert unchanged_files == {file for file in files_before if "part=a" not in file}
    assert tuples(table.read()) == [(1, 1, "a"), (1, 5, "c"), (2, 1, "b"), (3, 1, None)]


def test_interrupted_cross_partition_upsert_can_be_retried(spark, table, rows):
    def run_upsert():
        table.upsert(rows((1, 2, "b"), (3, 2, "c")), RULE, across_partitions=True)

    for _ in inject_catalog_failures(spark, run_upsert):
        assert set(tuples(table.read(), "key")) == {(1,), (2,), (3,)}
    assert tuples(table.read()) == [(1, 2, "b"), (2, 1, "b"), (3, 2, "c")]
    assert catalog.partitions(spark, table.name) == {("b",), ("c",)}


def test_partition_values_and_paths_support_special_characters(
    spark, tmp_path, target, rows
):
    table = CopyOnWriteTable(
        spark, Target(target.name, f"{tmp_path}/it's 100%"), ("part",)
    )
    partition_values = ["a/b=c", "it's \\", "50% off", "${env:HOME}", "null", "a b+c"]
    for time in (1, 2):
        table.upsert(rows(*[(1, time, value) for value in partition_values]), RULE)
    assert table.free_storage() == []
    assert tuples(table.read()) == [(1, 2, value) for value in sorted(partition_values)]
    assert len(list_data_files(str(tmp_path))) == len(partition_values)


def test_supports_timestamp_partition_column(spark, target):
    table = CopyOnWriteTable(spark, target, ("hour",))
    hour = datetime(2024, 1, 1, 5, tzinfo=UTC)
    for key in (1, 2):
        batch = spark.createDataFrame(
            [(key, 1, hour)], "key int, time int, hour timestamp"
        )
        table.upsert(batch, RULE)
    assert tuples(table.read(), "key") == [(1,), (2,)]


@pytest.mark.parametrize("partition_by", [(), ("part",)])
def test_schema_evolution_adds_columns_and_rejects_type_changes(
    spark, target, rows, partition_by
):
    table = CopyOnWriteTable(spark, target, partition_by)
    table.overwrite(rows((1, 1, "a")))
    table.upsert(rows((2, 1, "b")).selectExpr("'x' AS note", "*"), RULE)
    files = list_data_files(target.folder)
    with pytest.raises(SchemaConflictError):
        table.upsert(rows((3, 1, "b")).selectExpr("*", "5 AS note", "6 AS other"), RULE)
    assert list_data_files(target.folder) == files
    assert "other" not in table.read().columns
    assert tuples(table.read(), "key", "note") == [(1, None), (2, "x")]


def test_replace_partitions_rejects_rows_outside_target_partitions(table, rows):
    with pytest.raises(ValueError, match="outside"):
        table.replace_partitions(rows((9, 9, "b")), {("a",)})
    assert table.read().count() == 3


def test_free_storage_deletes_only_folders_created_by_this_process(
    spark, target, table, rows
):
    table_root = Path(target.folder.removeprefix("file:"))
    orphan_dir = table_root / f"{target.table}-{'0' * 16}"
    unrelated_dir = table_root / "notes"
    orphan_dir.mkdir()
    unrelated_dir.mkdir()
    table.upsert(rows((1, 2, "a")), RULE)

    assert table.free_storage() == [f"file:{orphan_dir}"]
    assert orphan_dir.exists() and unrelated_dir.exists()
    assert len(list_data_files(target.folder)) == table.read().count() == 3


def test_user_supplied_path_is_never_deleted(spark, tmp_path):
    assert not storage.delete_owned_folder(spark, str(tmp_path))
    assert tmp_path.exists()


def test_intermediates_are_deleted_on_context_exit(spark):
    with storage.discarding_intermediates(spark):
        file, *_ = storage.materialize(spark.range(3), "test").inputFiles()
    assert not Path(file.removeprefix("file://")).parent.exists()


def test_drop_tables_reports_status_per_table_and_keeps_data_files(
    spark, target, table
):
    view = f"{table.name}_view"
    managed = f"{table.name}_managed"
    catalog.publish_view(spark, view, f"SELECT * FROM {table.name}")
    spark.range(1).write.saveAsTable(managed)
    files = list_data_files(target.folder)
    names = [managed, table.name, view]
    assert list(catalog.drop_tables(spark, names).values()) == [
        "failed",
        "dropped",
        "dropped",
    ]
    assert list(catalog.drop_tables(spark, names).values()) == [
        "failed",
        "absent",
        "absent",
    ]
    assert list_data_files(target.folder) == files
    assert spark.table(managed).count() == 1


def test_rejects_sql_injection_in_table_name():
    with pytest.raises(ValueError):
        Target("ticks; DROP TABLE coins", "anywhere")


def test_append_deduplicates_and_replay_is_idempotent(spark, target):
    table = AppendOnceTable(spark, target, "seq")
    first_df, second_df = (
        spark.createDataFrame(values, "seq int, batch_id bigint")
        for values in ([(1, 1), (1, 1), (2, 1)], [(2, 1), (3, 1), (4, 2)])
    )
    table.append(first_df)
    for _ in range(2):
        assert tuples(table.append(second_df, append_no=0)) == [(3, 1), (4, 2)]
    assert table.append(second_df).isEmpty()
    assert tuples(table.read(), "seq") == [(1,), (2,), (3,), (4,)]


def test_sync_registers_new_partitions_without_reverting_upserts(spark, table, rows):
    table.upsert(rows((1, 2, "b")), RULE, across_partitions=True)
    rows((4, 1, "c")).write.partitionBy("part").parquet(table.location(), mode="append")
    catalog.sync_partitions(spark, table.name)
    assert tuples(table.read()) == [(1, 2, "b"), (2, 1, "b"), (3, 1, None), (4, 1, "c")]


def test_dropped_table_is_recoverable_only_from_target_folder(
    spark, target, table, rows
):
    table.upsert(rows((1, 2, "b")), RULE, across_partitions=True)
    expected = tuples(table.read())
    files = list_data_files(target.folder)
    catalog.drop(spark, table.name)
    for write_dir in {file.parents[1] for file in files}:
        with pytest.raises(catalog.SupersededFolderError):
            catalog.register_table(
                spark, table.name, str(write_dir), partition_by=["part"]
            )
    assert tuples(table.read_folder()) == expected
    table.reopen()
    assert tuples(table.read()) == expected and list_data_files(target.folder) == files
    table.upsert(rows((3, 2, None)), RULE)
    assert tuples(table.read_folder()) == [*expected[:2], (3, 2, None)]


def test_read_folder_ignores_uncommitted_writes(spark, target, table, rows):
    expected = tuples(table.read())
    rows((9, 9, "z")).write.partitionBy("part").parquet(
        target.new_folder(spark), mode="append"
    )
    (entry_file,) = Path(target.folder.removeprefix("file:")).rglob("entry.json")
    truncated_file = entry_file.parent.with_name(f"{99:012d}-0") / entry_file.name
    truncated_file.parent.mkdir()
    truncated_file.write_text(entry_file.read_text()[:40])
    assert tuples(table.read_folder()) == expected
    with pytest.raises(LookupError, match="no complete table"):
        CopyOnWriteTable(spark, target.sibling("other")).read_folder()
