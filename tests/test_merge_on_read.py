"""Tests for merge-on-read tables: views, snapshots, maintenance and failure recovery."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from quayhouse.operators.keyed import MergeRule
from quayhouse.operators.schema import SchemaConflictError
from quayhouse.tables import CopyOnWriteTable, HistoryExpired, MergeOnReadTable, catalog
from tests.support import (
    Stopped,
    list_data_files,
    get_executed_plan,
    inject_catalog_failures,
    stopping_after,
    tuples,
)

LOADED_ROWS = [(1, 10, 1), (2, 10, 1), (2, 20, 2), (3, 10, 2), (2, 15, 3), (3, 10, 3)]
EXPECTED_SNAPSHOTS = {
    1: [(1, 10, 1), (2, 10, 1)],
    2: [(1, 10, 1), (2, 20, 2), (3, 10, 2)],
    3: [(1, 10, 1), (2, 20, 2), (3, 10, 3)],
}


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "url int, time int, batch_id bigint"
    )


@pytest.fixture
def table(spark, target, rows):
    table = MergeOnReadTable(spark, target, MergeRule(("url",), ("time",)))
    table.overwrite(rows(*LOADED_ROWS[:2]))
    table.append(rows(*LOADED_ROWS[2:]))
    return table


def test_reading_views_and_snapshots_does_not_modify_files(target, table):
    files = list_data_files(target.folder)
    assert tuples(table.read_optimized()) == EXPECTED_SNAPSHOTS[1]
    assert tuples(table.real_time()) == tuples(table.read()) == EXPECTED_SNAPSHOTS[3]
    assert {
        batch: tuples(table.snapshot(batch)) for batch in EXPECTED_SNAPSHOTS
    } == EXPECTED_SNAPSHOTS
    assert tuples(table.changed_between(2, 99)) == [(3, 10, 3)]
    assert list_data_files(target.folder) == files


def test_table_can_be_opened_by_name(spark, target, table):
    assert MergeOnReadTable.open(spark, target) == table
    with pytest.raises(LookupError):
        MergeOnReadTable.open(spark, target.sibling("absent"))


def test_snapshot_prunes_partitions_and_compacted_read_avoids_shuffle(table):
    assert "PartitionFilters: [isnotnull(batch_id" in get_executed_plan(
        table.snapshot(2)
    )
    table.compact()
    assert "Exchange" not in get_executed_plan(table.read())


def test_append_is_atomic(spark, table, rows):
    expected = [*EXPECTED_SNAPSHOTS[3], (4, 1, 4), (5, 1, 5)]
    for _ in inject_catalog_failures(
        spark, lambda: table.append(rows((4, 1, 4), (5, 1, 5)))
    ):
        assert tuples(table.read()) in (EXPECTED_SNAPSHOTS[3], expected)
    assert tuples(table.read()) == expected


def test_uncommitted_batch_is_not_visible(spark, table, rows):
    with pytest.raises(Stopped), stopping_after(spark, 1):
        table.append(rows((4, 1, 4)))
    table.append(rows((5, 1, 5)))
    assert tuples(table.read()) == [*EXPECTED_SNAPSHOTS[3], (5, 1, 5)]


def test_interrupted_cleanup_loses_no_data_and_retry_removes_old_versions(
    spark, target, table
):
    for _ in inject_catalog_failures(spark, lambda: table.retain_latest(2)):
        assert (
            tuples(table.read()) == tuples(table.real_time()) == EXPECTED_SNAPSHOTS[3]
        )
    assert (table.folded_through(), table.pending_batches()) == (2, [3])
    assert (
        tuples(table.read_optimized())
        == tuples(table.snapshot(2))
        == EXPECTED_SNAPSHOTS[2]
    )

    files = list_data_files(target.folder)
    assert (
        spark.read.parquet(*map(str, files)).count() == len(EXPECTED_SNAPSHOTS[2]) + 2
    )
    table.retain_latest(2)
    assert list_data_files(target.folder) == files


def test_compacted_batches_cannot_be_read_rewritten_or_rolled_back(table, rows):
    table.compact(2)
    for method, arg in [
        (table.snapshot, 1),
        (table.append, rows((9, 9, 2))),
        (table.withdraw, 2),
    ]:
        with pytest.raises(HistoryExpired):
            method(arg)


def test_rollback_reverts_batch(table):
    assert tuples(table.withdraw(2), "url", "restored.time") == [(2, 15)]
    assert tuples(table.read()) == [(1, 10, 1), (2, 15, 3), (3, 10, 3)]
    assert table.withdraw(2).isEmpty()


def test_retries_and_compaction_do_not_double_count_sums(spark, target, rows):
    table = MergeOnReadTable(
        spark, target, MergeRule(("url",), combine={"time": "sum"})
    )
    table.append(rows(*LOADED_ROWS))
    table.append(rows(*LOADED_ROWS[4:]))
    table.clean()
    for _ in inject_catalog_failures(spark, lambda: table.compact(2)):
        assert tuples(table.read(), "url", "time") == [(1, 10), (2, 45), (3, 20)]
    assert tuples(table.read(), "url", "time") == [(1, 10), (2, 45), (3, 20)]


def test_bucketed_base_is_merged_and_compacted_without_shuffle(spark, target, rows):
    table = MergeOnReadTable(spark, target, MergeRule(("url",), ("time",)), buckets=4)
    table.overwrite(rows(*LOADED_ROWS[:2]))
    table.append(rows(*LOADED_ROWS[2:]))
    assert get_executed_plan(table.read()).count("Exchange") == 1
    assert {
        batch: tuples(table.snapshot(batch)) for batch in EXPECTED_SNAPSHOTS
    } == EXPECTED_SNAPSHOTS
    MergeOnReadTable.open(spark, target).retain_latest(2)
    assert tuples(table.read()) == EXPECTED_SNAPSHOTS[3]
    assert tuples(table.read_optimized().filter("url = 2")) == [(2, 20, 2)]


def test_schema_evolution_adds_columns_to_all_views_and_rejects_type_changes(
    table, rows
):
    table.append(rows((4, 1, 4)).selectExpr("*", "'x' AS note"))
    with pytest.raises(SchemaConflictError):
        table.append(rows((5, 1, 5)).selectExpr("*", "1 AS note"))
    assert tuples(table.read(), "url", "note") == [
        (1, None),
        (2, None),
        (3, None),
        (4, "x"),
    ]
    assert (
        table.read_optimized().columns
        == table.real_time().columns
        == table.read().columns
    )


def test_overwrite_is_atomic(spark, table):
    replacement_df = spark.createDataFrame([(9, 9)], "time int, url int")
    for _ in inject_catalog_failures(spark, lambda: table.overwrite(replacement_df)):
        assert tuples(table.read()) in (EXPECTED_SNAPSHOTS[3], [(9, 9)])
    assert [tuples(spark.table(name)) for name in table.names] == [[(9, 9)]] * 3
    table.clean()
    assert spark.sql(f"SHOW TABLES LIKE '{table.target.name}__*'").count() == 1


def test_overwrite_replaces_existing_copy_on_write_table(spark, target, rows):
    CopyOnWriteTable(spark, target).overwrite(rows((7, 7, 7)))
    table = MergeOnReadTable(spark, target, MergeRule(("url",), ("time",)))
    table.overwrite(rows(*LOADED_ROWS))
    assert tuples(table.read()) == EXPECTED_SNAPSHOTS[3]


def test_append_rejects_existing_copy_on_write_table(spark, target, rows):
    CopyOnWriteTable(spark, target).overwrite(rows((7, 7, 7)))
    with pytest.raises(LookupError):
        MergeOnReadTable(spark, target, MergeRule(("url",), ("time",))).append(
            rows(*LOADED_ROWS)
        )


def test_append_rejects_mismatched_merge_rule(spark, target, table, rows):
    with pytest.raises(ValueError, match="was written with"):
        MergeOnReadTable(spark, target, MergeRule(("time",))).append(rows((4, 1, 4)))


def test_concurrent_readers_only_see_complete_snapshots(spark, target, rows):
    table = MergeOnReadTable(spark, target, MergeRule(("url",), ("time",)))
    table.overwrite(rows(*LOADED_ROWS[:2]))

    def append_and_compact():
        for batch in (LOADED_ROWS[2:4], LOADED_ROWS[4:]):
            table.append(rows(*batch))
            table.compact()

    with ThreadPoolExecutor(1) as pool:
        writer = pool.submit(append_and_compact)
        while not writer.done():
            assert (
                tuples(spark.sql(f"SELECT * FROM {table.name}"))
                in EXPECTED_SNAPSHOTS.values()
            )
        writer.result()


def test_read_optimized_table_is_external_parquet(spark, table):
    for expected in (EXPECTED_SNAPSHOTS[1], EXPECTED_SNAPSHOTS[3]):
        metadata = catalog.describe_table(spark, f"{table.name}_ro")
        assert (metadata["Type"], metadata["Provider"]) == ("EXTERNAL", "parquet")
        arrow_rows = pq.read_table(
            metadata["Location"].removeprefix("file:")
        ).to_pylist()
        assert sorted(tuple(row.values()) for row in arrow_rows) == expected
        for _ in inject_catalog_failures(spark, table.compact):
            assert tuples(table.read_optimized()) in (
                EXPECTED_SNAPSHOTS[1],
                EXPECTED_SNAPSHOTS[3],
            )


def test_lookup_returns_matching_snapshot_rows(table, rows):
    keys = rows((2, 0, 0), (2, 0, 0), (9, 0, 0))
    assert tuples(table.lookup(keys)) == [(2, 20, 2)]
    assert tuples(table.lookup(keys, as_of=1)) == [(2, 10, 1)]


def test_delete_survives_compaction_and_late_rows_but_not_newer_rows(
    spark, target, table, rows
):
    keys = rows((1, 0, 0), (2, 0, 0), (3, 0, 0), (7, 0, 0), (None, 0, 0))
    for _ in inject_catalog_failures(spark, lambda: table.delete(keys, lit(10))):
        assert tuples(table.read()) in (EXPECTED_SNAPSHOTS[3], [(2, 20, 2)])
    assert tuples(table.real_time()) == [(2, 20, 2)]
    assert tuples(table.read_optimized()) == EXPECTED_SNAPSHOTS[1]
    table.retain_latest(1)
    assert tuples(table.read_optimized()) == [(2, 20, 2)]

    reopened = MergeOnReadTable.open(spark, target)
    reopened.append(rows((1, 10, 4), (7, None, 4), (3, 11, 4)))
    for df in (reopened.read(), reopened.lookup(keys), reopened.read_folder()):
        assert tuples(df) == [(2, 20, 2), (3, 11, 4)]


def test_reopen_restores_catalog_entries_and_allows_appends(spark, target, table, rows):
    table.withdraw(2)
    expected = [tuples(spark.table(name)) for name in table.names]
    files = list_data_files(target.folder)
    catalog.drop_tables(
        spark, catalog.list_tables_with_prefix(spark, "default", target.name)
    )
    recovered = MergeOnReadTable.in_folder(spark, target)
    assert recovered == table and tuples(recovered.read_folder()) == expected[0]
    recovered.reopen()
    assert [tuples(spark.table(name)) for name in table.names] == expected
    assert list_data_files(target.folder) == files and recovered.last_batch() == 3
    recovered.append(rows((4, 1, 4)))
    assert tuples(recovered.read()) == [*expected[0], (4, 1, 4)]


@pytest.mark.parametrize("folded_through", [1, 3])
def test_amend_upserts_without_advancing_last_batch(table, rows, folded_through):
    table.compact(folded_through)
    for _ in range(2):
        table.amend(rows((1, 30, 0), (2, 5, 0)))
    assert (
        tuples(table.read()) == [(1, 30, 3), *EXPECTED_SNAPSHOTS[3][1:]]
        and table.last_batch() == 3
    )


@pytest.mark.parametrize("buckets", [None, 2])
def test_compaction_does_not_rewrite_unchanged_partitions(spark, target, rows, buckets):
    rule = MergeRule(("url", "time"))
    table = MergeOnReadTable(
        spark, target, rule, buckets=buckets, partition_by=("time",)
    )
    table.overwrite(rows((1, 10, 1), (1, 20, 1), (2, 20, 1)))
    files_before = {
        file for file in list_data_files(target.folder) if "time=10" in str(file)
    }
    table.append(rows((1, 20, 2), (1, 30, 2)))
    table.retain_latest(1)
    assert {
        file for file in list_data_files(target.folder) if "time=10" in str(file)
    } == files_before
    for df in (table.read(), table.read_optimized(), table.read_folder()):
        actual = tuples(df, "url", "time", "batch_id")
        assert actual == [(1, 10, 1), (1, 20, 2), (1, 30, 2), (2, 20, 1)]
