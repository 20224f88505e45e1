"""Tests for compacting the small partitions of an append-only table."""

import pytest

from quayhouse.tables import AppendOnceTable
from tests.support import list_data_files, inject_catalog_failures, tuples


@pytest.fixture
def records(spark):
    return spark.range(3000).selectExpr(
        "id", "id % 3 AS batch_id", "md5(string(id)) AS payload"
    )


@pytest.fixture
def table(spark, target, records):
    table = AppendOnceTable(spark, target, "id")
    table.store(records.selectExpr("*", "id % 4 AS append_no").coalesce(1))
    return table


def test_reads_stay_consistent_while_completed_batches_are_compacted(
    spark, target, table, records
):
    pre_compaction_df = table.read()
    open_batch_files = {
        f for f in list_data_files(target.folder) if "batch_id=2" in str(f)
    }
    for _ in inject_catalog_failures(spark, table.compact):
        assert tuples(table.read(), *records.columns) == tuples(records)
    for df in (table.read(), pre_compaction_df):
        assert tuples(df, *records.columns) == tuples(records)
    assert tuples(table.layout()) == [(0, 1, 1), (1, 1, 1), (2, 4, 4)]

    table.clean()
    files = list_data_files(target.folder)
    assert open_batch_files < files and len(files) == 6
    table.compact()
    assert list_data_files(target.folder) == files


def test_append_after_compaction_skips_duplicates_and_adds_new_records(
    spark, table, records
):
    table.compact()
    late_df = spark.range(2990, 3001).selectExpr(
        "id", "id % 3 AS batch_id", "'late' AS payload"
    )
    assert tuples(table.append(late_df), "id") == [(3000,)]


def test_compaction_splits_large_batches_and_skips_unfinished_append(table, records):
    table.compact(file_bytes=10_000, unfinished_append=3)
    batch_id, num_partitions, num_files = tuples(table.layout())[0]
    assert (batch_id, num_partitions) == (0, 2) and num_files > 3
    replayed_df = records.filter("id % 4 = 3")
    assert tuples(table.append(replayed_df, 3)) == tuples(replayed_df)
