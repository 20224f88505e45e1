"""Tests for batch job idempotency, rejected rows, checkpoints and failure handling."""

from datetime import date
from unittest import mock

import pytest
from pyspark.errors import AnalysisException

from quayhouse.domain.ticks import BY_EVENT_TIME
from quayhouse.jobs import incremental_models, posts, queries, tick_history, ticks
from quayhouse.jobs.refresh import StageFailedError, refresh_warehouse
from quayhouse.market.candles import candle_price_columns
from quayhouse.operators.keyed import latest_per_key
from quayhouse.plans.models import Model
from quayhouse.plans.project import Project
from quayhouse.quality.raw_json import quarantine_messages
from quayhouse.sources.datasets import read_dataset, split_last_batch
from quayhouse.tables import MergeOnReadTable, catalog
from tests.support import (
    Stopped,
    assert_same_rows,
    list_data_files,
    run_sql,
    run_equivalent_sql,
    inject_catalog_failures,
    stopping_after,
    tuples,
)


@pytest.fixture
def source(spark, awkward_dir):
    return read_dataset(spark, awkward_dir, "crypto_ticks")


def test_second_refresh_replaces_table_and_rejected_rows(spark, source, target):
    ticks.ingest_ticks(spark, source.selectExpr("-id AS id", "* EXCEPT (id)"), target)
    table = ticks.ingest_ticks(spark, source, target)
    first, *others = [tuples(spark.table(name)) for name in table.names]
    assert others == [first, first]
    assert tuples(table.read(), "id") == tuples(source.select("id").dropna().distinct())
    rejected_rows = tuples(spark.table(f"{table.name}_rejected"))
    assert rejected_rows == [
        (*row, "refresh") for row in tuples(source.filter("id IS NULL"))
    ]


def test_refresh_publishes_nothing_when_audit_fails(spark, source, target):
    def failing_audit(staged_df):
        assert staged_df.count() == source.select("id").dropna().distinct().count()
        raise Stopped

    with pytest.raises(Stopped):
        ticks.ingest_ticks(spark, source, target, audit=failing_audit)
    assert spark.sql(f"SHOW TABLES LIKE '{target.name}*'").isEmpty()


def test_refresh_continues_when_catalog_drop_fails(spark, source, target, caplog):
    ticks.ingest_ticks(spark, source.limit(0), target)
    with mock.patch.object(
        catalog, "drop", side_effect=AnalysisException("not allowed")
    ):
        table = ticks.ingest_ticks(spark, source, target)
    assert f"Dropping {table.name}_ro failed" in caplog.text
    assert not any(spark.table(name).isEmpty() for name in table.names)


def test_incremental_ingest_recovers_and_is_idempotent(
    spark, awkward_dir, source, target
):
    stored_ticks = read_dataset(spark, awkward_dir, "stored_ticks")
    table = ticks.start_incremental_ticks(spark, stored_ticks, target)
    with pytest.raises(Stopped), stopping_after(spark, 7):
        ticks.ingest_new_ticks(spark, source, target)
    assert table.last_batch() is None

    ticks.ingest_new_ticks(spark, source, target)
    files = list_data_files(target.folder)
    ticks.ingest_new_ticks(spark, source, target)
    assert list_data_files(target.folder) == files
    expected = run_equivalent_sql(awkward_dir, queries.ingest_ticks_incremental)
    assert_same_rows(table.read().drop("market_cap", "received_at"), expected)


def test_incremental_ingest_resumes_from_full_refresh(
    spark, awkward_dir, source, target
):
    ticks.ingest_ticks(spark, split_last_batch(source)[0], target)
    table = ticks.ingest_new_ticks(spark, source, target)
    assert len(MergeOnReadTable.open(spark, target).pending_batches()) == 1
    expected = run_equivalent_sql(awkward_dir, queries.ingest_ticks)
    assert_same_rows(table.read(), expected)


def test_batch_rollback_restores_superseded_rows(spark, source, target):
    table = ticks.start_incremental_ticks(spark, source.limit(0), target)
    ticks.ingest_new_ticks(spark, source, target)
    for batch in (40, 41):
        table.withdraw(batch)
    remaining_df = source.filter("id IS NOT NULL AND batch_id NOT IN (40, 41)")
    assert tuples(table.read().drop("write_count")) == tuples(
        latest_per_key(remaining_df, BY_EVENT_TIME)
    )
    ticks.start_incremental_ticks(spark, source.limit(0), target.sibling("without"))
    expected_table = ticks.ingest_new_ticks(
        spark, remaining_df, target.sibling("without")
    )
    assert tuples(table.read()) == tuples(expected_table.read())


def test_candles_count_partially_applied_batch_once(spark, awkward_dir, source, target):
    earlier_batches, last_batch = split_last_batch(source)
    table = incremental_models.update_daily_candles(spark, earlier_batches, target)
    first_day_files = {
        file for file in table.read().inputFiles() if "2024-01-24" in file
    }
    with pytest.raises(Stopped), stopping_after(spark, 3):
        incremental_models.update_daily_candles(spark, last_batch, target)
    incremental_models.update_daily_candles(spark, last_batch, target)

    assert first_day_files and first_day_files < set(table.read().inputFiles())
    candles = table.read().select(
        "id", "tick_day", *candle_price_columns(), "tick_count", "last_batch_id"
    )
    assert_same_rows(
        candles, run_equivalent_sql(awkward_dir, queries.incremental_daily_candles)
    )


def test_venue_totals_count_retried_batch_once(spark, awkward_dir, source, target):
    incremental_models.update_venue_totals(spark, split_last_batch(source)[0], target)
    with pytest.raises(Stopped), stopping_after(spark, 3):
        incremental_models.update_venue_totals(spark, source, target)
    for _ in range(2):
        totals = incremental_models.update_venue_totals(spark, source, target)
    expected = run_equivalent_sql(awkward_dir, queries.incremental_venue_totals)
    assert_same_rows(totals.read(), expected)


def test_backfill_with_empty_source_clears_only_requested_partitions(
    spark, source, target
):
    history = tick_history.archive_ticks(spark, source, target)
    other_files = {
        file
        for file in history.read().inputFiles()
        if "tick_day=2024-01-26" not in file
    }
    tick_history.backfill_days(
        spark, source.limit(0), target, date(2024, 1, 26), date(2024, 1, 26)
    )
    assert set(history.read().inputFiles()) == other_files


def test_post_ingest_keeps_latest_version_with_its_ingest_time(spark, data_dir):
    posts_df = queries.ingest_posts_incremental(spark, data_dir)
    latest_sql = """
        SELECT *, 'default_partition' AS partition_col FROM posts WHERE id IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY id ORDER BY batch_id DESC, userid DESC, title DESC, body DESC)"""
    assert_same_rows(posts_df.drop("created_at"), run_sql(data_dir, latest_sql))
    batches, times = zip(
        *tuples(posts_df.select("batch_id", "created_at").distinct()), strict=True
    )
    assert len(set(batches)) == len(batches) and list(times) == sorted(times)


@pytest.mark.parametrize("job", [posts.ingest_new_posts, posts.extend_post_history])
def test_post_jobs_recover_from_any_catalog_failure(spark, target, job):
    posts_df = spark.createDataFrame(
        [(1, 1, "same", None, 1), (1, 1, "same", None, 2), (2, 1, "new", None, 2)],
        "id bigint, userid bigint, title string, body string, batch_id bigint",
    )
    assert list(inject_catalog_failures(spark, lambda: job(spark, posts_df, target)))
    assert tuples(job(spark, posts_df, target).read(), "id", "title") == [
        (1, "same"),
        (2, "new"),
    ]


def test_post_ingest_stores_inferred_fields_and_skips_string_ids(
    spark, tmp_path, target
):
    lines = '{"id": 1, "tags": ["a"]}\r\n{"id": "2", "up": {"n": 3}}\n'
    (tmp_path / "posts.jsonl").write_text(lines)
    table = posts.ingest_posts(spark, str(tmp_path), target)
    assert tuples(table.read(), "id", "tags", "up") == [(1, ["a"], None)]
    assert dict(table.read().dtypes)["created_at"] == "timestamp"
    assert catalog.partitions(spark, table.name) == {("default_partition",)}


def test_typed_post_ingest_is_idempotent(spark, tmp_path, target):
    (tmp_path / "posts.json").write_text(
        '[\n{"id": 1},\n{"id": 1},\n{"title": "no id"}\n]'
    )
    for _ in range(2):
        table = posts.ingest_posts_typed(spark, str(tmp_path), target, parallelism=2)
    assert tuples(table.read(), "id") == [(1,), (1,)]
    assert tuples(spark.table(f"{table.name}_rejected"), "title") == [("no id",)]


def test_quarantine_messages_is_idempotent(spark, awkward_dir, target):
    messages = read_dataset(spark, awkward_dir, "tick_messages")
    first_result = tuples(quarantine_messages(spark, messages, target))
    assert tuples(quarantine_messages(spark, messages, target)) == first_result


@pytest.mark.parametrize(
    ("dropped_column", "stage"),
    [("seq", "load"), ("market_cap", "validate"), ("volume", "models")],
)
def test_refresh_stops_at_first_failed_stage(
    spark, source, target, dropped_column, stage
):
    project = Project((Model("_volumes", "SELECT volume FROM {{ ref('ticks') }}"),))
    incomplete_df = source.drop(dropped_column)
    with pytest.raises(StageFailedError) as exc_info:
        refresh_warehouse(
            spark, incomplete_df, target, project, model_prefix=target.name
        )
    assert exc_info.value.stage == stage
    assert not spark.catalog.tableExists(f"{target.table}_volumes")
