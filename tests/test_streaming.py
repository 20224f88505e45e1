"""Test streaming jobs with arbitrary batch boundaries, checkpoint recovery and compaction."""

import os
import random
import time
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quayhouse.domain.feed import MESSAGE_SCHEMA
from quayhouse.domain.ticks import FEED_SCHEMA
from quayhouse.sources.datasets import read_dataset, stream_parquet
from quayhouse.sources.replay import LoadReplay
from quayhouse.streaming import alerts, ingest, queries
from quayhouse.streaming.runner import StreamRun
from tests.support import (
    Stopped,
    assert_same_rows,
    run_sql,
    run_equivalent_sql,
    inject_catalog_failures,
    tuples,
)
from tests.test_price_alerts import compute_expected_alerts


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "checkpoint"), compact_every=2)


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


def run_with_batch_replay(job, stream, target, run):
    """Fail ``job`` between the write and the checkpoint commit, then rerun to replay the batch."""

    def fail_after_write(_micro_batch_id):
        raise Stopped

    with pytest.raises(StreamingQueryException, match="Stopped"):
        job(stream, target, replace(run, after_write=fail_after_write))
    return job(stream, target, run)


def feed_shuffled_batches(spark, data_dir, landing_dir, job, target, run):
    """Deliver shuffled ticks in three files so that duplicates and loads span micro-batches."""
    ticks = pq.read_table(f"{data_dir}/crypto_ticks.parquet")
    shuffled_indices = random.Random(1).sample(range(len(ticks)), len(ticks))
    for i in range(3):
        pq.write_table(ticks.take(shuffled_indices[i::3]), landing_dir / f"{i}.parquet")
        table = run_with_batch_replay(
            job, stream_parquet(spark, str(landing_dir), FEED_SCHEMA), target, run
        )
    return table


def test_rows_seen_ignores_replayed_input(spark, awkward_dir, landing, target, run):
    job = ingest.ingest_tick_stream
    table = feed_shuffled_batches(spark, awkward_dir, landing, job, target, run)
    result_df = table.read().drop("market_cap", "received_at", "micro_batch")
    assert_same_rows(
        result_df, run_equivalent_sql(awkward_dir, queries.stream_ingest_restart)
    )
    rejected_df = spark.table(f"{table.name}_rejected").drop(
        "micro_batch", "rejected_in"
    )
    assert_same_rows(
        rejected_df, run_sql(awkward_dir, "SELECT * FROM crypto_ticks WHERE id IS NULL")
    )


def test_each_tick_is_routed_once_across_replays(spark, awkward_dir, target, run):
    replay = LoadReplay(read_dataset(spark, awkward_dir, "crypto_ticks"))
    for fraction in (0.3, 1):
        replay.deliver(fraction)
        on_time, late = run_with_batch_replay(
            ingest.route_late_ticks, replay.stream(), target, run
        )
    valid_sql = "SELECT DISTINCT * FROM crypto_ticks WHERE id IS NOT NULL AND last_updated IS NOT NULL"
    assert_same_rows(
        on_time.read().union(late.read()).drop("cutoff"),
        run_sql(awkward_dir, valid_sql),
    )
    expected = run_equivalent_sql(awkward_dir, queries.stream_late_ticks)
    assert_same_rows(late.read().select(*expected[0]), expected)


def test_routing_rejects_load_split_across_micro_batches(
    spark, awkward_dir, landing, target, run
):
    ticks = pq.read_table(f"{awkward_dir}/crypto_ticks.parquet")
    stream = stream_parquet(spark, str(landing), FEED_SCHEMA)
    pq.write_table(ticks[:500], landing / "first.parquet")
    ingest.route_late_ticks(stream, target, run)
    pq.write_table(ticks[500:], landing / "second.parquet")
    with pytest.raises(StreamingQueryException, match="came after load"):
        ingest.route_late_ticks(stream, target, run)


def test_replays_do_not_duplicate_alerts(spark, awkward_dir, target, run):
    replay = LoadReplay(read_dataset(spark, awkward_dir, "crypto_ticks"))
    for fraction in (0.2, 0.5, 1):
        replay.deliver(fraction)
        table = run_with_batch_replay(
            alerts.raise_price_alerts, replay.stream(), target, run
        )
    assert_same_rows(
        table.read().drop("batch_id"), compute_expected_alerts(awkward_dir)
    )


def test_checkpointed_file_is_not_reprocessed(spark, landing, target, run):
    (landing / "5.json").write_text('{"id": 1, "title": "loaded"}')
    ingest.ingest_post_files(spark, str(landing), target, run)
    (landing / "5.json").write_text('{"id": 1, "title": "rewritten"}')
    (landing / "4.json").write_text(
        '[{"id": 1, "title": "older"}, {"id": 2, "title": "new"}]'
    )
    table = ingest.ingest_post_files(spark, str(landing), target, run)
    assert tuples(table.read(), "id", "title") == [(1, "loaded"), (2, "new")]


def test_rejects_mismatched_table_and_checkpoint(spark, landing, tmp_path, target, run):
    (landing / "1.json").write_text('{"id": 1}')
    ingest.ingest_post_files(spark, str(landing), target, run)
    (landing / "2.json").write_text('{"id": 2}')
    for mismatch in [
        (target, StreamRun(str(tmp_path / "other"))),
        (target.sibling("other"), run),
    ]:
        with pytest.raises(StreamingQueryException, match="CheckpointMismatch"):
            ingest.ingest_post_files(spark, str(landing), *mismatch)


def test_running_stream_ingests_new_files(spark, landing, target, run):
    def write_next_file_or_stop(micro_batch_id):
        if micro_batch_id == 1:
            raise Stopped
        (landing / "2.json").write_text('{"id": 2}')

    (landing / "1.json").write_text('{"id": 1}')
    interval_run = replace(
        run, interval="100 milliseconds", after_write=write_next_file_or_stop
    )
    with pytest.raises(StreamingQueryException, match="Stopped"):
        ingest.ingest_post_files(spark, str(landing), target, interval_run)
    assert tuples(spark.table(target.table), "id") == [(1,), (2,)]


def test_file_with_old_mtime_is_ingested_after_restart(
    spark, awkward_dir, tmp_path, target
):
    ticks = pq.read_table(f"{awkward_dir}/crypto_ticks.parquet")
    for folder in ("ticks", "posts"):
        (tmp_path / folder).mkdir()
    for i, days_old in enumerate([0, 365]):
        tick_file = tmp_path / f"ticks/{i}.parquet"
        post_file = tmp_path / f"posts/{i}.json"
        pq.write_table(ticks[i::2], tick_file)
        post_file.write_text(f'{{"id": {i}}}')
        for file in (tick_file, post_file):
            os.utime(file, (time.time() - days_old * 86_400,) * 2)
        stream = stream_parquet(spark, str(tick_file.parent), FEED_SCHEMA)
        history = ingest.land_ticks(
            stream, target, StreamRun(f"{tmp_path}/tick_checkpoint")
        )
        sink_args = target.sibling("posts"), StreamRun(f"{tmp_path}/post_checkpoint")
        posts = ingest.ingest_post_files(spark, str(post_file.parent), *sink_args)
    assert_same_rows(
        history.read(), run_equivalent_sql(awkward_dir, queries.stream_land_ticks)
    )
    assert tuples(posts.read(), "id") == [(0,), (1,)]


def test_splits_backlog_and_compacts_completed_loads(spark, landing, target, run):
    for seq in range(7):
        pq.write_table(
            pa.table({"seq": [seq], "batch_id": [seq // 5]}), landing / f"{seq}.parquet"
        )
        os.utime(landing / f"{seq}.parquet", (seq + 1, seq + 1))
    micro_batch_ids = []
    stream = stream_parquet(
        spark, str(landing), "seq bigint, batch_id bigint", batch_bytes=1
    )
    history = ingest.land_ticks(
        stream, target, replace(run, after_write=micro_batch_ids.append)
    )
    assert (
        micro_batch_ids
        == [seq for (seq,) in tuples(history.read(), "seq")]
        == list(range(7))
    )
    assert tuples(history.layout(), "batch_id", "partitions") == [(0, 1), (1, 2)]


def test_interrupted_quarantine_replay_is_idempotent_and_stream_resumes(
    spark, landing, target, run
):
    def ingest_messages(batch_name, messages):
        # Synthetic messages as (message id, coin id, timestamp as JSON text).
        rows = [
            (
                message_id,
                f'{{"id": {coin_id}, "price": 1, "last_updated": {timestamp}}}',
                None,
                1,
            )
            for message_id, coin_id, timestamp in messages
        ]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(
            f"{landing}/{batch_name}"
        )
        return ingest.ingest_feed(spark, str(landing), target, run)

    repairable = ["0", "253402300799999", '"29/02/2024 23:59"']
    unrepairable = [
        "-1",
        "253402300800000",
        "1.5",
        '"1706090400000"',
        '"30/02/2024 10:00"',
    ]
    unrepairable += [
        '"31/12/1969 23:59"',
        '"01/01/2024 24:00"',
        '"1/01/2024 10:00"',
        "null",
    ]
    ingest_messages(
        "first",
        [(i, i, timestamp) for i, timestamp in enumerate(repairable + unrepairable)],
    )
    assert list(
        inject_catalog_failures(spark, lambda: ingest.replay_quarantine(spark, target))
    )

    assert tuples(ingest.replay_quarantine(spark, target), "message_id") == [
        (0,),
        (1,),
        (2,),
    ]
    still_quarantined = tuples(
        spark.table(f"{target.table}_quarantine"), "message_id", "reason"
    )
    assert still_quarantined == [(3 + i, "bad_time") for i in range(len(unrepairable))]
    table = ingest_messages(
        "second",
        [(50 + coin_id, coin_id, '"2024-01-01T00:00:00Z"') for coin_id in (0, 1)],
    )
    assert tuples(table.read(), "id", "message_id") == [(0, 50), (1, 1), (2, 2)]
