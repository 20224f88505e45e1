"""Run the streaming jobs against datasets replayed from a data directory.

Each job processes part of the input and stops. The remaining input is then delivered, and the
job restarts from its checkpoint.
"""

from collections.abc import Callable
from dataclasses import replace
from typing import TypeVar

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from quayhouse.domain.ticks import TRACKED_COLUMNS
from quayhouse.market.candles import candle_price_columns
from quayhouse.sources.datasets import read_dataset, split_last_batch
from quayhouse.sources.replay import LoadReplay, land_files
from quayhouse.storage import scratch_folder
from quayhouse.streaming import aggregates, alerts, ingest
from quayhouse.streaming.runner import MICRO_BATCH, StreamRun
from quayhouse.tables import Target

Result = TypeVar("Result")

_PRICE_COLUMNS = ("seq", "id", "last_updated", "price", "batch_id")


def stream_ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid tick per coin from the raw feed."""
    table = _run_with_restart(
        read_dataset(spark, data_dir, "tick_messages"),
        lambda replay, target, run: ingest.ingest_feed(
            spark, replay.folder, target, run
        ),
    )
    return table.read().drop(MICRO_BATCH)


def replay_quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed table after replaying its quarantine, with repair statistics per coin."""
    replay = LoadReplay(read_dataset(spark, data_dir, "tick_messages"))
    target, run = _new_stream(spark)
    replay.deliver()
    table = ingest.ingest_feed(spark, replay.folder, target, run)
    repair_stats_df = (
        ingest.replay_quarantine(spark, target)
        .groupBy("id")
        .agg(
            count("*").alias("repaired_count"),
            F.max("last_updated").alias("newest_repaired"),
        )
    )
    return (
        table.read()
        .drop(MICRO_BATCH)
        .join(repair_stats_df, "id", "left")
        .fillna({"repaired_count": 0})
    )


def stream_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest tick and row count per coin after recovering from a simulated failure.

    The second run fails after writing a micro-batch but before checkpointing it, so the third
    run receives that micro-batch again along with the remaining input.
    """
    replay = LoadReplay(_read_ticks(spark, data_dir, *TRACKED_COLUMNS))
    target, run = _new_stream(spark)
    failed_batch_ids = []

    def inject_failure(micro_batch_id: int) -> None:
        failed_batch_ids.append(micro_batch_id)
        raise InterruptedError("Stopped on purpose before the checkpoint")

    replay.deliver(1 / 3)
    ingest.ingest_tick_stream(replay.stream(), target, run)
    replay.deliver(1 / 2)
    try:
        ingest.ingest_tick_stream(
            replay.stream(), target, replace(run, after_write=inject_failure)
        )
    except StreamingQueryException:
        if not failed_batch_ids:
            raise
    replay.deliver()
    return (
        ingest.ingest_tick_stream(replay.stream(), target, run).read().drop(MICRO_BATCH)
    )


def stream_land_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's full, deduplicated tick history."""
    return _run_with_restart(
        _read_ticks(spark, data_dir, "*"),
        lambda replay, target, run: ingest.land_ticks(replay.stream(), target, run),
    ).read()


def stream_late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticks more than ten minutes behind the high-water mark, with the cutoff they missed."""
    _, late_table = _run_with_restart(
        _read_ticks(spark, data_dir, *_PRICE_COLUMNS, "received_at"),
        lambda replay, target, run: ingest.route_late_ticks(
            replay.stream(), target, run
        ),
    )
    return late_table.read().select("seq", "id", "batch_id", "last_updated", "cutoff")


def stream_minute_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one candle per coin and minute, including late-arriving ticks."""
    table = _run_with_restart(
        _read_ticks(spark, data_dir, *_PRICE_COLUMNS, "volume"),
        lambda replay, *args: aggregates.maintain_minute_candles(
            replay.stream(), *args
        ),
    )
    return table.read().select(
        "id", "minute_start", *candle_price_columns(), "tick_count", "total_volume"
    )


def stream_category_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tick count and turnover per category in one-hour windows sliding every 15 minutes."""
    coins_df = read_dataset(spark, data_dir, "coins")
    table = _run_with_restart(
        _read_ticks(spark, data_dir, *_PRICE_COLUMNS, "volume"),
        lambda replay, *args: aggregates.maintain_category_turnover(
            replay.stream(), coins_df, *args
        ),
    )
    return table.read().drop(MICRO_BATCH)


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each price move of at least 5% since the coin's previous alert."""
    table = _run_with_restart(
        _read_ticks(spark, data_dir, *_PRICE_COLUMNS),
        lambda replay, target, run: alerts.raise_price_alerts(
            replay.stream(), target, run
        ),
    )
    return table.read().drop("batch_id")


def stream_post_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one post per id from a landing folder. The last load arrives while the job is down."""
    landing_folder = scratch_folder(spark, "landing")
    target, run = _new_stream(spark)
    for files_df in split_last_batch(read_dataset(spark, data_dir, "post_files")):
        land_files(files_df, "file_id", "raw_text", landing_folder)
        table = ingest.ingest_post_files(spark, landing_folder, target, run)
    return table.read().drop(MICRO_BATCH)


def _read_ticks(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_dataset(spark, data_dir, "crypto_ticks").select(*columns)


def _new_stream(spark: SparkSession) -> tuple[Target, StreamRun]:
    return Target.scratch(spark, "stream"), StreamRun(
        scratch_folder(spark, "checkpoint")
    )


def _run_with_restart(
    archive: DataFrame, job: Callable[[LoadReplay, Target, StreamRun], Result]
) -> Result:
    replay = LoadReplay(archive)
    target, run = _new_stream(archive.sparkSession)
    replay.deliver(1 / 2)
    job(replay, target, run)
    replay.deliver()
    return job(replay, target, run)
