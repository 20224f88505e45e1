"""Run the batch jobs end to end on a dataset directory and read the results from the catalog."""

from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayhouse.domain.posts import CONTENT_COLUMNS, explode_post_tags
from quayhouse.domain.ticks import (
    ALL_COLUMNS,
    KEY,
    QUOTE_COLUMNS,
    TRACKED_COLUMNS,
    filter_valid_id_and_time,
)
from quayhouse.functions.time import utc_day
from quayhouse.jobs import incremental_models, posts, refresh, tick_history, ticks
from quayhouse.market.candles import candle_price_columns
from quayhouse.operators.columns import add_constant
from quayhouse.operators.keyed import MergeRule
from quayhouse.plans.project import Project
from quayhouse.plans.statements import register_dataset
from quayhouse.sources.datasets import (
    LOAD_TIME,
    batch_ids,
    dataset_path,
    nth_batch_id,
    read_dataset,
    read_datasets,
    split_last_batch,
)
from quayhouse.sources.replay import replay_files, replay_lines
from quayhouse.tables import MergeOnReadTable, Target


def preview_ticks(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Print the first ``n`` source ticks without truncation and return them."""
    return ticks.preview_source(
        spark, dataset_path(data_dir, "crypto_ticks"), n, ["seq"]
    )


def ingest_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and return the latest tick per coin."""
    source_path = dataset_path(data_dir, "crypto_ticks")
    table = ticks.ingest_ticks(spark, source_path, Target.scratch(spark, "ticks"))
    return table.read().select(*ALL_COLUMNS)


def ingest_ticks_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tick table after two incremental runs, the first loading half of the batches."""
    source_df = read_dataset(spark, data_dir, "crypto_ticks").select(*TRACKED_COLUMNS)
    target = Target.scratch(spark, "ticks")
    ticks.start_incremental_ticks(
        spark, read_dataset(spark, data_dir, "stored_ticks"), target
    )
    ticks.ingest_new_ticks(spark, _filter_first_half_of_loads(source_df), target)
    return ticks.ingest_new_ticks(spark, source_df, target).read()


def restart_refresh_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a refresh before it publishes, rerun it, and return the ticks after each run."""
    source_path = dataset_path(data_dir, "crypto_ticks")
    target = Target.scratch(spark, "ticks")
    table = MergeOnReadTable(spark, target, MergeRule(KEY, ("last_updated",)))
    table.overwrite(read_dataset(spark, data_dir, "stored_ticks"))

    def interrupt_refresh(_staged_df: DataFrame) -> None:
        raise InterruptedError

    with suppress(InterruptedError):
        ticks.ingest_ticks(
            spark, source_path, target, drop_first=False, audit=interrupt_refresh
        )
    after_stop = add_constant(table.read(), "moment", "after_stop")
    ticks.ingest_ticks(spark, source_path, target, drop_first=False)
    after_restart = add_constant(table.read(), "moment", "after_restart")
    columns = ["moment", *QUOTE_COLUMNS]
    return after_stop.select(*columns).union(after_restart.select(*columns))


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled refresh end to end and return the market summary per category."""
    target = Target.scratch(spark, "ticks")
    run = refresh.refresh_warehouse(
        spark,
        dataset_path(data_dir, "crypto_ticks"),
        target,
        Project.bundled().needed_for("category_summary"),
        {"coins": register_dataset(spark, data_dir, "coins")},
        model_prefix=f"{target.name}_",
    )
    return spark.table(run.tables["category_summary"])


def refresh_custom_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh three unrelated tables and return the output of a model that unions their keys."""
    raw_ticks, events, orders = read_datasets(
        spark, data_dir, "crypto_ticks", "events", "orders"
    )
    projected_ticks = raw_ticks.select("id", "last_updated").toDF("ID", "LAST_UPDATED")
    sources = {
        "bare_ticks": (projected_ticks, MergeRule(("id",), ("last_updated",))),
        "last_events": (events, MergeRule(("user_id",), ("ts", "event_id"))),
        "last_orders": (
            orders,
            MergeRule(("o_custkey",), ("o_orderdate", "o_orderkey")),
        ),
    }
    base_target = Target.scratch(spark, "own")
    loads = {
        name: refresh.TableLoad(df, base_target.sibling(name), rule)
        for name, (df, rule) in sources.items()
    }
    inputs = {name: load.target.table for name, load in loads.items()}
    project = Project.bundled("own_tables")
    run = refresh.refresh_tables(
        spark, list(loads.values()), project, inputs, f"{base_target.name}_"
    )
    return spark.table(run.tables["latest_records"])


def write_ticks_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ticks to a history table partitioned by day and read them back."""
    source_df = read_dataset(spark, data_dir, "crypto_ticks")
    return tick_history.archive_ticks(
        spark, source_df, Target.scratch(spark, "history")
    ).read()


def backfill_days(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 1, 26),
    end_date: date = date(2024, 1, 28),
) -> DataFrame:
    """Build a history of ticks received by the end of their day, then backfill a date range."""
    columns = ["id", "last_updated", "price", "volume", "received_at"]
    source_df = read_dataset(spark, data_dir, "crypto_ticks").select("seq", *columns)
    on_time_df = filter_valid_id_and_time(source_df).filter(
        utc_day("received_at") <= utc_day("last_updated")
    )
    target = Target.scratch(spark, "history")
    tick_history.archive_ticks(spark, on_time_df.dropDuplicates(["seq"]), target)
    table = tick_history.backfill_days(spark, source_df, target, start_date, end_date)
    return table.read().select("seq", "tick_day", *columns)


def incremental_daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily candles without the last two batches, then apply each one incrementally."""
    source_df = read_dataset(spark, data_dir, "crypto_ticks")
    target = Target.scratch(spark, "candles")
    last_batch_ids = batch_ids(source_df)[-2:]
    batch_col = col("batch_id")
    for batch_filter in [
        ~batch_col.isin(last_batch_ids),
        *[batch_col == batch_id for batch_id in last_batch_ids],
    ]:
        table = incremental_models.update_daily_candles(
            spark, source_df.filter(batch_filter), target
        )
    return table.read().select(
        "id", "tick_day", *candle_price_columns(), "tick_count", "last_batch_id"
    )


def incremental_venue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each venue's coin count and market cap as of each batch, built over two runs."""
    columns = ["id", "last_updated", "market_cap", "venue_id", "batch_id", "seq"]
    source_df = read_dataset(spark, data_dir, "crypto_ticks").select(*columns)
    target = Target.scratch(spark, "venue_totals")
    incremental_models.update_venue_totals(
        spark, _filter_first_half_of_loads(source_df), target
    )
    totals = incremental_models.update_venue_totals(spark, source_df, target)
    return totals.read().select(
        "batch_id", "venue_id", "coin_count", "total_market_cap"
    )


def ingest_posts(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Run a full refresh from line-delimited JSON and return one post per id."""
    folder = replay_lines(read_dataset(spark, data_dir, "post_lines"), "raw_line")
    table = posts.ingest_posts(spark, folder, Target.scratch(spark, "posts"), load_time)
    return table.read().select("id", *CONTENT_COLUMNS, "created_at", "partition_col")


def ingest_posts_typed(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Run a full refresh from multi-line JSON and return all posts with a non-null id."""
    folder = replay_files(read_dataset(spark, data_dir, "post_files"), "raw_text")
    return posts.ingest_posts_typed(
        spark, folder, Target.scratch(spark, "posts"), load_time
    ).read()


def ingest_posts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each batch of posts in order and return the resulting table."""
    source_df = read_dataset(spark, data_dir, "posts")
    return posts.ingest_new_posts(
        spark, source_df, Target.scratch(spark, "posts")
    ).read()


def insert_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earlier batches of posts, append the last batch and return the resulting table."""
    earlier_batches, last_batch = split_last_batch(
        read_dataset(spark, data_dir, "posts")
    )
    target = Target.scratch(spark, "posts")
    posts.insert_posts(spark, earlier_batches, target)
    return posts.insert_posts(spark, last_batch, target).read()


def merge_post_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both raw formats and return one post per id, tagged with its source format."""
    lines_df, files_df = read_datasets(spark, data_dir, "post_lines", "post_files")
    return posts.merge_post_sources(
        spark, lines_df, files_df, Target.scratch(spark, "posts")
    ).read()


def post_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 post history in two runs and return every version."""
    source_df = read_dataset(spark, data_dir, "posts")
    target = Target.scratch(spark, "versions")
    posts.extend_post_history(spark, _filter_first_half_of_loads(source_df), target)
    return posts.extend_post_history(spark, source_df, target).read().drop("batch_id")


def flatten_post_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the tags of each post's latest record into a flat child table."""
    return explode_post_tags(read_dataset(spark, data_dir, "post_lines"))


def _filter_first_half_of_loads(source_df: DataFrame) -> DataFrame:
    """Filter ``source_df`` to the first half of its batches, rounding up."""
    batches = batch_ids(source_df)
    return source_df.filter(
        col("batch_id") <= nth_batch_id(batches, (len(batches) + 1) // 2)
    )
