"""A small incremental load does not shuffle the large target table."""

import pytest

from quayhouse.jobs import incremental_models, posts, ticks
from tests.support import list_data_files, count_shuffle_records

KEYS, LOAD = 50_000, 10


def rows(spark, row_count, batch_id):
    return spark.range(row_count).selectExpr(
        "id",
        f"id + {batch_id * KEYS} AS seq",
        f"bigint({batch_id}) AS batch_id",
        f"timestamp_seconds({batch_id}) AS last_updated",
        "CAST(1 AS DECIMAL(18, 8)) AS price",
        "CAST(1 AS DECIMAL(18, 4)) AS volume",
        "CAST(1 AS DECIMAL(18, 2)) AS market_cap",
        "id % 3 AS venue_id",
        "id AS userid",
        f"'title {batch_id}' AS title",
        "'body' AS body",
    )


def counted_ticks(spark, source, target):
    if not spark.catalog.tableExists(target.table):
        return ticks.start_incremental_ticks(spark, source, target)
    return ticks.ingest_new_ticks(spark, source, target)


@pytest.mark.parametrize(
    "job",
    [
        counted_ticks,
        incremental_models.update_venue_totals,
        posts.ingest_new_posts,
        posts.extend_post_history,
    ],
)
def test_shuffle_volume_is_proportional_to_batch_size(spark, target, job):
    assert (
        count_shuffle_records(spark, lambda: job(spark, rows(spark, KEYS, 1), target))
        > 0
    )
    assert (
        count_shuffle_records(spark, lambda: job(spark, rows(spark, LOAD, 2), target))
        < 20 * LOAD
    )


def test_candle_update_without_new_data_writes_no_files(spark, target):
    incremental_models.update_daily_candles(spark, rows(spark, LOAD, 0), target)
    files = list_data_files(target.folder)
    incremental_models.update_daily_candles(spark, rows(spark, LOAD, 0), target)
    assert list_data_files(target.folder) == files
