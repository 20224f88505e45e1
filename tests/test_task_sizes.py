"""Test that task count, rather than task size, scales with row count without changing results."""

import uuid

import pytest

from quayhouse.domain.ticks import filter_valid_price
from quayhouse.market import queries
from quayhouse.operators.skew import HOT_KEY_ROWS_SETTING, ROWS_PER_TASK_SETTING
from quayhouse.session import temporary_setting
from quayhouse.sources.datasets import read_dataset
from tests.support import assert_same_rows, run_equivalent_sql


def assert_task_sizes_bounded(spark, data_dir, query, hot_key_rows):
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    min_tasks = 3 * int(shuffle_partitions)
    rows_per_task = (
        filter_valid_price(read_dataset(spark, data_dir, "crypto_ticks")).count()
        // min_tasks
    )

    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        with (
            temporary_setting(spark, HOT_KEY_ROWS_SETTING, hot_key_rows),
            temporary_setting(spark, ROWS_PER_TASK_SETTING, rows_per_task),
        ):
            assert_same_rows(
                query(spark, data_dir), run_equivalent_sql(data_dir, query)
            )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    spark._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numCompletedTasks for stage in stages if stage) >= min_tasks
    assert spark.conf.get("spark.sql.shuffle.partitions") == shuffle_partitions


@pytest.mark.parametrize("hot_key_rows", [0, 10**9])
def test_as_of_join_scales_tasks_with_row_count(spark, awkward_dir, hot_key_rows):
    assert_task_sizes_bounded(
        spark, awkward_dir, queries.price_in_quote_coin, hot_key_rows
    )


@pytest.mark.parametrize("hot_key_rows", [0, 10**9])
def test_rolling_window_scales_tasks_with_row_count(spark, awkward_dir, hot_key_rows):
    assert_task_sizes_bounded(
        spark, awkward_dir, queries.rolling_price_average, hot_key_rows
    )
