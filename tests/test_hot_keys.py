"""Operators return the same rows under any partitioning and produce efficient query plans."""

import random
import re
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc, row_number

from quayhouse.domain.ticks import BY_EVENT_TIME
from quayhouse.market.prices import smoothed_prices
from quayhouse.operators import skew
from quayhouse.operators.chains import resolve_chains
from quayhouse.operators.keyed import latest_per_key
from quayhouse.operators.ordered import (
    assign_range_slices,
    rank_by_size,
    with_lower_median,
)
from quayhouse.registry import all_queries
from quayhouse.session import temporary_setting
from quayhouse.sources.datasets import read_dataset
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    run_equivalent_sql,
    tuples,
)

SKEW_SPLIT_QUERIES = ["rolling_price_average", "price_in_quote_coin", "price_outliers"]


@pytest.mark.parametrize("hot_key_rows", [0, 10**9])
@pytest.mark.parametrize("name", SKEW_SPLIT_QUERIES)
def test_results_match_with_and_without_skew_handling(
    spark, awkward_dir, name, hot_key_rows
):
    query = all_queries()[name]
    with temporary_setting(spark, skew.HOT_KEY_ROWS_SETTING, hot_key_rows):
        assert_same_rows(
            query(spark, awkward_dir), run_equivalent_sql(awkward_dir, query)
        )


def test_null_can_be_a_hot_key(spark):
    df = spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    assert tuples(df.filter(skew.hot_key_condition(df, "key")).distinct()) == [
        (None,),
        (-1,),
    ]


def test_all_keys_are_hot_when_too_many_exceed_threshold(spark):
    df = spark.range(1100 * 101).selectExpr("id % 1100 AS key")
    with temporary_setting(spark, skew.HOT_KEY_ROWS_SETTING, 1):
        assert df.filter(~skew.hot_key_condition(df, "key")).isEmpty()


def test_tied_rows_are_ranked_across_range_partitions(spark):
    df = spark.range(3000).selectExpr(
        "id", "if(id % 10 = 0, 1, NULL) g", "1 + id % 2 size"
    )
    with temporary_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", False
    ):
        slice_sizes = (
            assign_range_slices(df, ["g", "size", "id"]).groupBy("slice_no").count()
        )
        ranked = rank_by_size(df, ["g"], "size", ["id"])
    assert max(count for _, count in tuples(slice_sizes)) < 3000 / 4
    expected_rank = row_number().over(
        Window.partitionBy("g").orderBy(desc("size"), "id")
    )
    assert tuples(ranked, "id", "rank") == tuples(df.select("id", expected_rank))


def test_hot_key_median_handles_positive_and_negative_values(spark):
    values = [random.Random(n).randint(-50, 30) for n in range(400)]
    df = spark.createDataFrame([(1, value) for value in values], "key int, value int")
    medians = with_lower_median(df, "key", [], "value").select("median", "group_size")
    assert tuples(medians.distinct()) == [(sorted(values)[199], 400)]


def test_ema_stays_accurate_over_long_history(spark):
    rng = random.Random(3)
    start = datetime(2020, 1, 1, tzinfo=UTC)
    prices = [Decimal(10) ** rng.randint(-8, 9) for _ in range(6000)]
    ticks = spark.createDataFrame(
        [
            (n, 1, start + timedelta(hours=2 * n), price)
            for n, price in enumerate(prices)
        ],
        "seq bigint, id bigint, last_updated timestamp, price decimal(18,8)",
    )
    smoothed = (
        smoothed_prices(ticks, {"fast": 2, "slow": 26}).orderBy("hour_start").collect()
    )
    for name, alpha in [("fast", 2 / 3), ("slow", 2 / 27)]:
        ema = float(prices[0])
        for row, price in zip(smoothed, prices, strict=True):
            ema += alpha * (float(price) - ema)
            assert row[name] == pytest.approx(ema, rel=1e-10)


def test_resolves_long_chains_and_detects_cycles(spark):
    edges = spark.range(700).selectExpr(
        "id", "CASE id WHEN 299 THEN NULL WHEN 699 THEN 500 ELSE id + 1 END AS next"
    )
    resolved = [(key, "resolved", 299, 299 - key) for key in range(300)]
    cyclic = [(key, "cycle", None, None) for key in range(300, 700)]
    assert tuples(resolve_chains(edges, "id", "next")) == resolved + cyclic


def test_latest_per_key_partially_aggregates_before_single_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        latest_per_key(read_dataset(spark, sample_dir, "crypto_ticks"), BY_EVENT_TIME)
    )
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_max")


@pytest.mark.parametrize("name", ["rolling_price_average", "price_outliers"])
def test_plan_has_single_shuffle_without_hot_keys(spark, sample_dir, name):
    with temporary_setting(spark, skew.HOT_KEY_ROWS_SETTING, 10**9):
        assert (
            get_executed_plan(all_queries()[name](spark, sample_dir)).count("Exchange")
            == 1
        )


def test_plan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_executed_plan(all_queries()["daily_top_movers"](spark, sample_dir))
    assert re.search(r"PushedFilters: \[IsNotNull", plan)
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert "market_cap" not in plan
