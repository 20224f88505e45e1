"""Sketches stay within their error bounds, and fitted models beat simple baselines."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from quayhouse.learning import bad_ticks, forecast
from quayhouse.learning import queries as learning
from quayhouse.quality import profile
from quayhouse.quality import queries as quality
from quayhouse.sources.datasets import read_dataset, read_datasets
from tests.support import (
    assert_same_rows,
    read_input_rows,
    collect_rows,
    run_sql,
    tuples,
)

PRICED_TICKS_SQL = """
    SELECT DISTINCT *, CAST(last_updated AS DATE) AS day,
        CAST(price AS DOUBLE) * greatest(volume, 0) AS traded
    FROM crypto_ticks WHERE id IS NOT NULL AND last_updated IS NOT NULL AND price > 0
"""


def test_approx_distinct_keys_are_within_five_percent(spark, data_dir):
    ids = defaultdict(list)
    for tick in read_input_rows(data_dir, "crypto_ticks"):
        if tick["id"] is not None and tick["venue_id"] is not None:
            ids[tick["venue_id"], tick["batch_id"]].append(tick["id"])
    rows = tuples(quality.approx_distinct_keys(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(ids)
    seen_ids = defaultdict(set)
    for venue, batch, row_count, batch_estimate, cumulative_estimate in rows:
        seen_ids[venue].update(ids[venue, batch])
        assert row_count == len(ids[venue, batch])
        assert batch_estimate == pytest.approx(
            len(set(ids[venue, batch])), rel=0.05, abs=2
        )
        assert cumulative_estimate == pytest.approx(
            len(seen_ids[venue]), rel=0.05, abs=2
        )


def test_lag_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    lags = defaultdict(list)
    for tick in read_input_rows(data_dir, "crypto_ticks"):
        if tick["venue_id"] is not None and tick["last_updated"] is not None:
            lag = tick["received_at"] - tick["last_updated"]
            lags[tick["venue_id"]].append(lag // timedelta(microseconds=1))
    rows = tuples(quality.approx_lag_quantiles(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(
        (venue, len(lags[venue])) for venue in lags
    )
    for venue, count, *estimates in rows:
        ordered = sorted(lags[venue])
        tolerance = count / 1000 + 1
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = bisect_left(ordered, estimate) + 1
            max_rank = bisect_right(ordered, estimate)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_quantiles_preserve_values_beyond_double_precision(spark):
    df = spark.createDataFrame(
        [(1, 2**60 + 1), (2, -(2**58) - 3), (3, 5)], "g int, v bigint"
    )
    medians = profile.approx_quantiles(df, ["g"], "v", {"median": 0.5})
    assert tuples(medians, "g", "median") == tuples(df)


def test_approx_hot_keys_use_one_percent_threshold(spark, data_dir):
    counts = Counter(tick["id"] for tick in read_input_rows(data_dir, "crypto_ticks"))
    del counts[None]
    total = counts.total()
    expected = sorted(
        (coin, n, total) for coin, n in counts.items() if 100 * n >= total
    )
    assert tuples(quality.approx_hot_keys(spark, data_dir)) == expected


def roc_auc(scores, labels):
    positives = np.array(scores)[labels][:, None]
    negatives = np.array(scores)[~labels]
    return (positives > negatives).mean() + (positives == negatives).mean() / 2


def test_bad_tick_model_meets_baseline_auc_on_holdout(spark, larger_dir):
    result = learning.classify_bad_ticks(spark, larger_dir)
    scores = dict(tuples(result, "seq", "score"))
    ticks = run_sql(
        larger_dir,
        f"""SELECT seq, is_bad, received_at >= '2024-01-30 00:00:00Z' AS held_out,
            abs(ln(price / quantile_disc(price, 0.5) OVER (PARTITION BY id, day))) AS baseline
        FROM ({PRICED_TICKS_SQL}) LEFT JOIN tick_reviews USING (seq)""",
    )
    assert tuples(result, "seq", "held_out") == sorted(
        (t["seq"], t["held_out"]) for t in ticks
    )
    assert all(0 <= score <= 1 for score in scores.values())

    holdout = [
        tick for tick in ticks if tick["held_out"] and tick["is_bad"] is not None
    ]
    labels = np.array([tick["is_bad"] for tick in holdout])
    model_auc = roc_auc([scores[tick["seq"]] for tick in holdout], labels)
    assert model_auc >= roc_auc([tick["baseline"] for tick in holdout], labels) - 0.01


@pytest.mark.parametrize("labels_kept", ["true", "NOT is_bad"])
def test_model_save_and_load_preserves_scores(spark, sample_dir, target, labels_kept):
    ticks, labels = read_datasets(spark, sample_dir, "crypto_ticks", "tick_reviews")
    features = bad_ticks.tick_features(ticks)
    model_path = f"{target.folder}/model.json"
    model = bad_ticks.BadTickModel.train(features, labels.filter(labels_kept))
    model.save(spark, model_path)
    loaded = bad_ticks.BadTickModel.load(spark, model_path)
    assert_same_rows(loaded.score(features), collect_rows(model.score(features)))


def test_training_fits_with_few_positives_and_warns_with_none(
    spark, sample_dir, caplog
):
    ticks, labels = read_datasets(spark, sample_dir, "crypto_ticks", "tick_reviews")
    features = bad_ticks.tick_features(ticks)
    negatives = labels.filter("NOT is_bad")
    positives = (
        labels.filter("is_bad")
        .join(features, "seq", "left_semi")
        .orderBy("seq")
        .limit(4)
    )
    model = bad_ticks.BadTickModel.train(features, negatives.union(positives))
    assert model.fitted and model.weights != bad_ticks.BadTickModel().weights
    assert (
        not bad_ticks.BadTickModel.train(features, negatives).fitted
        and "not fitted" in caplog.text
    )


@pytest.mark.parametrize("flip_held_out", [True, False])
def test_only_training_labels_affect_scores(spark, sample_dir, tmp_path, flip_held_out):
    before = learning.classify_bad_ticks(spark, sample_dir)
    labels = read_dataset(spark, sample_dir, "tick_reviews").join(before, "seq")
    flipped = col("is_bad") != (col("held_out") == flip_held_out)
    labels.select("seq", flipped.alias("is_bad")).write.parquet(
        f"{tmp_path}/tick_reviews.parquet"
    )
    (tmp_path / "crypto_ticks.parquet").symlink_to(f"{sample_dir}/crypto_ticks.parquet")
    after = learning.classify_bad_ticks(spark, str(tmp_path))
    assert np.allclose(tuples(after), tuples(before)) == flip_held_out


def test_forecast_learns_from_history_older_than_a_week(spark, sample_dir):
    ticks = read_dataset(spark, sample_dir, "crypto_ticks")
    old_ticks = ticks.withColumns(
        {
            "seq": -col("seq") - 1,
            "last_updated": expr("last_updated - INTERVAL 30 DAYS"),
        }
    )
    forecasts = [
        tuples(forecast.forecast_turnover(ticks.union(history), learning.TARGET_DAY))
        for history in (old_ticks, old_ticks.withColumn("volume", col("volume") / 100))
    ]
    assert not np.allclose(*forecasts)


def test_forecast_beats_previous_day_baseline(spark, larger_dir):
    predicted = learning.forecast_daily_turnover(spark, larger_dir)
    levels_sql = f"""
        SELECT id,
            ln(1 + sum(if(day = '2024-01-30', traded, 0))) AS previous_level,
            ln(1 + sum(if(day = '2024-01-31', traded, 0))) AS actual_level
        FROM ({PRICED_TICKS_SQL}) GROUP BY id HAVING min(day) < '2024-01-31'"""
    assert_same_rows(predicted.drop("predicted_level"), run_sql(larger_dir, levels_sql))
    _, previous, actual, forecasts = np.array(tuples(predicted)).T
    assert np.mean((forecasts - actual) ** 2) < 0.9 * np.mean((previous - actual) ** 2)


def test_forecast_has_no_target_day_leakage(spark, data_dir):
    ticks = read_dataset(spark, data_dir, "crypto_ticks")
    history = ticks.filter(
        col("last_updated") < lit("2024-01-31T00:00:00Z").cast("timestamp")
    )
    full_forecast, history_forecast = (
        forecast.forecast_turnover(df, learning.TARGET_DAY).drop("actual_level")
        for df in (ticks, history)
    )
    assert_same_rows(full_forecast, collect_rows(history_forecast))


def test_clusters_converge_with_low_inertia(spark, data_dir):
    clustered = learning.cluster_coins(spark, data_dir)
    profiles_sql = f"""
        SELECT id, count(*) AS tick_count, sum(traded) AS turnover,
            CAST(max(price) AS DOUBLE) / min(price) AS price_range
        FROM ({PRICED_TICKS_SQL}) GROUP BY id"""
    assert_same_rows(clustered.drop("cluster_no"), run_sql(data_dir, profiles_sql))

    by_activity = tuples(
        clustered, "tick_count", "id", "turnover", "price_range", "cluster_no"
    )
    count, _, turnover, price_range, cluster = np.array(by_activity, dtype=float).T
    points = np.log([count, 1 + turnover, price_range]).T
    points = (points - points.mean(0)) / points.std(0)
    centroids = np.array(
        [points[cluster == label].mean(0) for label in np.unique(cluster)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(2)
    sq_errors = sq_distances[
        np.arange(len(points)), np.unique(cluster, return_inverse=True)[1]
    ]
    assert set(cluster) <= set(range(6))
    assert np.mean(sq_errors <= sq_distances.min(1)) >= 0.95
    assert sq_errors.sum() <= sum(
        group.var(0).sum() * len(group) for group in np.array_split(points, 6)
    )
