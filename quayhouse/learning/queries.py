"""Train and apply the ML models on a dataset directory."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayhouse.functions.time import timestamp_literal
from quayhouse.learning import bad_ticks, clusters, forecast
from quayhouse.sources.datasets import read_dataset, read_datasets
from quayhouse.storage import scratch_folder

HOLD_OUT_FROM = datetime(2024, 1, 30, tzinfo=UTC)
TARGET_DAY = date(2024, 1, 31)


def classify_bad_ticks(
    spark: SparkSession, data_dir: str, hold_out_from: datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Train and save a bad tick model, excluding the holdout set, then score all valid ticks."""
    ticks, labels = read_datasets(spark, data_dir, "crypto_ticks", "tick_reviews")
    is_holdout = col("received_at") >= timestamp_literal(hold_out_from)
    features = bad_ticks.tick_features(ticks)
    model = bad_ticks.BadTickModel.train(features.filter(~is_holdout), labels)
    model.save(spark, f"{scratch_folder(spark, 'bad_ticks')}/model.json")
    return model.score(features).select("seq", is_holdout.alias("held_out"), "score")


def forecast_daily_turnover(
    spark: SparkSession, data_dir: str, target_day: date = TARGET_DAY
) -> DataFrame:
    """Return each coin's previous, actual and predicted log turnover for ``target_day``."""
    return forecast.forecast_turnover(
        read_dataset(spark, data_dir, "crypto_ticks"), target_day
    )


def cluster_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's activity, turnover, price range and k-means cluster (k=6)."""
    return clusters.cluster_coins(read_dataset(spark, data_dir, "crypto_ticks"))
