"""Forecast each coin's daily turnover from lag features."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    datediff,
    explode,
    greatest,
    lit,
    log1p,
    sequence,
    when,
)

from quayhouse.domain.ticks import deduplicate_ticks, filter_valid_price, turnover
from quayhouse.functions.time import utc_day
from quayhouse.storage import materialize


def forecast_turnover(
    ticks: DataFrame, target_day: date, num_lags: int = 4
) -> DataFrame:
    """Return the previous, actual and predicted level for each coin seen before ``target_day``.

    A day's level is log(1 + turnover). A single ridge regression across all coins predicts the
    daily change in level from the preceding ``num_lags`` days. Each earlier day on which a coin
    had traded within that window is a training example, weighted by recency. Regularization
    shrinks the change, so with little data the forecast stays near the previous level. Coins with
    no trades in the window are predicted to have zero turnover.
    """
    lag_columns = [col(f"level_{lag}") for lag in range(1, num_lags + 1)]
    derived_features = {
        "peak": greatest(lit(0.0), *lag_columns),
        "active_days": sum((level > 0).cast("double") for level in lag_columns),
    }
    feature_names = [
        *[f"level_{lag}" for lag in range(1, num_lags + 1)],
        *derived_features,
    ]
    features = materialize(
        _build_lag_features(ticks, target_day, num_lags), "levels"
    ).withColumns(derived_features)

    train_df = features.filter("age > 0 AND active_days > 0").withColumns(
        {"move": col("level_0") - lag_columns[0], "weight": 1 / col("age")}
    )
    predicted_change = lit(0.0)
    if not train_df.isEmpty():
        assembled_df = VectorAssembler(
            inputCols=feature_names, outputCol="features"
        ).transform(train_df)
        model = LinearRegression(
            labelCol="move", weightCol="weight", regParam=0.01, solver="normal"
        ).fit(assembled_df)
        weights = zip(feature_names, model.coefficients.toArray().tolist(), strict=True)
        predicted_change = model.intercept + sum(
            col(name) * weight for name, weight in weights
        )
    predicted_level = when(col("active_days") > 0, lag_columns[0] + predicted_change)
    return features.filter("age = 0 AND seen_before").select(
        "id",
        lag_columns[0].alias("previous_level"),
        col("level_0").alias("actual_level"),
        greatest(predicted_level, lit(0.0)).alias("predicted_level"),
    )


def _build_lag_features(ticks: DataFrame, target_day: date, num_lags: int) -> DataFrame:
    """Build ``level_<n>``, the level lagged by n days, for each coin and day.

    Days are identified by ``age``, the number of days before ``target_day``. Each coin has a row
    for the target day and for every day up to ``num_lags`` days after one of its ticks.
    """
    age = datediff(lit(target_day), utc_day("last_updated")).alias("traded_age")
    daily_df = (
        deduplicate_ticks(
            filter_valid_price(ticks), "id", age, turnover().alias("turnover")
        )
        .filter("traded_age >= 0")
        .groupBy("id", "traded_age")
        .agg(log1p(F.sum("turnover")).alias("level"))
    )
    window_ages = sequence("traded_age", greatest(col("traded_age") - num_lags, lit(0)))
    lag = col("traded_age") - col("age")
    lagged_levels = [
        F.sum(when(lag == n, col("level")).otherwise(0.0)) for n in range(num_lags + 1)
    ]
    return (
        daily_df.withColumn("age", explode(array_union(window_ages, array(lit(0)))))
        .groupBy("id", "age")
        .agg(
            bool_or(lag > 0).alias("seen_before"),
            *[level.alias(f"level_{n}") for n, level in enumerate(lagged_levels)],
        )
    )
