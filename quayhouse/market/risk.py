"""Risk metrics on hourly log returns. A return requires closes in two consecutive hours."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    lag,
    log,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from quayhouse.domain.ticks import price_ratio
from quayhouse.functions.time import HOUR, shift_time
from quayhouse.market.candles import hourly_closes


def hourly_returns(ticks: DataFrame) -> DataFrame:
    """Return hourly closes with ``log_return``, which is null if the previous hour has no close."""
    coin_window = Window.partitionBy("id").orderBy("hour_start")
    is_consecutive = shift_time(lag("hour_start").over(coin_window), HOUR) == col(
        "hour_start"
    )
    return (
        hourly_closes(ticks)
        .withColumn(
            "previous", when(is_consecutive, lag("close_price").over(coin_window))
        )
        .withColumn("log_return", log(price_ratio("close_price", "previous")))
        .drop("previous")
    )


def coin_risk(ticks: DataFrame) -> DataFrame:
    """Compute each coin's volatility (root mean square of log returns) and maximum drawdown."""
    running_peak = F.max("close_price").over(
        Window.partitionBy("id").orderBy("hour_start")
    )
    return (
        hourly_returns(ticks)
        .withColumn("peak", running_peak)
        .groupBy("id")
        .agg(
            count("*").alias("hour_count"),
            count("log_return").alias("return_count"),
            sqrt(avg(col("log_return") * col("log_return"))).alias("volatility"),
            F.max(1 - price_ratio("close_price", "peak")).alias("max_drawdown"),
        )
    )


def return_correlations(
    ticks: DataFrame, coins: DataFrame, min_pairs: int = 12
) -> DataFrame:
    """Compute the beta and Pearson correlation of each coin's returns against its quote coin's.

    Each metric is null where a constant series makes it undefined.
    """
    returns = hourly_returns(ticks).filter("log_return IS NOT NULL")
    base_returns = returns.select("id", "hour_start", col("log_return").alias("own"))
    quote_returns = returns.selectExpr(
        "id AS quote_id", "hour_start", "log_return AS quote"
    )
    pairs = base_returns.join(coins.select("id", "quote_id"), "id").join(
        quote_returns, ["quote_id", "hour_start"]
    )

    def has_variance(col_name: str) -> Column:
        return F.min(col_name) < F.max(col_name)

    covariance = covar_pop("own", "quote")
    beta = try_divide(covariance, var_pop("quote"))
    correlation = try_divide(covariance, sqrt(var_pop("own") * var_pop("quote")))
    return (
        pairs.groupBy("id", "quote_id")
        .agg(
            count("*").alias("pair_count"),
            when(has_variance("quote"), beta).alias("beta"),
            when(has_variance("quote") & has_variance("own"), correlation).alias(
                "correlation"
            ),
        )
        .filter(col("pair_count") >= min_pairs)
    )
