"""Entry points that run the market analytics on a directory of datasets."""

from pyspark.sql import DataFrame, SparkSession

from quayhouse.market import candles, prices, reports, risk
from quayhouse.sources.datasets import read_dataset, read_datasets


def hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute OHLCV and volume-weighted average price (VWAP) per coin and hour."""
    return candles.hourly_candles(read_dataset(spark, data_dir, "crypto_ticks"))


def rolling_price_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick with its coin's rolling 24-hour mean price and total volume."""
    return prices.rolling_average(read_dataset(spark, data_dir, "crypto_ticks"))


def smoothed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly closes with 12- and 26-period exponential moving averages."""
    spans = {"fast_average": 12, "slow_average": 26}
    return prices.smoothed_prices(read_dataset(spark, data_dir, "crypto_ticks"), spans)


def price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each coin's price hourly, forward-filling for up to a day."""
    return prices.price_grid(read_dataset(spark, data_dir, "crypto_ticks"))


def price_in_quote_coin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each tick's price to its quote coin as of the tick's timestamp."""
    return prices.price_in_quote_coin(
        *read_datasets(spark, data_dir, "crypto_ticks", "coins")
    )


def venue_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-venue price spread per coin and five-minute period."""
    return prices.venue_spreads(read_dataset(spark, data_dir, "crypto_ticks"))


def coin_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's volatility and maximum drawdown."""
    return risk.coin_risk(read_dataset(spark, data_dir, "crypto_ticks"))


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the beta and correlation of each coin's returns against its quote coin's."""
    return risk.return_correlations(
        *read_datasets(spark, data_dir, "crypto_ticks", "coins")
    )


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and top ten losers."""
    return reports.top_movers(*read_datasets(spark, data_dir, "crypto_ticks", "coins"))


def market_cap_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all coins by market cap for each day."""
    return reports.market_cap_ranking(read_dataset(spark, data_dir, "crypto_ticks"))


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily turnover by venue area and coin category, with all subtotals."""
    inputs = read_datasets(spark, data_dir, "crypto_ticks", "coins", "venues")
    return reports.turnover_rollup(*inputs)


def coin_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current posts and authors that mention each coin, and join its stored price."""
    return reports.coin_mentions(
        *read_datasets(spark, data_dir, "posts", "coins", "stored_ticks")
    )
