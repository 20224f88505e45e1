"""Reports across coins: movers, rankings, turnover and mentions in posts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    explode,
    grouping_id,
    lag,
    lit,
    regexp_extract_all,
    row_number,
    when,
)

from quayhouse.domain.posts import get_latest_posts
from quayhouse.domain.ticks import (
    deduplicate_ticks,
    price_ratio,
    filter_valid_price,
    filter_valid_id_and_time,
    turnover,
    with_tick_day,
)
from quayhouse.functions.text import ascii_label
from quayhouse.market.candles import get_closing_ticks
from quayhouse.operators.ordered import rank_by_size

UNKNOWN = "unknown"

# Match a dollar sign at the start of a word and capture the letters that follow it.
_CASHTAG_PATTERN = r"(?<![A-Za-z0-9])\$([A-Za-z]+)"


def with_category(df: DataFrame, coins: DataFrame) -> DataFrame:
    """Add each coin's ``category``, which is ``unknown`` for unlisted and unclassified coins."""
    return df.join(coins.select("id", "category"), "id", "left").fillna(
        UNKNOWN, "category"
    )


def top_movers(ticks: DataFrame, coins: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` gainers and losers relative to the previous day's close."""
    ratio = col("price_ratio")
    price_changes = (
        get_closing_ticks(with_tick_day(filter_valid_price(ticks)), "tick_day")
        .withColumn("previous_close", _previous_day_value("price"))
        .withColumn("price_ratio", price_ratio("price", "previous_close"))
        .filter(ratio != 1)
        .withColumn("side", when(ratio > 1, "gainer").otherwise("loser"))
    )
    # Spark applies the limit in every task before the shuffle, so no task receives a whole day.
    rank_window = Window.partitionBy("tick_day", "side").orderBy(
        when(ratio > 1, -ratio).otherwise(ratio), "id"
    )
    ranked = price_changes.withColumn("place", row_number().over(rank_window))
    return (
        ranked.filter(col("place") <= top_n)
        .join(coins.select("id", "symbol"), "id", "left")
        .withColumnRenamed("price", "close_price")
        .select(
            "tick_day",
            "side",
            "place",
            "id",
            "symbol",
            "close_price",
            "previous_close",
            ratio,
        )
    )


def market_cap_ranking(ticks: DataFrame) -> DataFrame:
    """Rank all coins by market cap for each day, with market share and change in rank."""
    valid_ticks = with_tick_day(
        filter_valid_id_and_time(ticks).filter("market_cap > 0")
    )
    daily_caps = get_closing_ticks(valid_ticks, "tick_day", value="market_cap").select(
        "tick_day", "id", "market_cap"
    )
    return rank_by_size(daily_caps, ["tick_day"], "market_cap", ["id"]).select(
        *daily_caps.columns,
        col("rank").alias("cap_rank"),
        col("share").alias("market_share"),
        "cumulative_share",
        (_previous_day_value("rank") - col("rank")).alias("places_gained"),
    )


def turnover_rollup(ticks: DataFrame, coins: DataFrame, venues: DataFrame) -> DataFrame:
    """Aggregate daily ticks, coins and turnover by venue area and coin category, with subtotals."""
    turnover_col = turnover().alias("turnover")
    distinct_ticks = deduplicate_ticks(
        with_tick_day(filter_valid_price(ticks)),
        "tick_day",
        "id",
        "venue_id",
        turnover_col,
    )
    # Pre-aggregate so that a high-volume coin or venue does not skew the joins.
    venue_totals = (
        distinct_ticks.groupBy("tick_day", "id", "venue_id")
        .agg(count("*").alias("ticks"), F.sum("turnover").alias("turnover"))
        .join(venues.select("venue_id", "area"), "venue_id", "left")
        .fillna(UNKNOWN, "area")
    )
    grains = {
        "area_category": ["tick_day", "area", "category"],
        "area": ["tick_day", "area"],
        "category": ["tick_day", "category"],
        "day": ["tick_day"],
    }
    return (
        with_category(venue_totals, coins)
        .groupingSets(list(grains.values()), "tick_day", "area", "category")
        .agg(
            lit(list(grains))[grouping_id().cast("int")].alias("grain"),
            F.sum("ticks").alias("tick_count"),
            count_distinct("id").alias("coin_count"),
            F.sum("turnover").alias("turnover"),
        )
        .fillna("all", ["area", "category"])
        .select(
            "tick_day",
            "grain",
            "area",
            "category",
            "tick_count",
            "coin_count",
            "turnover",
        )
    )


def coin_mentions(posts: DataFrame, coins: DataFrame, prices: DataFrame) -> DataFrame:
    """Count each coin's ``$SYMBOL`` mentions in the latest post versions and join its price.

    A symbol shared by several coins resolves to the coin with the smallest id.
    """
    symbols = explode(regexp_extract_all("body", lit(_CASHTAG_PATTERN)))
    mention_counts = (
        get_latest_posts(posts)
        .select("id", "userid", symbols.alias("symbol"))
        .groupBy("id", "userid", ascii_label("symbol").alias("symbol"))
        .count()
        .groupBy("symbol")
        .agg(
            F.sum("count").alias("mention_count"),
            count("*").alias("post_count"),
            count_distinct("userid").alias("author_count"),
        )
    )
    symbol_lookup = coins.groupBy(ascii_label("symbol").alias("symbol")).agg(
        F.min("id").alias("id")
    )
    return (
        mention_counts.join(symbol_lookup, "symbol")
        .join(prices.select("id", "price"), "id", "left")
        .select("id", "mention_count", "post_count", "author_count", "price")
    )


def _previous_day_value(col_name: str) -> Column:
    """Return ``col_name`` from the previous calendar day. Expects one row per coin and day."""
    coin_window = Window.partitionBy("id").orderBy("tick_day")
    is_consecutive = date_add(lag("tick_day").over(coin_window), 1) == col("tick_day")
    return when(is_consecutive, lag(col_name).over(coin_window))
