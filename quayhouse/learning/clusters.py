"""Cluster coins by activity, turnover and price range."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, log, log1p

from quayhouse.domain.ticks import deduplicate_ticks, filter_valid_price, turnover
from quayhouse.storage import materialize


def cluster_coins(ticks: DataFrame, num_clusters: int = 6, seed: int = 1) -> DataFrame:
    """Return each coin's ``tick_count``, ``turnover``, ``price_range`` and k-means ``cluster_no``.

    All three features are heavy-tailed, so they are log-transformed and standardized first.
    """
    deduplicated_df = deduplicate_ticks(
        filter_valid_price(ticks), "id", "price", turnover().alias("turnover")
    )
    profiles = deduplicated_df.groupBy("id").agg(
        count("*").alias("tick_count"),
        F.sum("turnover").alias("turnover"),
        (F.max("price").cast("double") / F.min("price")).alias("price_range"),
    )
    profiles = materialize(profiles, "coin_profiles")
    log_features = array(log("tick_count"), log1p("turnover"), log("price_range"))

    # Spark's k-means fails with fewer than two distinct points.
    if len(profiles.select(log_features).distinct().take(2)) < 2:
        return profiles.withColumn("cluster_no", lit(0))

    assembled_df = profiles.withColumn("logs", array_to_vector(log_features))
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    scaled_df = scaler.fit(assembled_df).transform(assembled_df)
    kmeans = KMeans(k=num_clusters, seed=seed, initSteps=3, maxIter=50, tol=0.01)
    predictions = kmeans.fit(scaled_df).transform(scaled_df)
    return predictions.select(*profiles.columns, col("prediction").alias("cluster_no"))
