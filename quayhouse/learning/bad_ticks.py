"""Score the probability that a tick's price is erroneous, using manually labelled ticks."""

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    try_divide,
)

from quayhouse.domain.ticks import filter_valid_price, with_tick_day
from quayhouse.operators.ordered import with_lower_median
from quayhouse.storage import line_writer, materialize

log = logging.getLogger(__name__)

FEATURES = ["off_day", "off_coin"]

# Log distance from the reference price at which the deviation score is 0.5.
_HALF_SATURATION_DISTANCE = 0.15
# With fewer ticks than this, the daily median can itself be the bad tick.
_MIN_TICKS_PER_DAY = 3


def tick_features(ticks: DataFrame) -> DataFrame:
    """Compute price deviation features, scaled from 0 to 1, for each valid tick.

    ``off_day`` is the deviation from the coin's daily median. ``off_coin`` is the deviation from
    the mean log price of the coin's other ticks, and is zero unless the day has too few ticks for
    a reliable median. It is squared because prices drift, so small deviations carry little signal.
    """
    valid_df = with_tick_day(filter_valid_price(ticks)).select(
        "seq", "id", "tick_day", "price", "received_at"
    )
    deviations = with_lower_median(
        valid_df, "id", ["tick_day"], "price", drop_copies=True
    ).select(
        "seq",
        "id",
        "received_at",
        F.log("price").alias("level"),
        (col("group_size") < _MIN_TICKS_PER_DAY).alias("is_thin"),
        _deviation_score(F.log("price"), F.log("median")).alias("off_day"),
    )
    deviations = materialize(deviations, "tick_features")

    coin_stats = deviations.groupBy("id").agg(
        F.sum("level").alias("levels"), count("*").alias("ticks")
    )
    leave_one_out_mean = try_divide(col("levels") - col("level"), col("ticks") - 1)
    coin_deviation = (
        _deviation_score(col("level"), coalesce(leave_one_out_mean, "level")) ** 2
    )
    columns = ["seq", "received_at", "off_day"]
    sparse_day_ticks = (
        deviations.filter("is_thin")
        .join(coin_stats, "id")
        .select(*columns, coin_deviation.alias("off_coin"))
    )
    return sparse_day_ticks.union(
        deviations.filter("NOT is_thin").select(*columns, lit(0.0))
    )


@dataclass(frozen=True)
class BadTickModel:
    """A logistic regression model over ``FEATURES``.

    Scoring uses a native column expression, which is several times faster than converting each
    tick to an ML vector. When ``fitted`` is false, the model uses default weights that depend
    only on the deviation from the daily median.
    """

    intercept: float = -5.0
    weights: tuple[float, ...] = (10.0, 0.0)
    fitted: bool = False

    @classmethod
    def train(cls, features: DataFrame, labels: DataFrame) -> "BadTickModel":
        """Fit on labelled ticks; warn and return the default model if either class is missing."""
        valid_labels = labels.filter("is_bad IS NOT NULL").selectExpr(
            "seq", "double(is_bad) AS label"
        )
        train_df = materialize(
            features.join(valid_labels, "seq").select(*FEATURES, "label"), "examples"
        )
        bad_count, total_count = train_df.agg(
            count_if(col("label") == 1), count("*")
        ).first()
        if not 0 < bad_count < total_count:
            log.warning(
                "%d of %d labelled ticks are bad, so the model is not fitted",
                bad_count,
                total_count,
            )
            return cls()
        assembled_df = train_df.withColumn(
            "features", array_to_vector(array(*FEATURES))
        )
        model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(
            assembled_df
        )
        return cls(
            model.intercept, tuple(model.coefficients.toArray().tolist()), fitted=True
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BadTickModel":
        """Load a model that ``save`` wrote to ``path``."""
        schema = "intercept double, weights array<double>, fitted boolean"
        row = spark.read.json(path, schema=schema).first()
        return cls(row.intercept, tuple(row.weights), row.fitted)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file for scoring later batches."""
        with line_writer(spark, path) as write:
            write(json.dumps({"features": FEATURES, **asdict(self)}))

    def score(self, features: DataFrame) -> DataFrame:
        """Add a ``score`` column, from 0 to 1, to the output of ``tick_features``."""
        terms = [
            col(name) * weight
            for name, weight in zip(FEATURES, self.weights, strict=True)
        ]
        return features.withColumn("score", 1 / (1 + exp(-sum(terms, self.intercept))))


def _deviation_score(log_price: Column, reference_log_price: Column) -> Column:
    distance = F.abs(log_price - reference_log_price)
    return distance / (distance + _HALF_SATURATION_DISTANCE)
