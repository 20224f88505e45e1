"""Spark session setup for the CLI. Library functions work with any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike Spark's default, this encoding has min/max statistics for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    app_name: str = "quayhouse",
    *,
    metastore: bool = True,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session.

    The catalog stores table locations and load checkpoints, so jobs that resume from an
    earlier process need ``metastore``. Without it, the catalog is lost when the session ends.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.enableHiveSupport() if metastore else builder).getOrCreate()


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Override a session setting within a ``with`` block and restore it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
