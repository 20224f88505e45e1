"""Readers and helpers for Parquet datasets that arrive in numbered batches."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from quayhouse.session import temporary_setting

LOAD_TIME = datetime(2024, 2, 1, tzinfo=UTC)
"""Default current time for the built-in queries, fixed so that reruns are reproducible."""


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet`` using its stored schema."""
    return spark.read.parquet(dataset_path(data_dir, name))


def read_datasets(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read each of the named datasets with ``read_dataset``."""
    return [read_dataset(spark, data_dir, name) for name in names]


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """List files with one task per core. Spark's one task per path is costly for small files."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return temporary_setting(spark, setting, spark.sparkContext.defaultParallelism)


@contextmanager
def expecting_small_files(spark: SparkSession) -> Iterator[None]:
    """Skip data locality lookups and lower the open cost so a task can read thousands of files."""
    with (
        temporary_setting(spark, "spark.sql.sources.ignoreDataLocality", True),
        temporary_setting(spark, "spark.sql.files.openCostInBytes", "64k"),
    ):
        yield


def watch_folder(
    spark: SparkSession, folder: str, batch_bytes: int | None, **reader_options: object
) -> DataFrame:
    """Stream all files under ``folder`` recursively, regardless of modification time.

    ``reader_options`` holds the format, schema and options for Spark's reader. ``batch_bytes``
    spreads a backlog over several micro-batches, which may split a source batch.
    """
    # By default Spark ignores files over a week older than the newest, such as restored files.
    reader = spark.readStream.options(recursiveFileLookup="true", maxFileAge="365000d")
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    with limit_listing_parallelism(spark):
        return reader.load(folder, **reader_options)


def stream_parquet(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files with the given ``schema`` using ``watch_folder``."""
    return watch_folder(spark, folder, batch_bytes, format="parquet", schema=schema)


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of the dataset ``name``."""
    return f"{data_dir}/{name}.parquet"


def batch_ids(df: DataFrame, batch_column: str = "batch_id") -> list[int]:
    """Return the distinct batch ids in ascending order, collecting one integer per batch."""
    return sorted(
        batch_id for (batch_id,) in df.select(batch_column).distinct().collect()
    )


def nth_batch_id(batches: list[int], position: int) -> int:
    """Return the batch id at the 1-based ``position``, counting from the end if negative.

    Out-of-range positions are clamped to the first or last batch. Return 0 if there are none.
    """
    if not batches:
        return 0
    return batches[:position][-1] if position > 0 else batches[position:][0]


def split_last_batch(
    df: DataFrame, batch_column: str = "batch_id"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into all earlier batches and the latest batch."""
    batch_id = col(batch_column)
    last_batch_id = df.agg(F.max(batch_id)).first()[0]
    return df.filter(batch_id < last_batch_id), df.filter(batch_id == last_batch_id)
