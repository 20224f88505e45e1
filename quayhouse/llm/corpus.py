"""Corpus loading and bounded-size sampling."""

from pyspark.sql import Column, DataFrame, SparkSession

from quayhouse.sources.datasets import dataset_path, read_dataset
from quayhouse.storage import folder_size_bytes

_SMALL_CORPUS_BYTES_PER_CORE = 4 * 2**20
_MIN_BYTES_PER_TASK = 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` dataset, partitioned for compute-heavy processing.

    Spark would read a small corpus in only one or two tasks, so it is repartitioned across cores.
    """
    docs = read_dataset(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = folder_size_bytes(spark, dataset_path(data_dir, "documents"))
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        docs.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * _SMALL_CORPUS_BYTES_PER_CORE
        else docs
    )


def bounded_sample(df: DataFrame, hash_col: Column, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the smallest values of ``hash_col``, a 64-bit hash.

    A plain top-k would send ``max_rows`` rows from every task to a single partition. To avoid
    that, first filter to the hash range expected to contain twice the requested number of rows.
    """
    max_hash = min(2**64 * 2 * max_rows // max(df.count(), 1), 2**64 - 1) - 2**63
    return df.filter(hash_col <= max_hash).orderBy(hash_col).limit(max_rows)
