"""Row-level transforms that prepare a load: record keys, ingestion timestamps and constants."""

import functools
import operator
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    current_timestamp,
    lit,
    raise_error,
)

from quayhouse.functions.time import timestamp_literal

# Fallback partition for rows with a null partition value.
DEFAULT_PARTITION = "default_partition"


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all ``columns`` are non-null."""
    return functools.reduce(operator.and_, [col(name).isNotNull() for name in columns])


def drop_null_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``key_cols``."""
    return df.filter(all_not_null(key_cols))


def require_non_null_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add a runtime check that fails the job with a clear message if any key column is null."""
    original_names = {name.lower(): name for name in df.columns}
    return df.withColumns(
        {
            original_names.get(name.lower(), name): _raise_if_null(name)
            for name in key_cols
        }
    )


def stamp_ingest_time(
    df: DataFrame, col_name: str, ingest_time: datetime | None = None
) -> DataFrame:
    """Add an ingestion timestamp: ``ingest_time`` for reproducible runs, else the query start."""
    return df.withColumn(
        col_name,
        current_timestamp() if ingest_time is None else timestamp_literal(ingest_time),
    )


def add_constant(df: DataFrame, col_name: str, value: object) -> DataFrame:
    """Add column ``col_name`` containing the literal ``value``."""
    return df.withColumn(col_name, lit(value))


def derive_record_keys(df: DataFrame, key_col: str, partition_by: str) -> DataFrame:
    """Add the record key as a string and the partition path for each directory layout.

    ``plain_path`` is the bare value, ``named_path`` is Hive-style ``column=value`` and
    ``flat_path``, for an unpartitioned table, is empty. A null key fails the job.
    """
    partition_value = coalesce(col(partition_by).cast("string"), lit(DEFAULT_PARTITION))
    return df.withColumns(
        {
            "record_key": _raise_if_null(key_col).cast("string"),
            "plain_path": partition_value,
            "named_path": concat(lit(f"{partition_by}="), partition_value),
            "flat_path": lit(""),
        }
    )


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``n`` rows by ``order_by`` without a full sort, or any ``n`` if omitted."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def _raise_if_null(col_name: str) -> Column:
    message = f"Record key {col_name} is null; drop or set aside such rows first"
    return coalesce(col(col_name), raise_error(lit(message)))
