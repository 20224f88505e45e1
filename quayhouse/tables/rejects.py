"""Quarantine incoming rows that have a null record key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quayhouse.operators.columns import drop_null_keys, all_not_null
from quayhouse.tables import catalog
from quayhouse.tables.copy_on_write import CopyOnWriteTable
from quayhouse.tables.target import Target


def quarantine_null_keys(
    spark: SparkSession,
    df: DataFrame,
    key_columns: Sequence[str],
    target: Target,
    batch_column: str | None = None,
) -> DataFrame:
    """Write rows with a null key to ``<name>_rejected`` and return the valid rows.

    A full refresh replaces all previously rejected rows. An incremental load passes
    ``batch_column`` and overwrites only its own batches, so retries are idempotent.
    ``rejected_in`` holds the batch ID, or ``refresh`` for a full refresh.
    """
    table = CopyOnWriteTable(
        spark, target.sibling("rejected"), ("rejected_in",), reopenable=False
    )
    batch_label = (
        lit("refresh") if batch_column is None else col(batch_column).cast("string")
    )
    rejected_df = df.filter(~all_not_null(key_columns)).withColumn(
        "rejected_in", batch_label
    )
    if batch_column is not None:
        table.replace_partitions(rejected_df)
    elif table.exists() and table.read().dtypes == rejected_df.dtypes:
        # Unlike an overwrite, this does not require permission to drop the table.
        table.replace_partitions(
            rejected_df, {("refresh",), *catalog.partitions(spark, table.name)}
        )
    else:
        table.overwrite(rejected_df)
    return drop_null_keys(df, key_columns)
