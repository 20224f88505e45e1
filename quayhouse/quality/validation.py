"""Schema, record key and referential integrity checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.types import StructType

from quayhouse.operators.columns import all_not_null


class ValidationError(ValueError):
    """Raised when a table fails a column, type or key check."""


def validate_schema(df: DataFrame, schema: StructType, key: Sequence[str]) -> DataFrame:
    """Return one row per check, with its ``violations`` count and ``passed`` flag.

    ``missing_column`` and ``wrong_type`` count columns of the expected ``schema``. Names are
    case-insensitive and extra columns are allowed. ``null_key`` counts rows with a null key,
    and ``repeated_key`` counts duplicates after the first row of each key.
    """
    actual = {field.name.lower(): field.dataType.simpleString() for field in df.schema}
    expected = {field.name.lower(): field.dataType.simpleString() for field in schema}
    key_cols = [(col(c) if c.lower() in actual else lit(None)).alias(c) for c in key]
    key_counts_df = df.groupBy(*key_cols).agg(count("*").alias("_rows"))
    violations = {
        "missing_column": lit(len(expected.keys() - actual.keys())),
        "wrong_type": lit(
            sum(actual.get(c, dtype) != dtype for c, dtype in expected.items())
        ),
        "null_key": F.sum(when(~all_not_null(key), col("_rows"))),
        "repeated_key": F.sum(when(all_not_null(key), col("_rows") - 1)),
    }
    violations_df = key_counts_df.agg(
        *[
            coalesce(n, lit(0)).cast("bigint").alias(check)
            for check, n in violations.items()
        ]
    )
    report_df = violations_df.unpivot([], list(violations), "check_name", "violations")
    return report_df.withColumn("passed", col("violations") == 0)


def require_valid(df: DataFrame, schema: StructType, key: Sequence[str]) -> None:
    """Raise ``ValidationError`` if any ``validate_schema`` check fails."""
    failures = validate_schema(df, schema, key).filter("NOT passed").collect()
    if failures:
        raise ValidationError(
            ", ".join(f"{row.check_name}: {row.violations}" for row in failures)
        )


def find_orphan_keys(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return non-null foreign keys absent from ``parent_df``, as ``missing_id`` and ``row_count``.

    The child is aggregated first, so each key enters the join once regardless of skew.
    """
    key_counts_df = (
        child_df.filter(col(foreign_key).isNotNull())
        .groupBy(col(foreign_key).alias("missing_id"))
        .agg(count("*").alias("row_count"))
    )
    parent_keys_df = parent_df.select(col(parent_key).alias("missing_id"))
    return key_counts_df.join(parent_keys_df, "missing_id", "left_anti")
