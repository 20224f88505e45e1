"""Helpers for running SQL statements against catalog tables."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from quayhouse import storage
from quayhouse.sources.datasets import dataset_path
from quayhouse.tables import catalog

_REF_PATTERN = re.compile(r"""\{\{\s*ref\(\s*['"](\w+)['"]\s*\)\s*\}\}""")


def extract_table_refs(sql: str) -> set[str]:
    """Return the table names that ``sql`` references with ``{{ ref('name') }}``."""
    return set(_REF_PATTERN.findall(sql))


def resolve_table_refs(sql: str, tables: Mapping[str, str]) -> str:
    """Replace each ``{{ ref('name') }}`` with its entry in ``tables``, defaulting to the name."""
    return _REF_PATTERN.sub(lambda match: tables.get(match[1], match[1]), sql)


def query_tables(
    spark: SparkSession,
    sql: str,
    parameters: Mapping[str, object] | None = None,
    tables: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run ``sql`` against the catalog.

    Spark binds ``:name`` to ``parameters``, so values are never interpolated into the SQL.
    Reference tables directly, or through ``tables`` to reuse a query across environments.
    """
    return spark.sql(resolve_table_refs(sql, tables or {}), args=dict(parameters or {}))


def register_dataset(spark: SparkSession, data_dir: str, name: str) -> str:
    """Register a dataset as an external table and return its unique catalog name."""
    table_name = f"default.{name}_{storage.unique_suffix()}"
    catalog.register_table(spark, table_name, dataset_path(data_dir, name))
    return table_name
