"""Helpers for building small synthetic test corpora."""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "É é ß 漢字 🙂\x00",
    "a" * 200_000,
    "so long " * 60_000,
]


def make_df(spark: SparkSession, rows, schema_ddl: str) -> DataFrame:
    """Build a DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(spark: SparkSession, texts) -> DataFrame:
    """Build a DataFrame of ``texts`` with sequential document IDs starting at 0."""
    return make_df(spark, enumerate(texts), "doc_id long, text string")


def words(
    rng: random.Random, count: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 12))) for _ in range(count)]


def reference_components(nodes, edges) -> dict:
    """Map each node to its component by propagating the minimum node ID until convergence."""
    components = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if components[a] != components[b]
    ]:
        for a, b in unmerged_edges:
            components[a] = components[b] = min(components[a], components[b])
    return components
