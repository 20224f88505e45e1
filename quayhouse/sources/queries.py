"""Queries that run the JSON readers on files replayed from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import AtomicType

from quayhouse.domain.posts import DECLARED_SCHEMA, WIDE_SCHEMA
from quayhouse.functions.text import identifier
from quayhouse.sources import json_files
from quayhouse.sources.datasets import read_dataset
from quayhouse.sources.replay import replay_files, replay_lines


def read_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the line-delimited posts with all inferred fields, without cleaning them.

    Nested fields are serialized as JSON strings.
    """
    folder = replay_lines(read_dataset(spark, data_dir, "post_lines"), "raw_line")
    df = json_files.read_json_lines(spark, folder, required=WIDE_SCHEMA)
    nested_cols = [
        field.name for field in df.schema if not isinstance(field.dataType, AtomicType)
    ]
    return df.withColumns({name: to_json(identifier(name)) for name in nested_cols})


def read_json_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the multi-line post files with the declared schema, without cleaning them."""
    folder = replay_files(read_dataset(spark, data_dir, "post_files"), "raw_text")
    return json_files.read_json_files(spark, folder, DECLARED_SCHEMA)
