"""Readers for raw JSON. Malformed input affects only its own record and never fails the job.

In both line-delimited and multi-line files, an object yields one row and an array yields one
row per object. A field with the wrong type becomes null. A malformed line or file yields an
all-null row, which is rejected downstream because it has no key.
"""

import itertools
import json
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, inline, lit, ltrim, when
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from quayhouse.functions.json import STRICT_JSON_OPTIONS, is_blank, records
from quayhouse.sources.datasets import (
    expecting_small_files,
    limit_listing_parallelism,
    watch_folder,
)

Fields = list[tuple[str, DataType]]

# The column that Spark's schema inference adds when it encounters malformed lines.
_CORRUPT_RECORD = "_corrupt_record"
_JSON_LINES_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_BYTE_ORDER_MARK = "\ufeff"


def read_json_lines(
    spark: SparkSession, folder: str, required: StructType | None = None
) -> DataFrame:
    """Read line-delimited JSON, inferring the schema from the full input.

    The ``required`` fields are always present with their declared types. Otherwise, a single
    quoted id would widen the whole key column to string. A field whose name differs from an
    earlier one only in case gets a numeric suffix.
    """
    required = required or StructType()
    inferred = _infer_schema(spark, folder)
    extra = [
        field
        for field in inferred
        if field.name not in (*required.names, _CORRUPT_RECORD)
    ]
    schema = _transform_struct_fields(
        StructType([*required, *extra]), _merge_duplicate_fields
    )
    output_schema = _transform_struct_fields(schema, _rename_conflicting_fields)
    return _parse_json(
        spark.read.options(**_JSON_LINES_OPTIONS).text(folder), schema, output_schema
    )


def read_json_files(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the first JSON value of each file using ``schema``. Files are read in parallel.

    By default Spark starts a task for every 32 files, however small. The input is instead
    coalesced to the number of shuffle partitions or cores, whichever is greater.
    """
    with limit_listing_parallelism(spark), expecting_small_files(spark):
        raw_df = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return _parse_json(raw_df.coalesce(num_partitions), schema, schema)


def stream_json_files(
    spark: SparkSession, folder: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Stream files from ``folder``, parsing them like ``read_json_files`` and adding ``file_path``."""
    raw_df = watch_folder(spark, folder, batch_bytes, format="text", wholetext=True)
    return _parse_json(
        raw_df.select("value", "_metadata.file_path"), schema, schema, "file_path"
    )


def _parse_json(
    raw_df: DataFrame, schema: StructType, output_schema: StructType, *keep_cols: str
) -> DataFrame:
    """Parse JSON without mistaking syntax errors for type mismatches, as Spark's file reader can."""
    text = ltrim("value", lit(_BYTE_ORDER_MARK))
    parsed_records = records(text, schema, output_schema)
    null_fallback = when(~is_blank(text), array(lit(None).cast(output_schema)))
    return raw_df.select(inline(coalesce(parsed_records, null_fallback)), *keep_cols)


def _infer_schema(spark: SparkSession, folder: str) -> StructType:
    reader = spark.read.options(
        **_JSON_LINES_OPTIONS,
        **STRICT_JSON_OPTIONS,
        columnNameOfCorruptRecord=_CORRUPT_RECORD,
    )
    try:
        return reader.json(folder).schema
    except AnalysisException as error:
        if error.getCondition() not in (
            "UNABLE_TO_INFER_SCHEMA",
            "COLUMN_ALREADY_EXISTS",
        ):
            raise
    # The file reader fails on an empty folder and on duplicate field names (case-insensitive).
    # Inference over a text Dataset handles both, but PySpark has no wrapper for it.
    java_schema = reader._jreader.json(reader._jreader.textFile(folder)).schema()
    return StructType.fromJson(json.loads(java_schema.json()))


def _transform_struct_fields(
    data_type: DataType, transform: Callable[[Fields], Fields]
) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_transform_struct_fields(data_type.elementType, transform))
    if not isinstance(data_type, StructType):
        return data_type
    fields = [
        (field.name, _transform_struct_fields(field.dataType, transform))
        for field in data_type
    ]
    return StructType([StructField(*field) for field in transform(fields)])


def _merge_duplicate_fields(fields: Fields) -> Fields:
    """Deduplicate fields by name, falling back to string when their types conflict."""
    merged = {}
    for name, data_type in fields:
        merged[name] = (
            data_type if merged.get(name, data_type) == data_type else StringType()
        )
    return list(merged.items())


def _rename_conflicting_fields(fields: Fields) -> Fields:
    """Add numeric suffixes so names are non-empty and unique ignoring case, as tables require."""
    seen, renamed = {""}, []
    for name, data_type in fields:
        candidates = itertools.chain(
            [name], (f"{name}_{suffix}" for suffix in itertools.count(2))
        )
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in seen
        )
        seen.add(unique_name.lower())
        renamed.append((unique_name, data_type))
    return renamed
