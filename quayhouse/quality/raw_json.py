"""Quality reports for raw JSON: schema inference, schema drift and data loss on ingestion."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    posexplode_outer,
    replace,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from quayhouse.domain.feed import (
    QUARANTINE_COLUMNS,
    get_invalid_messages,
    parse_messages,
)
from quayhouse.functions import json
from quayhouse.storage import materialize
from quayhouse.tables import AppendOnceTable, Target

_INT_RANGE = (-(2**31), 2**31 - 1)

# Candidate column types, narrowest first, mapped to the JSON types they can hold.
_COLUMN_TYPES = {
    "bigint": ("integer",),
    "double": ("integer", "number"),
    "boolean": ("boolean",),
    "array": ("array",),
    "struct": ("object",),
}


def infer_fields(df: DataFrame, column: str) -> DataFrame:
    """Infer the type of each top-level JSON field in ``column`` and count its non-null values."""
    records_df = df.select(
        explode(json.parse_untyped_records(col(column))).alias("record")
    )
    # Each record yields exactly one row at position 0, or with a null position if it is empty.
    fields_df = records_df.select(posexplode_outer(json.extract_fields(col("record"))))
    json_type = json.get_json_type(col("col.value")).alias("kind")
    counts_df = fields_df.groupBy(col("col.key").alias("field_name"), json_type).agg(
        F.count("*").alias("values"),
        count_if(coalesce("pos", lit(0)) == 0).alias("records"),
    )
    counts_df = materialize(counts_df, "field_counts")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("values")).otherwise(0))

    value_count = count_where(col("kind") != "null")
    col_type = when(value_count == 0, "string")
    for name, json_types in _COLUMN_TYPES.items():
        col_type = col_type.when(
            count_where(col("kind").isin(*json_types)) == value_count, name
        )
    return (
        counts_df.filter("field_name IS NOT NULL")
        .groupBy("field_name")
        .agg(
            col_type.otherwise("string").alias("inferred_type"),
            value_count.alias("value_count"),
        )
        .withColumn(
            "absent_count",
            counts_df.agg(F.sum("records")).scalar() - col("value_count"),
        )
    )


def schema_drift(messages_df: DataFrame) -> DataFrame:
    """Count messages per batch and (field, JSON type), with each pair's first and last batch."""
    record = json.parse_single_untyped_object(col("payload"))
    fields_df = (
        messages_df.select("message_id", "batch_id", "payload")
        .distinct()
        .select("batch_id", explode(array(record)).alias("record"))
        .select("batch_id", inline(json.extract_fields(col("record"))))
        .withColumnRenamed("key", "field_name")
    )
    json_type = replace(json.get_json_type(col("value")), lit("integer"), lit("number"))
    field_type_window = Window.partitionBy("field_name", "json_type")
    return (
        fields_df.groupBy("batch_id", "field_name", json_type.alias("json_type"))
        .agg(F.count("*").alias("message_count"))
        .withColumn("first_batch", F.min("batch_id").over(field_type_window))
        .withColumn("last_batch", F.max("batch_id").over(field_type_window))
    )


def quarantine_messages(
    spark: SparkSession, messages_df: DataFrame, target: Target
) -> DataFrame:
    """Idempotently append invalid messages to a quarantine table and return the full table."""
    quarantine_table = AppendOnceTable(spark, target, "message_id")
    quarantine_table.append(get_invalid_messages(parse_messages(messages_df)))
    return quarantine_table.read().select(*QUARANTINE_COLUMNS)


def audit_post_files(df: DataFrame) -> DataFrame:
    """Report the data that loading each raw post file with the declared schema would silently lose.

    The ``verdict`` is ``empty``, ``broken``, ``trailing`` (text after the first JSON value is
    ignored) or ``ok``. Counts cover only the posts in that first value. No shuffle is required.
    """
    text = col("raw_text")
    posts = json.parse_tagged_records(text, StructType().add("id", "string"))
    ids = transform(
        posts,
        lambda post: struct(
            json.get_json_type(post["id"]).alias("kind"),
            post["id"].try_cast("bigint").alias("value"),
        ),
    )
    # Spark does not collapse projections across a generator, so ids are parsed once per file.
    parsed_df = df.select(
        "file_id", "file_name", text, explode(array(ids)).alias("ids")
    )

    parsed_ids = coalesce("ids", array())
    missing_count = size(F.filter(parsed_ids, lambda id_: id_["kind"] == "null"))
    valid_ids = F.filter(
        parsed_ids,
        lambda id_: (id_["kind"] == "integer") & id_["value"].between(*_INT_RANGE),
    )["value"]
    counts = {
        "post_count": size(parsed_ids),
        "missing_ids": missing_count,
        "mistyped_ids": size(parsed_ids) - missing_count - size(valid_ids),
        "repeated_ids": size(valid_ids) - size(array_distinct(valid_ids)),
    }
    status = (
        when(json.is_blank(text), "empty")
        .when(isnull("ids"), "broken")
        .when(json.is_single_array(text) | json.is_single_object(text), "ok")
        .otherwise("trailing")
    )
    return parsed_df.select(
        "file_id",
        "file_name",
        status.alias("verdict"),
        *[count.cast("bigint").alias(name) for name, count in counts.items()],
    )
