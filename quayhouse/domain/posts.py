"""Posts: short user-authored texts, ingested as raw JSON or as typed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, posexplode, transform
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from quayhouse.functions.json import parse_tagged_records, records, string_or_null
from quayhouse.functions.text import ascii_label
from quayhouse.operators.columns import drop_null_keys
from quayhouse.operators.keyed import MergeRule, merge_versions
from quayhouse.operators.skew import join_aggregate

KEY = ("id",)
CONTENT_COLUMNS = ("userid", "title", "body")

BY_LOAD = MergeRule(KEY, order_by=("batch_id", *CONTENT_COLUMNS))
"""Keep the row from the latest batch. Posts have no event time, so content columns break ties."""


def _schema(integer_type: DataType) -> StructType:
    # Field names match the source JSON.
    return StructType(
        [
            StructField("userId", integer_type),
            StructField("id", integer_type),
            StructField("title", StringType()),
            StructField("body", StringType()),
        ]
    )


DECLARED_SCHEMA = _schema(IntegerType())
"""The declared schema for multi-line post files."""

WIDE_SCHEMA = _schema(LongType())
"""The same fields with 64-bit integers, matching schema inference."""


def parse_posts(
    raw_df: DataFrame, json_column: str, *passthrough_columns: str
) -> DataFrame:
    """Parse ``json_column`` into one row per post, keeping ``passthrough_columns`` from the input."""
    parsed = raw_df.select(
        inline(records(col(json_column), WIDE_SCHEMA)), *passthrough_columns
    )
    return parsed.select(
        "id", col("userId").alias("userid"), "title", "body", *passthrough_columns
    )


def get_latest_posts(posts: DataFrame) -> DataFrame:
    """Return the latest version of each post, dropping rows with a null id."""
    return merge_versions(drop_null_keys(posts, KEY), BY_LOAD)


def explode_post_tags(lines: DataFrame) -> DataFrame:
    """Return one row per distinct normalized tag in the latest version of each post.

    ``first_position`` is the 1-based index of the tag's first occurrence in the source array, and
    ``tag_posts`` is the number of posts with that tag.
    """
    tags_schema = (
        StructType().add("id", LongType()).add("tags", ArrayType(StringType()))
    )
    parsed = lines.select(
        "*", posexplode(parse_tagged_records(col("raw_line"), tags_schema))
    )
    tag_strings = transform("col.tags", string_or_null)
    order_by = ("batch_id", "line_id", "pos")
    versions = drop_null_keys(
        parsed.select("col.id", *order_by, tag_strings.alias("tags")), KEY
    )
    tags = (
        merge_versions(versions, MergeRule(KEY, order_by))
        .select("id", posexplode(transform("tags", ascii_label)).alias("index", "tag"))
        .filter("tag <> ''")
        .groupBy("id", "tag")
        .agg((F.min("index") + 1).alias("first_position"))
    )
    tag_counts = tags.groupBy("tag").agg(count("*").alias("tag_posts"))
    return join_aggregate(tags, tag_counts, ["tag"]).select(*tags.columns, "tag_posts")
