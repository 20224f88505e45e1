"""Compare the raw JSON queries against a pure-Python reference implementation."""

import json
import math
import re
import string
from collections import Counter, defaultdict
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quayhouse.domain.feed import parse_messages
from quayhouse.domain.posts import DECLARED_SCHEMA
from quayhouse.jobs import queries as jobs
from quayhouse.quality import queries as quality
from quayhouse.sources import queries as sources
from quayhouse.sources.json_files import read_json_files
from quayhouse.streaming import queries as streaming
from tests.support import assert_same_rows, read_input_rows, nulls_first_key, tuples

JSON_WHITESPACE = " \t\r\n"
JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    float: "number",
    str: "string",
    list: "array",
    dict: "object",
}


def parse_first_json_value(text):
    """Return the first JSON value and any trailing text, or ``(None, "")`` if parsing fails."""
    text = (text or "").lstrip(JSON_WHITESPACE)
    try:
        value, end = json.JSONDecoder(parse_constant=int).raw_decode(text)
    except ValueError:
        return None, ""
    return value, text[end:].strip(JSON_WHITESPACE)


def parse_json_objects(text):
    value, _ = parse_first_json_value(text)
    items = value if isinstance(value, list) else [value]
    return items if all(isinstance(item, dict) for item in items) else None


def integer(value, bits=64):
    return (
        value
        if type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def as_text(value):
    is_text = value is None or isinstance(value, str)
    return value if is_text else json.dumps(value, separators=(",", ":"))


def build_expected_posts(data_dir, dataset, bits, *extra_columns):
    return [
        {
            "id": post["id"],
            "userid": integer(post.get("userId"), bits),
            "title": as_text(post.get("title")),
            "body": as_text(post.get("body")),
            **{name: row[name] for name in extra_columns},
        }
        for row in read_input_rows(data_dir, dataset)
        for post in parse_json_objects(row.get("raw_line", row.get("raw_text"))) or []
        if integer(post.get("id"), bits) is not None
    ]


def winners(rows, *order_by):
    sorted_rows = sorted(
        rows, key=lambda row: nulls_first_key(*(row[name] for name in order_by))
    )
    return list({row["id"]: row for row in sorted_rows}.values())


def parse_tick_message(payload):
    """Return ``(None, tick)`` for a valid payload, or ``(rejection_reason, None)`` otherwise."""
    fields, trailing_text = parse_first_json_value(payload)
    if not isinstance(fields, dict) or trailing_text:
        return "bad_json", None
    if integer(fields.get("id")) is None:
        return "bad_id", None
    raw_timestamp = str(fields.get("last_updated"))
    try:
        last_updated = datetime.fromisoformat(raw_timestamp)
    except ValueError:
        return "bad_time", None
    # fromisoformat is too lenient: it accepts timestamps without seconds or a time zone, and
    # fractional seconds without a decimal point or digits.
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-][\d:]{2,5})", raw_timestamp
    ):
        return "bad_time", None
    price, volume = (
        float(fields[name]) if type(fields.get(name)) in (int, float) else None
        for name in ("price", "volume")
    )
    if price is None or not 0 < price < math.inf:
        return "bad_price", None
    tick = {
        "id": fields["id"],
        "last_updated": last_updated,
        "price": price,
        "volume": volume,
    }
    return None, {**tick, "venue_id": integer(fields.get("venue_id"))}


def read_distinct_messages(data_dir):
    return {
        row["message_id"]: row for row in read_input_rows(data_dir, "tick_messages")
    }.values()


def test_read_json_lines_infers_schema(spark, data_dir):
    df = sources.read_json_lines(spark, data_dir)
    assert {"tags", "reactions", "score"} <= set(df.columns)
    posts_df = df.selectExpr("id", "userId AS userid", "title", "body").filter(
        "id IS NOT NULL"
    )
    assert_same_rows(posts_df, build_expected_posts(data_dir, "post_lines", 64))


def test_read_json_typed_uses_declared_schema(spark, data_dir):
    df = sources.read_json_typed(spark, data_dir).withColumnRenamed("userId", "userid")
    assert_same_rows(
        df.filter("id IS NOT NULL"), build_expected_posts(data_dir, "post_files", 32)
    )


def test_ingest_posts(spark, data_dir):
    metadata = {"created_at": jobs.LOAD_TIME, "partition_col": "default_partition"}
    posts = winners(
        build_expected_posts(data_dir, "post_lines", 64), "userid", "title", "body"
    )
    assert_same_rows(
        jobs.ingest_posts(spark, data_dir), [post | metadata for post in posts]
    )


def test_ingest_posts_typed(spark, data_dir):
    posts = build_expected_posts(data_dir, "post_files", 32)
    expected = [post | {"ingest_time": jobs.LOAD_TIME} for post in posts]
    assert_same_rows(jobs.ingest_posts_typed(spark, data_dir), expected)


def test_merge_post_sources(spark, data_dir):
    posts = [
        post | {"origin": origin}
        for origin in ("lines", "files")
        for post in build_expected_posts(data_dir, f"post_{origin}", 64, "batch_id")
    ]
    expected = winners(posts, "batch_id", "origin", "userid", "title", "body")
    assert_same_rows(jobs.merge_post_sources(spark, data_dir), expected)


def test_stream_post_files(spark, data_dir):
    posts = build_expected_posts(data_dir, "post_files", 32, "file_id")
    expected = winners(posts, "file_id", "userid", "title", "body")
    assert_same_rows(streaming.stream_post_files(spark, data_dir), expected)


def test_flatten_post_tags(spark, data_dir):
    lines = sorted(
        read_input_rows(data_dir, "post_lines"),
        key=lambda r: (r["batch_id"], r["line_id"]),
    )
    posts = [
        post for line in lines for post in parse_json_objects(line["raw_line"]) or []
    ]
    latest_tags = {
        post["id"]: post.get("tags")
        for post in posts
        if integer(post.get("id")) is not None
    }
    ascii_lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    positions = {}
    for post_id, tags in latest_tags.items():
        for position, tag in enumerate(tags if isinstance(tags, list) else [], 1):
            if isinstance(tag, str) and tag.strip(" "):
                positions.setdefault(
                    (post_id, tag.strip(" ").translate(ascii_lower)), position
                )
    posts_per_tag = Counter(tag for _, tag in positions)
    expected = [
        {
            "id": post_id,
            "tag": tag,
            "first_position": position,
            "tag_posts": posts_per_tag[tag],
        }
        for (post_id, tag), position in positions.items()
    ]
    assert_same_rows(jobs.flatten_post_tags(spark, data_dir), expected)


def test_infer_posts_schema(spark, data_dir):
    lines = read_input_rows(data_dir, "post_lines")
    records = [
        record
        for line in lines
        for record in parse_json_objects(line["raw_line"]) or []
    ]
    spark_types = {
        "number": "double",
        "boolean": "boolean",
        "array": "array",
        "object": "struct",
    }
    expected = []
    for name in {name for record in records for name in record}:
        values = [record[name] for record in records if record.get(name) is not None]
        value_types = {JSON_TYPES[type(value)] for value in values}
        inferred = (
            spark_types.get(value_types.pop(), "string")
            if len(value_types) == 1
            else "string"
        )
        if values and all(integer(value) is not None for value in values):
            inferred = "bigint"
        counts = {
            "value_count": len(values),
            "absent_count": len(records) - len(values),
        }
        expected.append({"field_name": name, "inferred_type": inferred, **counts})
    assert_same_rows(quality.infer_posts_schema(spark, data_dir), expected)


def test_audit_post_files(spark, data_dir):
    expected = []
    for file in read_input_rows(data_dir, "post_files"):
        posts = parse_json_objects(file["raw_text"])
        if posts is None:
            verdict = "broken" if file["raw_text"].strip(JSON_WHITESPACE) else "empty"
        else:
            verdict = (
                "trailing" if parse_first_json_value(file["raw_text"])[1] else "ok"
            )
        non_null_ids = [
            post["id"] for post in posts or [] if post.get("id") is not None
        ]
        valid_ids = [value for value in non_null_ids if integer(value, 32) is not None]
        expected.append(
            {
                "file_id": file["file_id"],
                "file_name": file["file_name"],
                "verdict": verdict,
                "post_count": len(posts or []),
                "missing_ids": len(posts or []) - len(non_null_ids),
                "mistyped_ids": len(non_null_ids) - len(valid_ids),
                "repeated_ids": len(valid_ids) - len(set(valid_ids)),
            }
        )
    assert_same_rows(quality.audit_post_files(spark, data_dir), expected)


def test_quarantine_feed_messages(spark, data_dir):
    expected = [
        {name: message[name] for name in ("message_id", "batch_id", "payload")}
        | {"reason": reason}
        for message in read_distinct_messages(data_dir)
        if (reason := parse_tick_message(message["payload"])[0])
    ]
    assert_same_rows(quality.quarantine_feed_messages(spark, data_dir), expected)


def generate_text_mutations(text):
    """Return variants of ``text`` with a truncation, deletion or insertion at each position."""
    return {
        text[:i] + suffix
        for i in range(len(text) + 1)
        for suffix in ["", text[i + 1 :], *(char + text[i:] for char in '"\\,{}[]\t0')]
    }


@pytest.fixture(scope="module")
def damaged_dir(tmp_path_factory):
    """Write mutations of a synthetic post, each with a unique id, to both post datasets."""
    folder = tmp_path_factory.mktemp("damaged")
    mutations = sorted(
        generate_text_mutations('"userId":1,"title":"a\\"b","body":"c\\nd"}')
    )
    texts = [
        f'{{"id":{post_id},{mutation}' for post_id, mutation in enumerate(mutations)
    ]
    common_columns = {"file_id": range(len(texts)), "batch_id": [1] * len(texts)}
    for dataset, column in (("post_lines", "raw_line"), ("post_files", "raw_text")):
        pq.write_table(
            pa.table({column: texts, **common_columns}), folder / f"{dataset}.parquet"
        )
    return str(folder)


@pytest.mark.parametrize(
    "check",
    [
        test_ingest_posts,
        test_ingest_posts_typed,
        test_merge_post_sources,
        test_stream_post_files,
    ],
)
def test_loaders_drop_malformed_posts(spark, damaged_dir, check):
    check(spark, damaged_dir)


def test_read_json_files_accepts_utf8_bom(spark, tmp_path):
    (tmp_path / "posts.json").write_text('{"id": 1}', encoding="utf-8-sig")
    assert tuples(read_json_files(spark, str(tmp_path), DECLARED_SCHEMA), "id") == [
        (1,)
    ]


def test_mutated_messages_get_expected_rejection_reasons(spark):
    # Synthetic message.
    text = '{"last_updated":"2024-01-24T10:29:31.4+02:00","id":3,"price":1e-2,"book":{"bid":[1]}}'
    mutations = generate_text_mutations(text)
    parsed_df = parse_messages(
        spark.createDataFrame([(text,) for text in mutations], "payload string")
    )
    assert dict(tuples(parsed_df, "payload", "reason")) == {
        t: parse_tick_message(t)[0] for t in mutations
    }


def test_stream_ingest_feed(spark, data_dir):
    ticks = [
        tick | {"message_id": message["message_id"]}
        for message in read_distinct_messages(data_dir)
        if (tick := parse_tick_message(message["payload"])[1])
    ]
    expected = winners(ticks, "last_updated", "message_id")
    assert_same_rows(streaming.stream_ingest_feed(spark, data_dir), expected)


def test_feed_schema_drift(spark, data_dir):
    field_type_counts = defaultdict(Counter)
    for message in read_distinct_messages(data_dir):
        fields, trailing_text = parse_first_json_value(message["payload"])
        if isinstance(fields, dict) and not trailing_text:
            for name, value in fields.items():
                field_type_counts[name, JSON_TYPES[type(value)]][
                    message["batch_id"]
                ] += 1
    expected = [
        {
            "batch_id": batch_id,
            "field_name": name,
            "json_type": json_type,
            "message_count": count,
            "first_batch": min(counts_by_batch),
            "last_batch": max(counts_by_batch),
        }
        for (name, json_type), counts_by_batch in field_type_counts.items()
        for batch_id, count in counts_by_batch.items()
    ]
    assert_same_rows(quality.feed_schema_drift(spark, data_dir), expected)
