"""Tests for merge rules, upserts and schema evolution using small inline datasets."""

from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from quayhouse.operators import columns
from quayhouse.operators.keyed import (
    MergeRule,
    classify_changes,
    insert,
    last_known_values,
    latest_per_key,
    upsert,
)
from quayhouse.operators.schema import SchemaConflictError
from tests.support import nulls_first_key, collect_rows, tuples

SCHEMA = "key int, time int, value string"
RULE = MergeRule(("key",), ("time",))

TARGET_ROWS = [
    (2, 10, "a"),
    (3, 20, "a"),
    (4, 10, "z"),
    (6, 10, "a"),
    (7, 10, "a"),
    (8, None, "a"),
]
SOURCE_ROWS = [
    (1, 10, "new"),
    (2, 20, "newer"),
    (3, 10, "late"),
    (4, 10, "tie"),
    (5, 10, "a"),
    (5, 10, "b"),
    (6, None, "undated"),
    (7, 20, None),
]


@pytest.fixture
def stored(spark):
    return spark.createDataFrame(TARGET_ROWS, SCHEMA)


@pytest.fixture
def incoming(spark):
    return spark.createDataFrame(SOURCE_ROWS, SCHEMA)


def test_upsert_keeps_latest_full_row_per_key(stored, incoming):
    values = dict(tuples(upsert(stored, incoming, RULE), "key", "value"))
    assert values == {
        1: "new",
        2: "newer",
        3: "a",
        4: "tie",
        5: "b",
        6: "a",
        7: None,
        8: "a",
    }


def test_classify_changes_matches_upsert_behavior(stored, incoming):
    classified = classify_changes(stored, incoming, RULE)
    change_kinds = [kind for _, kind in tuples(classified, "key", "change_kind")]
    assert change_kinds == [
        "insert",
        "update",
        "stale",
        "update",
        "insert",
        "stale",
        "update",
    ]


def test_insert_keeps_duplicate_keys(stored, incoming):
    assert insert(stored, incoming).count() == len(TARGET_ROWS) + len(SOURCE_ROWS)


def test_null_key_raises_unless_dropped(spark, stored):
    df = spark.createDataFrame([(None, 1, "a"), (1, 1, "b")], SCHEMA)
    keyed_results = [
        latest_per_key(df, RULE),
        upsert(stored, df, RULE),
        columns.derive_record_keys(df, "key", "time"),
    ]
    for result in keyed_results:
        with pytest.raises(Exception, match="Record key key is null"):
            result.collect()
    assert tuples(latest_per_key(columns.drop_null_keys(df, ["key"]), RULE)) == [
        (1, 1, "b")
    ]


def test_upsert_matches_columns_by_name_ignoring_case_and_order(spark, stored):
    evolved_df = spark.createDataFrame(
        [(True, 30, 2)], "flag boolean, TIME int, KEY int"
    )
    merged = upsert(stored, evolved_df, RULE)
    assert merged.columns == ["key", "time", "value", "flag"]
    assert tuples(merged)[:2] == [(2, 30, None, True), (3, 20, "a", None)]


def test_upsert_rejects_column_type_change(stored):
    with pytest.raises(SchemaConflictError, match="time from int to bigint"):
        upsert(stored, stored.withColumn("time", col("time").cast("bigint")), RULE)


def test_payload_columns_support_maps_and_special_characters_in_names(spark):
    schema = "key int, time int, `a.b c` map<string, int>"
    df = spark.createDataFrame(
        [(1, 5, {"x": 1}), (1, 5, {"x": 2}), (1, 4, {"x": 3})], schema
    )
    assert tuples(latest_per_key(df, RULE)) == [(1, 5, {"x": 2})]


def test_rejects_invalid_merge_rules(stored):
    with pytest.raises(ValueError, match="lack"):
        latest_per_key(stored, MergeRule(("key",), ("tiem",)))
    with pytest.raises(ValueError, match="tuples"):
        MergeRule("key")
    with pytest.raises(ValueError, match="avg"):
        MergeRule(("key",), combine={"time": "avg"})


def test_last_known_values_ignores_nulls_in_any_load_order(stored, incoming):
    for first, second in [(stored, incoming), (incoming, stored)]:
        previous = last_known_values(first, RULE, ["value"])
        result = last_known_values(second, RULE, ["value"], previous).filter(
            "key IN (2, 7)"
        )
        assert tuples(result, "key", "value.value") == [(2, "newer"), (7, "a")]


def test_ingest_time_is_identical_for_all_rows(spark):
    df = spark.range(100).repartition(4)
    assert columns.stamp_ingest_time(df, "at").select("at").distinct().count() == 1
    fixed_time_df = columns.stamp_ingest_time(df.limit(1), "id", datetime(2024, 2, 1))
    assert collect_rows(fixed_time_df) == [{"id": datetime(2024, 2, 1, tzinfo=UTC)}]


@settings(max_examples=8, deadline=None, database=None)
@given(
    rows=st.lists(
        st.tuples(st.integers(0, 3), st.none() | st.integers(0, 3), st.text("aé🙂"))
    ),
    cut=st.integers(0, 10),
)
def test_upsert_is_idempotent_and_independent_of_batch_boundaries(spark, rows, cut):
    rule = MergeRule(("key",), ("time", "value"))
    first, second = (
        spark.createDataFrame(batch, SCHEMA) for batch in (rows[:cut], rows[cut:])
    )
    merged = upsert(upsert(latest_per_key(first, rule), second, rule), second, rule)
    expected = {
        row[0]: row for row in sorted(rows, key=lambda row: nulls_first_key(*row))
    }
    assert tuples(merged) == list(expected.values())
