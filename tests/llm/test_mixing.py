"""Test that source mixing meets its targets with exponentially tilted rates and no Python UDFs."""

import itertools
import math
import random
import re
from collections import defaultdict

import pytest

from quayhouse.llm import mixing, queries
from tests.llm.corpus import make_df
from tests.support import read_input_rows, get_executed_plan, collect_rows, tuples

DOCS_SCHEMA = "doc_id long, text string, source string"


def reference_water_filling(sizes, weights):
    """Allocate the total size by weight, capping sources at 3x and redistributing the excess."""
    capped = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        allocations = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sizes
            if source not in capped
        }
        if not (
            newly_capped := {
                s: 3 * sizes[s] for s in allocations if allocations[s] > 3 * sizes[s]
            }
        ):
            return capped | allocations
        capped |= newly_capped


def check_mix(rows, weights):
    """Check each source's target, rates and copy counts, cycling ``weights`` in source order."""
    rows_by_source = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["source"] is None, row["source"])):
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in group)
        for source, group in rows_by_source.items()
    }
    targets = reference_water_filling(
        sizes, dict(zip(rows_by_source, itertools.cycle(weights)))
    )
    for source, group in rows_by_source.items():
        target = targets[source]
        assert all(row["source_size"] == sizes[source] for row in group)
        assert all(row["target"] == pytest.approx(target) for row in group)
        assert all(
            row["taken"] == row["copies"] * row["size"] <= 3 * row["size"]
            for row in group
        )
        assert all(abs(row["copies"] - row["rate"]) < 1 for row in group)
        assert sum(row["rate"] * row["size"] for row in group) == pytest.approx(
            target, rel=1e-5
        )
        abs_error = abs(sum(row["taken"] for row in group) - target)
        assert abs_error <= max(row["size"] for row in group) / 2 + 1e-5 * target
        unclipped_rows = [
            row for row in group if row["size"] and 1e-99 < row["rate"] < 3
        ]
        tilts = [math.log(row["rate"]) / row["size"] for row in unclipped_rows]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    doc_counts = {"hot": 600, "B": 200, "a": 3, "￮": 150, "🙂": 150, "": 80, None: 80}
    random_rows = [
        ("word\n" * int(rng.lognormvariate(3, 1.2)), source)
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    edge_case_rows = [
        (None, "hot"),
        (" ", "wordless"),
        ("no break", "B"),
        ("w " * 30_000, "hot"),
    ]
    rows_with_ids = [
        (doc_id, *row) for doc_id, row in enumerate(random_rows + edge_case_rows)
    ]
    return [
        *rows_with_ids,
        (None, "no id", "B"),
        *[(7, "one repeated row", "hot")] * 500,
    ]


def test_meets_targets_with_caps_nulls_and_duplicates(spark, rows):
    docs_df = make_df(spark, rows, DOCS_SCHEMA).selectExpr(
        "*", "'own' AS size", "1 AS row", "2 AS slice"
    )
    mixed_df = mixing.mix_sources(docs_df, (5, 2, 1))
    mixed_rows = collect_rows(mixed_df)
    assert len(mixed_rows) == len(rows) and {
        (row["row"], row["slice"]) for row in mixed_rows
    } == {(1, 2)}
    assert all(
        row["size"] == len(re.findall(mixing.WORD, row["text"] or ""))
        for row in mixed_rows
    )
    assert {
        row["copies"] for row in mixed_rows if row["source"] == "a" and row["size"]
    } == {3}
    check_mix(mixed_rows, (5, 2, 1))
    assert not re.search("Python|Pandas|InArrow", get_executed_plan(mixed_df))

    resampled_df = mixing.resample_corpus(docs_df.repartition(7), (5, 2, 1))
    expected = [
        (row["doc_id"], "own") for row in mixed_rows for _ in range(row["copies"])
    ]
    assert resampled_df.columns == docs_df.columns
    assert sorted(tuples(resampled_df, "doc_id", "size"), key=str) == sorted(
        expected, key=str
    )


def test_named_weights_exclude_unlisted_sources(spark):
    rows = [
        (doc_id, "four words in each", source)
        for doc_id, source in enumerate(["a", "b", None] * 20)
    ]
    mixed_df = mixing.mix_sources(
        make_df(spark, rows, DOCS_SCHEMA), {"a": 2, None: 1}, budget=0.5
    )
    assert tuples(mixed_df.groupBy("source").sum("taken")) == [
        (None, 40),
        ("a", 80),
        ("b", 0),
    ]


def test_empty_input_returns_empty_mix(spark):
    assert mixing.mix_sources(make_df(spark, [], DOCS_SCHEMA), [1]).collect() == []


@pytest.mark.parametrize("weights", [[], [-1], {"a": math.nan}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weight"):
        mixing.mix_sources(make_df(spark, [], DOCS_SCHEMA), weights)


def test_source_mix_meets_targets_on_sample_documents(spark, sample_dir):
    mixed_rows = collect_rows(queries.source_mix(spark, sample_dir))
    assert len(mixed_rows) == len(read_input_rows(sample_dir, "documents"))
    check_mix(mixed_rows, (5, 2, 1))
