"""Tests that pruned top-k inner product search exactly matches brute-force search."""

import math

import numpy as np
import pytest

from quayhouse.llm.search import top_inner_products
from quayhouse.llm.vectors import quantize
from tests.llm.corpus import make_df
from tests.support import count_shuffle_records, tuples

INTEGERS, FLOATS = (
    f"vec_id long, embedding array<{dtype}>" for dtype in ("long", "double")
)


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        ranked_ids = [i for i in np.argsort(-scores, kind="stable") if i != query_id]
        yield from (
            (query_id, rank, i, scores[i]) for rank, i in enumerate(ranked_ids[:k], 1)
        )


@pytest.mark.parametrize(("spread", "runs"), [(0, 100), (1.5, 100), (1.5, 5)])
def test_search_is_exact_across_blocks_with_ties_and_duplicates(
    spark, monkeypatch, spread, runs
):
    monkeypatch.setattr("quayhouse.llm.search._MOST_RUNS", runs)
    rng = np.random.default_rng(0)
    scales = rng.lognormal(0, spread, (3000, 1)) * np.linspace(3, 0.5, 12)
    vectors = np.floor(rng.standard_normal((3000, 12)) * scales).astype(np.int64)
    vectors[::3], vectors[20] = vectors[1], 0
    df = make_df(spark, enumerate(vectors.tolist()), INTEGERS).selectExpr(
        "*", "1 id", "2 length"
    )
    result_df = top_inner_products(
        df.filter("vec_id % 10 = 0"), df, k=7, block_rows=250
    )
    assert tuples(result_df) == list(brute_force_top_k(vectors, range(0, 3000, 10), 7))


def test_duplicates_outside_top_k_are_pruned_before_shuffle(spark):
    df = spark.range(20_000).selectExpr("id AS vec_id", "array(3L, 4L) AS embedding")
    actual = []

    def run_search():
        actual.extend(
            tuples(top_inner_products(df.filter("vec_id IN (1, 900)"), df, k=2))
        )

    assert count_shuffle_records(spark, run_search) < 1000
    assert actual == [(1, 1, 0, 25), (1, 2, 2, 25), (900, 1, 0, 25), (900, 2, 1, 25)]


def test_duplicate_query_rows_do_not_displace_tied_neighbors(spark):
    df = make_df(spark, [(vec_id, [2]) for vec_id in (1, 1, 1, 1, 2, 3, 4)], INTEGERS)
    result_df = top_inner_products(df.filter("vec_id = 1"), df, k=2)
    assert tuples(result_df) == [(1, 1, 2, 4), (1, 2, 3, 4)]


def test_float_vectors_with_all_negative_scores(spark):
    vectors = np.abs(np.random.default_rng(1).standard_normal((2000, 5)))
    vectors[0] *= -1
    df = make_df(spark, enumerate(vectors.tolist()), FLOATS)
    actual = tuples(
        top_inner_products(df.filter("vec_id = 0"), df, k=5, block_rows=700)
    )
    assert np.allclose(actual, list(brute_force_top_k(vectors, [0], 5)))


def test_invalid_rows_are_skipped_and_short_vectors_are_padded(spark):
    rows = [
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (2, [2.0]),
        (3, [-0.01, 0.0, 9.0]),
        (4, []),
    ]
    rows += [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [math.inf]),
        (None, [9.0, 9.0]),
    ]
    vectors = make_df(spark, rows, FLOATS).withColumn(
        "embedding", quantize("embedding", 2)
    )
    actual = tuples(
        top_inner_products(vectors.filter("vec_id IN (1, 2, 5, 7)"), vectors, k=20)
    )
    assert actual == [
        *[(1, 1, 2, 8), (1, 2, 4, 0), (1, 3, 3, -2)],
        *[(2, 1, 1, 8), (2, 2, 1, 8), (2, 3, 4, 0), (2, 4, 3, -4)],
    ]


def test_empty_queries_or_candidates_return_no_rows(spark):
    df = make_df(spark, [(1, [1]), (2, [2])], INTEGERS)
    empty_df = make_df(spark, [], INTEGERS)
    assert top_inner_products(df, empty_df, k=3).collect() == []
    assert top_inner_products(empty_df, df, k=3).collect() == []


def test_raises_when_scores_could_overflow(spark):
    df = make_df(spark, [(1, [2**40]), (2, [2**40])], INTEGERS)
    with pytest.raises(Exception, match="too long"):
        top_inner_products(df, df, k=1).collect()
