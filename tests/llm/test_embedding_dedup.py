"""Test multi-index embedding deduplication against brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from quayhouse.llm.embedding_dedup import IndexConfig, find_near_duplicate_vectors
from quayhouse.llm.multi_index import MultiIndex, l2_normalize_rows
from tests.llm.corpus import make_df, reference_components
from tests.support import count_shuffle_records, tuples

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def test_traverse_visits_cells_within_slack_in_distance_order():
    vectors = l2_normalize_rows(np.random.default_rng(0).standard_normal((300, 9)))
    index = MultiIndex.fit(vectors, words=7, threshold=0.9, recall=0.95)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    rows, cells = index.traverse(vectors)
    for row, vector in enumerate(vectors):
        distances = ((centroids - vector) ** 2).sum(axis=1)
        n_within_slack = np.count_nonzero(
            distances <= distances.min() + index.slack - 1e-12
        )
        assert (
            cells[rows == row].tolist()[:n_within_slack]
            == np.argsort(distances)[:n_within_slack].tolist()
        )
        assert (
            distances[cells[rows == row]].max() <= distances.min() + index.slack + 1e-12
        )
    assert len(rows) < len(vectors) * len(centroids) / 3


def test_recall_against_brute_force_with_large_near_duplicate_cluster(spark):
    rng = np.random.default_rng(1)
    centroids = l2_normalize_rows(rng.standard_normal((900, 32)))
    cluster_ids = np.concatenate([np.arange(900), np.arange(900), np.zeros(700, int)])
    vectors = (
        centroids[cluster_ids] + rng.normal(0, 0.024, (len(cluster_ids), 32))
    ).astype(np.float32)
    vectors[-100:] = vectors[-1]
    labels = cluster_ids % 2 + (rng.random(len(cluster_ids)) < 0.1)
    rows = zip(range(len(cluster_ids)), vectors.tolist(), labels.tolist(), strict=True)

    unit_vectors = l2_normalize_rows(vectors.astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    expected_components = reference_components(
        range(len(cluster_ids)), np.argwhere(np.triu(adjacency)).tolist()
    )

    config = IndexConfig(cell_rows=8, block_rows=100)
    actual = tuples(
        find_near_duplicate_vectors(make_df(spark, rows, VECTORS_SCHEMA), 0.98, config)
    )
    ids, n_links, component_ids, is_kept = map(np.array, zip(*actual, strict=True))
    assert (n_links <= adjacency.sum(axis=1)).all() and (
        is_kept == (ids == component_ids)
    ).all()
    for mask in (cluster_ids == 0, cluster_ids > 0):
        assert n_links[mask].sum() >= 0.99 * adjacency[mask].sum() > 0
    assert all(
        expected_components[vec_id] == expected_components[root]
        for vec_id, root in enumerate(component_ids)
    )
    assert np.mean(component_ids == list(expected_components.values())) >= 0.99


def test_counts_dense_cluster_links_without_quadratic_shuffle(spark):
    vectors = 1 + np.random.default_rng(2).normal(0, 0.01, (3000, 8))
    vectors_df = make_df(
        spark,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
        VECTORS_SCHEMA,
    )
    config = IndexConfig(cell_rows=len(vectors), block_rows=10)
    actual = []

    def run_dedup():
        actual.extend(tuples(find_near_duplicate_vectors(vectors_df, 0.98, config)))

    assert count_shuffle_records(spark, run_dedup) < 30 * len(vectors)
    assert actual == [
        (vec_id, len(vectors) - 1, 0, vec_id == 0) for vec_id in range(len(vectors))
    ]


@pytest.mark.parametrize("cell_rows", [150, 600])
def test_counts_links_inside_and_outside_dense_core_once(spark, monkeypatch, cell_rows):
    # Make the slack cover every cell so that the search is exhaustive.
    monkeypatch.setattr(MultiIndex, "_excess", lambda *_: np.array([8.0]))
    rng = np.random.default_rng(3)
    vectors = (1 + rng.normal(0, rng.uniform(0, 0.25, (600, 1)), (600, 8))).astype(
        np.float32
    )
    vectors[:60] = vectors[60:120]
    unit_vectors = l2_normalize_rows(vectors.astype(np.float64))
    adjacency = unit_vectors @ unit_vectors.T >= 0.98
    expected_components = reference_components(
        range(600), np.argwhere(np.triu(adjacency, 1)).tolist()
    )

    vectors_df = make_df(
        spark,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
        VECTORS_SCHEMA,
    )
    result_df = find_near_duplicate_vectors(
        vectors_df, 0.98, IndexConfig(cell_rows=cell_rows, block_rows=40)
    )
    expected = [
        (vec_id, adjacency[vec_id].sum() - 1, root, root == vec_id)
        for vec_id, root in expected_components.items()
    ]
    assert tuples(result_df) == expected


def test_invalid_rows_are_singletons_and_duplicates_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (1, [1.0, 2.0], 1),
        (1, [1.0, 2.0], 1),
        (2, [1e30, 2e30], 1),
        (3, [1.0, 2.0], 2),
    ]
    rows += [(4, [1.0, 2.0], None), (5, [1.0, 2.0], None), (None, [1.0, 2.0], 1)]
    rows += [(6, [1.0, 2.0, 0.0], 1), (7, [3.0], 1), (8, [5.0], 1)]
    vectors_df = make_df(spark, rows, VECTORS_SCHEMA).selectExpr(
        "*", "1 AS node", "2 AS content", "3 AS kept"
    )
    assert tuples(find_near_duplicate_vectors(vectors_df)) == [
        (None, 0, None, True),
        *[(1, 2, 1, True)] * 2,
        (2, 2, 1, False),
        *[(vec_id, 0, vec_id, True) for vec_id in (3, 4, 5, 6)],
        (7, 1, 7, True),
        (8, 1, 7, False),
        *singletons,
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_input_without_vectors(spark, rows):
    assert len(
        find_near_duplicate_vectors(make_df(spark, rows, VECTORS_SCHEMA)).collect()
    ) == len(rows)
