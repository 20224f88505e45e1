"""Test local and distributed connected components."""

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from quayhouse.llm.components import connected_components, local_connected_components
from tests.llm.corpus import make_df, reference_components
from tests.support import tuples

NODES = st.integers(-5, 40)


def expected(edges):
    return reference_components({node for edge in edges for node in edge}, edges)


@given(st.lists(st.tuples(NODES, NODES)))
def test_local_component_root_is_smallest_reachable_node(edges):
    nodes, roots = local_connected_components(
        *np.array(edges, np.int64).reshape(-1, 2).T
    )
    assert dict(zip(nodes, roots, strict=True)) == expected(edges)


def test_merges_chain_and_star_components_across_tasks(spark):
    rng = random.Random(0)
    chain_edges = [(node, node + 1) for node in range(150)]
    star_edges = [(9_999, leaf) for leaf in range(1000, 1100)]
    random_edges = [
        (rng.randrange(2000, 2100), rng.randrange(2000, 2100)) for _ in range(50)
    ]
    edges = chain_edges + star_edges + random_edges
    result_df = connected_components(
        make_df(spark, edges, "a long, b long"), links_per_task=60
    )
    assert tuples(result_df) == sorted(expected(edges).items())


def test_empty_graph_has_no_components(spark):
    assert connected_components(make_df(spark, [], "a long, b long")).isEmpty()
