"""Distributed connected components for graphs that need not fit in a single process."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from quayhouse.storage import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return one row per ``node`` in ``edges``, with its smallest reachable node as ``component``.

    ``edges`` must have two non-null long columns; self-loops and duplicate edges are allowed.
    Edges are partitioned evenly regardless of node degree, and each task contracts about
    ``links_per_task`` of them. A node that appears in several partitions is assigned to one of its
    roots at random, which also shortens long chains by a constant factor. The remaining edges
    between roots form a smaller graph that is solved recursively. Each level is materialized to
    shared storage.
    """
    edges = materialize(edges.toDF("left", "right"), "links")
    num_edges = edges.count()
    num_partitions = max(1, math.ceil(num_edges / links_per_task))
    roots = edges.repartition(num_partitions).mapInArrow(
        _contract_edges, "node long, root long"
    )
    roots = materialize(roots, "roots")
    if num_partitions == 1:
        return roots.withColumnRenamed("root", "component")

    random_root = min_by("root", xxhash64("root", lit(num_edges)))
    parents = materialize(
        roots.groupBy("node").agg(random_root.alias("parent")), "parents"
    )
    contracted_edges = (
        roots.join(parents, "node")
        .join(parents.toDF("root", "other"), "root")
        .filter(col("parent") != col("other"))
        .select(least("parent", "other"), greatest("parent", "other"))
        .distinct()
    )
    parent_components = connected_components(
        contracted_edges, links_per_task
    ).withColumnRenamed("node", "parent")
    return parents.join(parent_components, "parent", "left").select(
        "node", coalesce("component", "parent").alias("component")
    )


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an in-memory graph and the smallest node reachable from each."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[roots]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        edges = pa.concat_batches(edge_batches)
        nodes, roots = local_connected_components(
            edges["left"].to_numpy(), edges["right"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "root": roots})
