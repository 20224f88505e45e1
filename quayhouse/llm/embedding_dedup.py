"""Near-duplicate embedding detection using an inverted multi-index and cosine verification.

Identical vectors are deduplicated into one node. Each node is assigned to one home cell (where it
is ``resident``) and probes the nearest other cells. A cell's resident and probing nodes are
compared in tiles of bounded size. Each tile emits neighbor counts and a spanning forest instead of
all matching pairs.

The core of a skewed cell is the set of vectors within half the threshold angle of its centroid.
Any two of them match by the triangle inequality, so they are counted without being compared.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    greatest,
    hypot,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    signum,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from quayhouse.llm.arrays import to_padded_matrix
from quayhouse.llm.components import connected_components, local_connected_components
from quayhouse.llm.corpus import bounded_sample
from quayhouse.llm.multi_index import MultiIndex, l2_normalize_rows
from quayhouse.llm.tasks import map_groups, slice_batches
from quayhouse.llm.vectors import is_finite
from quayhouse.storage import materialize

_MAX_CODEWORDS = 1024
_MIN_SAMPLE_ROWS = 4096
_SAMPLE_ROWS_PER_CODEWORD = 32
_TRAVERSAL_BATCH_ROWS = 1024
# Safety margin that shrinks each core by far more than the cosine rounding error.
_CORE_MARGIN = 1e-9


@dataclass(frozen=True)
class IndexConfig:
    """Index settings for candidate generation.

    The index is sized for about ``cell_rows`` vectors per cell for the most frequent label. It is
    trained on a hash-based sample of 4,096 to 32,768 distinct vectors, depending on its size. Each
    vector probes enough cells to reach ``recall``. Tiles have about ``block_rows`` vectors per side.
    """

    recall: float = 0.999
    cell_rows: int = 64
    block_rows: int = 1024


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.98, config: IndexConfig = IndexConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows match if they have the same ``label`` and the double-precision cosine similarity of
    their ``embedding`` is at least ``threshold``. ``component_id`` is the smallest integer
    ``vec_id`` in the row's connected component, and a row is kept if it has that ID.

    A row matches nothing if its ID or label is null, or if its vector is null, empty, zero or
    non-finite. Rows with a null ID have no component and are kept. Vectors of different dimensions
    are not compared. Duplicate rows match like any other identical vectors. Other columns are
    ignored.
    """
    is_valid = (
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & is_finite("embedding")
        & exists("embedding", lambda x: x != 0)
    )
    hashes = [xxhash64(lit(seed), "label", "embedding") for seed in range(2)]
    hashed_vectors = vectors.select(
        col("vec_id").cast("long"),
        when(is_valid, struct(*hashes)).alias("content"),
        "label",
        "embedding",
    )
    nodes = (
        hashed_vectors.dropna(subset="content")
        .groupBy("content", "label", "embedding")
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    )
    nodes = materialize(nodes, "distinct-vectors")

    indexes = _fit_indexes(nodes, threshold, config)
    probes = materialize(_probe_cells(nodes, indexes), "cell-visits")
    core_probes = _find_core_probes(nodes, probes, threshold, config.block_rows)
    tiles = _build_tiles(nodes, probes, core_probes, config.block_rows)
    compare = partial(_compare_tile, threshold=threshold)
    edges = map_groups(tiles, "tile", compare, "node long, root long, partners long")
    edges = materialize(edges.union(_build_core_edges(core_probes)), "vector-links")
    degrees = edges.groupBy("node").agg(F.sum("partners").alias("partners"))
    results = (
        nodes.select("content", "node", "copies")
        .join(degrees, "node", "left")
        .join(connected_components(edges.select("node", "root")), "node", "left")
    )
    n_links = coalesce(col("copies") - 1, lit(0)) + coalesce("partners", lit(0))
    component_id = coalesce("component", "node", "vec_id")
    return hashed_vectors.join(results, "content", "left").select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _group_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (dimension, row indices, L2-normalized vectors) for each distinct dimension."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims).tolist():
        idx = np.flatnonzero(dims == dim)
        yield dim, idx, l2_normalize_rows(
            to_padded_matrix(vectors.take(idx), np.float64)
        )


def _fit_indexes(
    nodes: DataFrame, threshold: float, config: IndexConfig
) -> dict[int, MultiIndex]:
    """Fit one index for each vector dimension present in a sample of ``nodes``."""
    (max_label_count,) = nodes.groupBy("label").count().agg(F.max("count")).first()
    num_codewords = min(
        math.ceil(math.sqrt((max_label_count or 1) / config.cell_rows)), _MAX_CODEWORDS
    )
    sample_rows = max(_MIN_SAMPLE_ROWS, _SAMPLE_ROWS_PER_CODEWORD * num_codewords)
    sample = bounded_sample(nodes, xxhash64("content"), sample_rows)
    embeddings = sample.select("embedding").toArrow()["embedding"].combine_chunks()
    return {
        dim: MultiIndex.fit(unit_vectors, num_codewords, threshold, config.recall)
        for dim, _, unit_vectors in _group_by_dimension(embeddings)
    }


def _probe_cells(nodes: DataFrame, indexes: dict[int, MultiIndex]) -> DataFrame:
    """Return each node's home cell and the higher-numbered cells it probes, scoped by label.

    Skipping lower-numbered cells ensures that each pair is compared at most once. Vectors of a
    dimension that has no index share a single cell.
    """

    def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _TRAVERSAL_BATCH_ROWS):
            for dim, idx, unit_vectors in _group_by_dimension(batch["embedding"]):
                rows = np.arange(len(idx))
                cells = np.zeros(len(idx), np.int64)
                if dim in indexes:
                    rows, cells = indexes[dim].traverse(unit_vectors)
                home_cells = cells[rows]
                probes = batch.select(["node", "group"]).take(idx[rows])
                probes = probes.append_column("cell", pa.array(cells))
                yield probes.append_column(
                    "resident", pa.array(cells == home_cells)
                ).filter(cells >= home_cells)

    group_key = xxhash64("label", size("embedding")).alias("group")
    probes = nodes.select("node", group_key, "embedding").mapInArrow(
        probe_batches, "node long, group long, cell long, resident boolean"
    )
    return probes.select("node", xxhash64("group", "cell").alias("cell"), "resident")


def _l2_normalize(vector: Column | str) -> Column:
    """Scale a vector to unit length. A zero vector produces null elements."""

    def divide_by_norm(norm: Column) -> Column:
        return transform(vector, lambda x: try_divide(x, norm))

    return aggregate(vector, lit(0.0), lambda acc, x: hypot(acc, x), divide_by_norm)


def _find_core_probes(
    nodes: DataFrame, probes: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return the core probes, with ``copies``, of cells with more than ``block_rows`` residents."""
    skewed_cells = (
        probes.filter("resident")
        .groupBy("cell")
        .count()
        .filter(col("count") > block_rows)
    )
    skewed_probes = (
        probes.join(materialize(skewed_cells, "crowded-cells"), "cell", "left_semi")
        .join(nodes, "node")
        .withColumn("unit", _l2_normalize("embedding"))
    )
    centroids = (
        skewed_probes.filter("resident")
        .select("cell", posexplode("unit").alias("axis", "x"))
        .groupBy("cell", "axis")
        .agg(F.sum("x").alias("x"))
        .groupBy("cell")
        .agg(sort_array(collect_list(struct("axis", "x"))).alias("sums"))
        .select("cell", _l2_normalize("sums.x").alias("centre"))
    )
    products = zip_with("unit", "centre", lambda x, y: x * y)
    cosine = aggregate(products, lit(0.0), lambda acc, x: acc + x)
    half_angle_cosine = math.sqrt(max(1 + threshold, 0) / 2)
    core_probes = (
        skewed_probes.join(materialize(centroids, "cell-centres"), "cell")
        .filter(cosine >= half_angle_cosine + _CORE_MARGIN)
        .select("cell", "node", "resident", "copies")
    )
    return materialize(core_probes, "cell-cores")


def _build_core_edges(core_probes: DataFrame) -> DataFrame:
    """Build the equivalent of the ``_compare_tile`` output for each core, without comparisons.

    Resident nodes match every other node in the core; probing nodes match only residents.
    """
    is_resident = col("resident")
    copies = col("copies")
    totals = core_probes.groupBy("cell").agg(
        F.min(when(is_resident, col("node"))).alias("root"),
        F.sum(when(is_resident, copies)).alias("residents"),
        F.sum(copies).alias("everyone"),
    )
    neighbor_count = when(is_resident, col("everyone") - copies).otherwise(
        col("residents")
    )
    return core_probes.join(totals.dropna(), "cell").select(
        "node", "root", neighbor_count.alias("partners")
    )


def _build_tiles(
    nodes: DataFrame, probes: DataFrame, core_probes: DataFrame, block_rows: int
) -> DataFrame:
    """Pair each cell's blocks into tiles, unless both are non-resident or both are in the core.

    Blocks are numbered by kind: core non-resident, core resident, other resident and other
    non-resident. With this ordering, each kind pairs with a contiguous range of blocks.
    """
    is_resident, kind, starts, own_block, other_block = map(
        col, ("resident", "kind", "starts", "own", "other")
    )
    core_kinds = core_probes.select(
        "cell", "node", is_resident.cast("int").alias("kind")
    )
    probes = probes.join(core_kinds, ["cell", "node"], "left")
    probes = probes.withColumn(
        "kind", coalesce(kind, when(is_resident, 2).otherwise(3))
    )
    block_counts = [
        ceil(count_if(kind == kind_id) / block_rows) for kind_id in range(4)
    ]
    layouts = (
        probes.groupBy("cell")
        .agg(array(lit(0), *accumulate(block_counts)).alias("starts"))
        .filter(starts[1] < starts[3])
    )
    block_id = starts[kind] + pmod(xxhash64("node"), starts[kind + 1] - starts[kind])
    start = starts[lit([2, 2, 0, 1])[kind]]
    end = starts[lit([3, 4, 4, 3])[kind]]
    paired_blocks = when(start < end, sequence(start, end - 1))
    return (
        probes.join(materialize(layouts, "cell-layouts"), "cell")
        .join(nodes, "node")
        .withColumn("own", block_id)
        .withColumn("other", explode(paired_blocks))
        .select(
            xxhash64(
                "cell", least(own_block, other_block), greatest(own_block, other_block)
            ).alias("tile"),
            signum(own_block - other_block).cast("int").alias("side"),
            "node",
            "copies",
            "embedding",
        )
    )


def _compare_tile(
    tile: pa.RecordBatch, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's matched nodes, their local component roots and their neighbor counts."""
    side, node_ids, copies = (
        tile[name].to_numpy() for name in ("side", "node", "copies")
    )
    unit_vectors = l2_normalize_rows(to_padded_matrix(tile["embedding"], np.float64))
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)
    is_similar = unit_vectors[left] @ unit_vectors[right].T >= threshold
    rows, columns = np.nonzero(is_similar if side.any() else np.triu(is_similar, 1))
    src, dst = left[rows], right[columns]

    neighbor_counts = np.zeros(len(side), np.int64)
    np.add.at(neighbor_counts, src, copies[dst])
    np.add.at(neighbor_counts, dst, copies[src])
    matched, roots = local_connected_components(src, dst)
    return node_ids[matched], node_ids[roots], neighbor_counts[matched]
