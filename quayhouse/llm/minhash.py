"""Near-duplicate document detection using MinHash LSH and sequential Bayesian verification.

No step emits all pairs in a bucket, and each task compares only one tile (block pair) at a time:

1. Deduplicate documents with identical shingle sets into one node.
2. Compare each node that shares a bucket with one pivot, the best-connected member of its buckets.
   This connects a large cluster of near-duplicates in linear time.
3. Prune buckets that are still skewed because many documents share a passage. Shingle counts
   identify the documents with too many unique shingles to match any of the others.
4. Split buckets that still contain multiple components into tiles that cover every unconnected
   pair. Screen the tiles by signature first, then join texts only for the remaining candidates.

The result is equivalent to verifying every candidate pair.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    sequence,
    signum,
    stack,
    struct,
    substring,
    when,
    xxhash64,
)

from quayhouse.functions.text import identifier
from quayhouse.llm.arrays import to_list_array
from quayhouse.llm.components import connected_components
from quayhouse.llm.shingles import SKETCH_TYPE, shingle_sets, sketch
from quayhouse.llm.tasks import unique_column_name, map_groups, map_texts
from quayhouse.llm.verification import JaccardVerifier
from quayhouse.storage import materialize

BLOCK_ROWS = 512

# Longer texts count as multiple rows of a block, which also bounds a tile's size in bytes.
_BYTES_PER_ROW = 32 * 1024
_SKEWED_BUCKET_BLOCKS = 4
_EDGE_SCHEMA = "left long, right long"
_TILE_ASSIGNMENT_SCHEMA = "tile long, node long, component long, side int, band int"


def find_near_duplicates(
    docs: DataFrame,
    verifier: JaccardVerifier = JaccardVerifier(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Documents with similar ``text`` form connected components. ``component_id`` is the smallest
    integer ``doc_id`` in the component, and a document is kept if it has that ID. Full texts are
    compared using 64-bit shingle hashes. A text that is null or has no words has no shingles and
    matches nothing. A row with a null ID also matches nothing; it is kept and has no component.
    Duplicate rows count as one document, but each appears in the output. Other columns are
    ignored. ``block_rows`` controls the tile size and does not affect the result.
    """
    texts = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )
    row_weight = (
        (1 + floor(octet_length("text") / _BYTES_PER_ROW)).cast("int").alias("room")
    )
    sketch_col = map_texts(
        "text", lambda batch: sketch(batch, verifier.shingle_words), SKETCH_TYPE
    )
    sketches = texts.withColumn("sketch", sketch_col).select(
        "doc_id", "text_hash", row_weight, "sketch.*"
    )
    sketches = materialize(sketches, "sketches")

    nodes = materialize(_deduplicate_shingle_sets(sketches), "shingle-sets")
    members = materialize(_find_bucket_collisions(nodes, verifier), "bucket-members")
    candidates = materialize(_get_candidates(members, nodes, texts), "candidates")

    def verify_tiles(assignments: DataFrame) -> DataFrame:
        tiles = assignments.join(candidates.drop("reach"), "node")
        return map_groups(tiles, "tile", verifier.links, _EDGE_SCHEMA)

    def screen_by_signature(assignments: DataFrame) -> DataFrame:
        tiles = assignments.join(candidates.drop("reach", "text"), "node")
        return map_groups(tiles, "tile", verifier.suspects, _TILE_ASSIGNMENT_SCHEMA)

    pivot_components = connected_components(
        verify_tiles(_assign_pivot_tiles(members, candidates, block_rows))
    )
    members = _with_component(members, pivot_components)
    layouts = _plan_bucket_layouts(members, block_rows)
    if not (
        skewed_buckets := layouts.filter(col("mixed") > _SKEWED_BUCKET_BLOCKS)
    ).isEmpty():
        members = _prune_skewed_buckets(members, skewed_buckets, candidates, verifier)
        layouts = _plan_bucket_layouts(members, block_rows)
    remaining = screen_by_signature(_assign_bucket_tiles(members, layouts))
    components = connected_components(verify_tiles(remaining).union(pivot_components))

    node_components = _with_component(nodes.select("node", "fingerprint"), components)
    component_id = when(col("doc_id").isNotNull(), coalesce("component", "doc_id"))
    return sketches.join(node_components, "fingerprint", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, verifier: JaccardVerifier = JaccardVerifier()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all their columns.

    Rows with the same ``doc_id`` and ``text`` are deduplicated.
    """
    duplicate_ids = (
        find_near_duplicates(docs, verifier).filter(~col("kept")).select("doc_id")
    )
    hash_col_name = unique_column_name(docs, "text_hash")
    retained_docs = docs.withColumn(hash_col_name, xxhash64("text")).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    return retained_docs.dropDuplicates(["doc_id", hash_col_name]).select(
        *map(identifier, docs.columns)
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one node per distinct non-empty shingle set, keyed by its smallest ``doc_id``."""
    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    return valid_sketches.groupBy("fingerprint", "n_shingles", "signature").agg(
        F.min("doc_id").alias("node"),
        min_by("text_hash", "doc_id").alias("text_hash"),
        min_by("room", "doc_id").alias("room"),
    )


def _find_bucket_collisions(nodes: DataFrame, verifier: JaccardVerifier) -> DataFrame:
    """Return one row per (bucket, node) for LSH buckets that contain more than one node."""
    band_width = verifier.band_rows
    band_values = substring("signature", col("band") * band_width + 1, band_width)
    bands = explode(sequence(lit(0), lit(verifier.bands - 1)))
    entries = nodes.withColumn("band", bands).select(
        xxhash64("band", band_values).alias("bucket"), "band", "node", "room"
    )
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("nodes"), F.sum("room").alias("bucket_room")
    )
    shared_buckets = materialize(
        buckets.filter(col("nodes") > 1).drop("nodes"), "shared-buckets"
    )
    return entries.join(shared_buckets, "bucket")


def _get_candidates(
    members: DataFrame, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the signature, text and total bucket size (``reach``) of nodes in shared buckets."""
    total_bucket_sizes = members.groupBy("node").agg(
        F.sum("bucket_room").alias("reach")
    )
    return (
        total_bucket_sizes.join(nodes, "node")
        .join(texts.withColumnRenamed("doc_id", "node"), ["node", "text_hash"])
        .dropDuplicates(["node", "text_hash"])
        .select("node", "reach", "n_shingles", "signature", "text")
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's ``component``, defaulting to the node's own ID if it has no edges."""
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _block(num_blocks: Column) -> Column:
    return pmod(xxhash64("node"), num_blocks)


def _assign_pivot_tiles(
    members: DataFrame, candidates: DataFrame, block_rows: int
) -> DataFrame:
    """Assign each node to a tile with its pivot, the highest-``reach`` member of its buckets."""
    pivots = (
        members.join(candidates.select("node", "reach"), "node")
        .groupBy("bucket")
        .agg(F.max(struct("reach", "node")).alias("pivot"))
    )
    node_pivots = (
        members.join(materialize(pivots, "pivots"), "bucket")
        .groupBy("node")
        .agg(F.max("pivot").alias("pivot"))
        .filter(col("node") != col("pivot.node"))
    )
    tile_id = xxhash64("pivot.node", _block(ceil(col("pivot.reach") / block_rows)))
    stacked_pair = stack(lit(2), "pivot.node", lit(-1), "node", lit(1)).alias(
        "node", "side"
    )
    assignments = node_pivots.select(tile_id.alias("tile"), stacked_pair).distinct()
    return assignments.withColumns({"component": col("node"), "band": lit(0)})


def _plan_bucket_layouts(members: DataFrame, block_rows: int) -> DataFrame:
    """Compute the number of ``blocks`` for each bucket that contains multiple components.

    If a bucket needs more than one block, its ``largest`` component gets dedicated blocks,
    numbered after the ``mixed`` blocks shared by the other components.
    """
    total_size = F.sum("room")
    largest_size = F.max("room")
    dedicated_size = when(total_size > block_rows, largest_size).otherwise(0)
    num_mixed_blocks = ceil((total_size - dedicated_size) / block_rows)
    layouts = (
        members.groupBy("bucket", "component")
        .agg(F.sum("room").alias("room"))
        .groupBy("bucket")
        .agg(
            count("*").alias("components"),
            max_by("component", "room").alias("largest"),
            num_mixed_blocks.alias("mixed"),
            (num_mixed_blocks + ceil(dedicated_size / block_rows)).alias("blocks"),
        )
        .filter(col("components") > 1)
    )
    return materialize(layouts, "bucket-layouts")


def _prune_skewed_buckets(
    members: DataFrame,
    skewed_buckets: DataFrame,
    candidates: DataFrame,
    verifier: JaccardVerifier,
) -> DataFrame:
    """Remove nodes from skewed buckets if they share too few shingles to match any node there.

    The fraction of a node's shingles that also occur in another node of those buckets is an upper
    bound on its Jaccard similarity to any of them.
    """

    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, verifier.shingle_words)
        return to_list_array(offsets, shingles.view(np.int64))

    skewed_members = members.join(skewed_buckets, "bucket", "left_semi")
    shingle = explode(map_texts("text", compute_shingles, "array<long>"))
    num_shared_shingles = col("n_shingles") - col("count")
    dissimilar_nodes = (
        candidates.join(skewed_members, "node", "left_semi")
        .select("node", shingle.alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .filter(col("holders") == 1)
        .groupBy("node")
        .count()
        .join(candidates, "node")
        .filter(100 * num_shared_shingles < verifier.percent * col("n_shingles"))
    )
    members_to_drop = skewed_members.join(dissimilar_nodes, "node", "left_semi")
    return materialize(
        members.join(members_to_drop, ["bucket", "node"], "left_anti"), "bucket-members"
    )


def _assign_bucket_tiles(members: DataFrame, layouts: DataFrame) -> DataFrame:
    """Assign each bucket's members to tiles so that every cross-component pair shares a tile.

    A tile is a pair of blocks. The largest component's blocks are not paired with each other.
    """
    num_mixed_blocks, num_blocks, own_block, other_block = map(
        col, ("mixed", "blocks", "own", "other")
    )
    is_dedicated = (col("component") == col("largest")) & (
        num_blocks > num_mixed_blocks
    )
    block_id = when(
        is_dedicated, num_mixed_blocks + _block(num_blocks - num_mixed_blocks)
    ).otherwise(_block(num_mixed_blocks))
    paired_blocks = sequence(
        lit(0), when(is_dedicated, num_mixed_blocks).otherwise(num_blocks) - 1
    )
    return (
        members.join(layouts, "bucket")
        .withColumn("own", block_id)
        .withColumn("other", explode(paired_blocks))
        .select(
            xxhash64(
                "bucket",
                least(own_block, other_block),
                greatest(own_block, other_block),
            ).alias("tile"),
            "node",
            "component",
            signum(own_block - other_block).cast("int").alias("side"),
            "band",
        )
    )
