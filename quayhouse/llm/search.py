"""Exact top-k inner product search over vectors sorted by norm (Li et al., 2017).

By Cauchy-Schwarz, a score is at most the product of the vector and query norms, so a scan stops
early once the norms get too small. Until then, the inner product over the leading SVD axes, plus
the same bound on the remaining axes, prunes most vectors, and only the rest are scored in full.

Vectors are range-partitioned into blocks by descending norm, and queries are hash-partitioned. The
largest-norm vectors give each query an initial threshold that determines which blocks it scans.
Bounds cannot distinguish duplicate vectors, so those that always lose the tie-break are dropped.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    dense_rank,
    desc,
    explode,
    floor,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    spark_partition_id,
    sqrt,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from quayhouse.llm.arrays import to_padded_matrix
from quayhouse.llm.tasks import map_groups, slice_batches
from quayhouse.llm.vectors import is_finite
from quayhouse.session import temporary_setting
from quayhouse.storage import materialize

BLOCK_ROWS = 8192

_SEED_ROWS = 1024
# The maximum norm is broadcast for at most this many runs of consecutive blocks.
_MOST_RUNS = 4096
_ROWS_PER_STEP = 512
_QUERY_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 4096
# Fraction of the vectors' energy captured by the leading SVD axes.
_LEADING_ENERGY = 0.9
# Loosen bounds by far more than their rounding error so that no true result is pruned.
_BOUND_SLACK_FACTOR = 1 + 1e-9
_MAX_INTEGER_NORM = 2**31


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the top ``k`` vectors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an ``embedding``; other columns are ignored. A query
    never matches the vector with its own id. Scores are exact longs if both sides hold integers
    (a norm of 2**31 or more raises an error), and doubles otherwise. Ties go to the smaller id.

    Rows with a null id or a null or non-finite vector are dropped, and vectors with fewer
    dimensions are zero-padded. Queries are deduplicated, but duplicate vectors rank separately.
    ``block_rows`` controls the work per task and does not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    ]
    score_type = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )
    dtype = {"long": np.int64, "double": np.float64}[score_type]

    items = _limit_duplicate_vectors(_with_norms(vectors, score_type), k)
    num_blocks = _count_blocks(items, block_rows)
    items = items.repartitionByRange(num_blocks, desc("length"), "id")
    items = materialize(
        items.withColumn("block", spark_partition_id()), "length-blocks"
    )
    seeded_queries = _with_initial_thresholds(
        _with_norms(queries, score_type).distinct(), items, num_blocks, k, dtype
    )
    seeded_queries = materialize(seeded_queries, "search-queries")

    num_partitions = _count_blocks(seeded_queries, block_rows)
    partitioned_queries = seeded_queries.withColumn(
        "part", pmod(xxhash64("id"), lit(num_partitions)).cast("int")
    )
    tiles = (
        partitioned_queries.withColumn("block", explode(sequence(lit(0), "last_block")))
        .unionByName(
            items.withColumn(
                "part", explode(sequence(lit(0), lit(num_partitions - 1)))
            ),
            allowMissingColumns=True,
        )
        .withColumn("tile", col("block").cast("long") * num_partitions + col("part"))
        .select("tile", "id", "embedding", "threshold")
    )
    search = partial(_search_tile, k=k, dtype=dtype)
    candidates = map_groups(
        tiles, "tile", search, f"query_id long, vec_id long, score {score_type}"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked_df = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.filter(col("rank") <= k)


def _count_blocks(df: DataFrame, block_rows: int) -> int:
    return max(1, math.ceil(df.count() / block_rows))


def _with_norms(df: DataFrame, score_type: str) -> DataFrame:
    valid_df = df.filter(col("vec_id").isNotNull() & is_finite("embedding"))
    norm = sqrt(aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    if score_type == "long":
        overflow_error = raise_error(
            lit("A vector is too long for its scores to fit 64 bits")
        )
        norm = when(norm < _MAX_INTEGER_NORM, norm).otherwise(overflow_error)
    return valid_df.select(
        col("vec_id").cast("long").alias("id"), "embedding", norm.alias("length")
    )


def _limit_duplicate_vectors(items: DataFrame, k: int) -> DataFrame:
    """Keep the k + 1 smallest ids among identical vectors, as one may be the query's own id.

    Spark applies the window group limit before the shuffle, so no task receives a whole group.
    """
    rank = dense_rank().over(Window.partitionBy("length", "embedding").orderBy("id"))
    limited_df = (
        items.withColumn("place", rank).filter(col("place") <= k + 1).drop("place")
    )
    config_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    with temporary_setting(items.sparkSession, config_key, k + 1):
        return materialize(limited_df, "search-vectors")


def _with_initial_thresholds(
    queries: DataFrame, items: DataFrame, num_blocks: int, k: int, dtype: type
) -> DataFrame:
    """Add ``threshold``, a lower bound on the k-th best score, and the ``last_block`` to scan."""
    runs = items.groupBy(
        floor(col("block") / math.ceil(num_blocks / _MOST_RUNS)).alias("run")
    )
    run_stats = (
        runs.agg(F.max("block"), F.max("length"), count("*")).toArrow().sort_by("run")
    )
    _, max_block_ids, max_norms, row_counts = (
        column.to_numpy() for column in run_stats.columns
    )
    last_seed_block = int(
        max_block_ids[np.cumsum(row_counts) - row_counts < _SEED_ROWS].max(initial=0)
    )
    seeds = items.filter(col("block") <= last_seed_block).orderBy(desc("length"), "id")
    seeds = seeds.limit(_SEED_ROWS).toArrow()
    seed_broadcast = queries.sparkSession.sparkContext.broadcast(
        (
            seeds["id"].to_numpy(),
            seeds["embedding"].combine_chunks(),
            np.append(0, max_block_ids).astype(np.int32),
            max_norms * _BOUND_SLACK_FACTOR,
        )
    )

    def compute_thresholds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seed_ids, seed_vectors, run_ends, run_max_norms = seed_broadcast.value
        index = _ScanIndex(seed_ids, to_padded_matrix(seed_vectors, dtype))
        for batch in slice_batches(batches, _QUERY_BATCH_SIZE):
            thresholds = np.full(len(batch), -np.inf)
            index.best(batch["id"].to_numpy(), batch["embedding"], thresholds, k)
            required_norms = np.zeros(len(batch))
            np.divide(
                thresholds,
                batch["length"].to_numpy(),
                required_norms,
                where=thresholds > 0,
            )
            last_blocks = run_ends[
                np.searchsorted(-run_max_norms, -required_norms, side="right")
            ]
            yield pa.record_batch(
                [batch["id"], batch["embedding"], thresholds, last_blocks],
                ["id", "embedding", "threshold", "last_block"],
            )

    schema = queries.select("id", "embedding").schema
    return queries.mapInArrow(
        compute_thresholds,
        schema.add("threshold", "double").add("last_block", "integer"),
    )


def _search_tile(tile: pa.RecordBatch, k: int, dtype: type) -> list[np.ndarray]:
    """Return each query's top k vectors in one block. Query rows have a non-null threshold."""
    items = tile.filter(tile["threshold"].is_null())
    queries = tile.drop_null()
    index = _ScanIndex(
        items["id"].to_numpy(), to_padded_matrix(items["embedding"], dtype)
    )
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, dtype))]
    for batch in slice_batches([queries], _QUERY_BATCH_SIZE):
        thresholds = batch["threshold"].to_numpy().copy()
        results.append(
            index.best(batch["id"].to_numpy(), batch["embedding"], thresholds, k)
        )
    return [np.concatenate(column) for column in zip(*results)]


class _ScanIndex:
    """Vectors sorted by descending norm, with their projections onto the leading SVD axes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        norms = np.linalg.norm(vectors, axis=1)
        order = np.lexsort((ids, -norms))
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.lengths = norms[order]
        float_vectors = self.vectors.astype(np.float64)
        self.axes, energy, _ = np.linalg.svd(float_vectors.T @ float_vectors)
        self.leading = np.count_nonzero(
            np.cumsum(energy) - energy < _LEADING_ENERGY * energy.sum()
        )
        self.summaries = self._summaries(float_vectors)

    def best(
        self,
        query_ids: np.ndarray,
        embeddings: pa.Array,
        thresholds: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, vector ids and scores for each query's top k at or above its threshold.

        ``thresholds`` are raised in place to the k-th best score found so far.
        """
        dim = self.vectors.shape[1]
        queries = to_padded_matrix(embeddings, self.vectors.dtype, dim)[:, :dim]
        query_norms = np.linalg.norm(queries, axis=1) * _BOUND_SLACK_FACTOR
        summaries = self._summaries(queries)
        top_query_idx, top_ids = np.zeros((2, 0), np.int64)
        top_scores = np.zeros(0, self.vectors.dtype)
        for start in range(0, len(self.ids), _ROWS_PER_STEP):
            active = np.flatnonzero(query_norms * self.lengths[start] >= thresholds)
            if not len(active):
                break
            upper_bounds = (
                summaries[active] @ self.summaries[start : start + _ROWS_PER_STEP].T
            )
            rows, columns = np.nonzero(upper_bounds >= thresholds[active, None])
            query_idx = active[rows]
            vector_idx = start + columns
            scores = self._products(queries, query_idx, vector_idx)
            is_match = (scores >= thresholds[query_idx]) & (
                query_ids[query_idx] != self.ids[vector_idx]
            )

            top_query_idx, top_ids = np.append(
                top_query_idx, query_idx[is_match]
            ), np.append(top_ids, self.ids[vector_idx[is_match]])
            top_scores = np.append(top_scores, scores[is_match])
            order = np.lexsort((top_ids, -top_scores, top_query_idx))
            rank = (
                1
                + np.arange(len(order))
                - np.searchsorted(top_query_idx[order], top_query_idx[order])
            )
            thresholds[top_query_idx[order[rank == k]]] = top_scores[order[rank == k]]
            top_query_idx, top_ids, top_scores = (
                column[order[rank <= k]]
                for column in (top_query_idx, top_ids, top_scores)
            )
        return query_ids[top_query_idx], top_ids, top_scores

    def _summaries(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leading coordinates, residual norm and rounding margin.

        The inner product of two summaries is an upper bound on that of the original vectors.
        """
        rotated = vectors @ self.axes
        residual = np.linalg.norm(rotated[:, self.leading :], axis=1)
        margin = np.linalg.norm(rotated, axis=1) * math.sqrt(_BOUND_SLACK_FACTOR - 1)
        return np.column_stack([rotated[:, : self.leading], residual, margin])

    def _products(
        self, queries: np.ndarray, query_idx: np.ndarray, vector_idx: np.ndarray
    ) -> np.ndarray:
        products = np.zeros(len(query_idx), self.vectors.dtype)
        for start in range(0, len(query_idx), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            products[batch] = np.einsum(
                "ij,ij->i", queries[query_idx[batch]], self.vectors[vector_idx[batch]]
            )
        return products
