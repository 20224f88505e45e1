"""Resolve chains of replaced keys to their final key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from quayhouse.storage import materialize

_JOINS_PER_PASS = 3


def resolve_chains(edges: DataFrame, key: str, next_key: str) -> DataFrame:
    """Follow ``next_key`` from every key and return ``outcome``, ``final_id`` and ``hops``.

    The outcome is ``resolved`` if the path ends at a key with a null ``next_key``, ``unlisted``
    if it ends at a key with no row, and ``cycle`` if it never ends. ``edges`` has one row per key.

    Uses pointer jumping: each pass extends the pending paths with the paths that start at their
    endpoints. This multiplies their length, so the number of passes is logarithmic in the longest
    chain. If a pass completes no path, no longer chain exists and the rest lead into cycles.
    """
    roots = edges.filter(col(next_key).isNull()).select(
        key,
        lit("resolved").alias("outcome"),
        col(key).alias("final_id"),
        lit(0).cast("bigint").alias("hops"),
    )
    paths = materialize(_init_paths(edges, key, next_key), "walks")
    is_pending = col("outcome").isNull()
    previous_count = None
    pending_count = paths.filter(is_pending).count()
    while pending_count not in (0, previous_count):
        extended_paths = _extend_paths(paths.filter(is_pending), paths, key)
        paths = materialize(
            paths.filter(~is_pending).unionByName(extended_paths), "walks"
        )
        previous_count = pending_count
        pending_count = paths.filter(is_pending).count()

    final_paths = paths.select(
        key,
        coalesce("outcome", lit("cycle")).alias("outcome"),
        *[when(~is_pending, col(name)).alias(name) for name in ("final_id", "hops")],
    )
    return roots.unionByName(final_paths)


def _init_paths(edges: DataFrame, key: str, next_key: str) -> DataFrame:
    """Build the one-hop path of each non-root key; ``outcome`` is null while a path is pending."""
    successors = edges.select(col(key).alias("_at"), col(next_key).alias("_next"))
    non_roots = edges.filter(col(next_key).isNotNull())
    return non_roots.join(successors, col(next_key) == col("_at"), "left").select(
        key,
        when(col("_at").isNull(), "unlisted")
        .when(col("_next").isNull(), "resolved")
        .alias("outcome"),
        col(next_key).alias("final_id"),
        lit(1).cast("bigint").alias("hops"),
    )


def _extend_paths(pending_paths: DataFrame, paths: DataFrame, key: str) -> DataFrame:
    """Extend each pending path with ``paths``, stopping at terminal keys, where no path starts."""
    next_paths = paths.select(
        col(key).alias("final_id"),
        struct("outcome", "final_id", "hops").alias("_onward"),
    )
    for _ in range(_JOINS_PER_PASS):
        pending_paths = pending_paths.join(next_paths, "final_id", "left").select(
            key,
            coalesce("outcome", "_onward.outcome").alias("outcome"),
            coalesce("_onward.final_id", "final_id").alias("final_id"),
            (col("hops") + coalesce("_onward.hops", lit(0))).alias("hops"),
        )
    return pending_paths
