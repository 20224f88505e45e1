"""Resample sources to target weights using entropy balancing (Hainmueller, 2012).

Each document gets a sampling rate, its expected number of copies. The rates minimize relative
entropy to a uniform rate of 1, subject to a target word count per source and a cap on each rate.
The dual problem has one Lagrange multiplier per source, and its solution is an exponential tilt:
``rate = min(cap, exp(tilt * size))``. Newton's method solves for all multipliers at once from a
histogram of document sizes, and systematic rounding then converts rates to integer copy counts.

All steps are DataFrame expressions; only the convergence check is collected to the driver.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    floor,
    least,
    lit,
    log,
    nullif,
    pmod,
    regexp_count,
    row_number,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from quayhouse.functions.text import identifier
from quayhouse.storage import materialize

WORD = r"[^\x20\x09-\x0D]+"

Weights = Mapping[str | None, float] | Sequence[float]

# Documents with the same source and size are numbered in this many independent hash buckets.
_NUM_SLICES = 4096
_TOLERANCE = 1e-6
_MAX_ITERATIONS = 60
# exp() underflows to zero here, so a source with a zero target drops every document that has words.
_UNDERFLOW_TILT = -1000.0


def mix_sources(
    docs: DataFrame, weights: Weights, *, budget: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``rate``, ``copies`` and ``taken`` to each row.

    ``size`` is the word count of ``text`` and ``taken`` is ``copies * size``. A total of
    ``budget`` times the corpus word count is allocated to sources by ``weights``: either a mapping
    keyed by ``source`` (default 0), or a sequence cycled over the sources in code point order,
    nulls last. Each target is capped at ``max_copies`` times the source size, and the excess is
    redistributed to the other sources. A source's sampled word count differs from its target by at
    most half its longest document. Results are deterministic.

    A null source is treated as a separate source. Text that is null or has no words gets size 0
    and one copy. Ties and duplicate rows count as separate documents, ordered by a hash of
    ``doc_id`` and ``text``. Input columns pass through unless an output column has the same name.
    """
    added_cols = ["size", "source_size", "target", "rate", "copies", "taken"]
    input_cols = [
        column
        for name, column in _restore_input_columns(docs).items()
        if name.lower() not in added_cols
    ]
    return _compute_mix(docs, weights, budget, max_copies).select(
        *input_cols, *added_cols
    )


def resample_corpus(
    docs: DataFrame, weights: Weights, *, budget: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, by the copy count that ``mix_sources`` assigns."""
    mixed_df = _compute_mix(docs, weights, budget, max_copies)
    exploded_df = mixed_df.withColumn(
        "copy", explode(array_repeat(lit(0), col("copies")))
    )
    return exploded_df.select(*_restore_input_columns(docs).values())


def _restore_input_columns(docs: DataFrame) -> dict[str, Column]:
    """Restore the input columns that ``_compute_mix`` aliases to avoid name collisions."""
    return {name: col(f"own_{i}").alias(name) for i, name in enumerate(docs.columns)}


def _compute_mix(
    docs: DataFrame, weights: Weights, budget: float, max_copies: int
) -> DataFrame:
    if max_copies < 1 or budget < 0:
        raise ValueError(
            "max_copies must be at least 1, and budget must not be negative"
        )
    sized_df = docs.select(
        *[
            col(identifier(name)).alias(f"own_{i}")
            for i, name in enumerate(docs.columns)
        ],
        # Wrap the source in a struct to make the join key null-safe.
        struct("source").alias("origin"),
        coalesce(regexp_count("text", lit(WORD)), lit(0)).cast("long").alias("size"),
        xxhash64("doc_id", "text").alias("turn"),
    ).withColumn("slice", pmod("turn", lit(_NUM_SLICES)))
    slice_keys = ["origin", "size", "slice"]
    counts_df = materialize(
        sized_df.groupBy(*slice_keys).agg(count("*").alias("docs")), "size-slices"
    )
    histogram_df = counts_df.groupBy("origin", "size").agg(F.sum("docs").alias("docs"))
    histogram_df = materialize(histogram_df, "size-histogram")

    targets_df = _allocate_budget(histogram_df, weights, budget, max_copies)
    rates_df = _compute_sampling_rates(
        histogram_df, _solve_tilts(histogram_df, targets_df, max_copies), max_copies
    )
    slice_window = Window.partitionBy("origin", "size").orderBy("slice")
    plan_df = counts_df.select(
        *slice_keys, (F.sum("docs").over(slice_window) - col("docs")).alias("before")
    )
    plan_df = materialize(plan_df.join(rates_df, ["origin", "size"]), "mixing-plan")

    rank = col("before") + row_number().over(
        Window.partitionBy(*slice_keys).orderBy("turn")
    )
    extra_copies = _cumulative_extra_copies(col("place")) - _cumulative_extra_copies(
        col("place") - 1
    )
    return (
        sized_df.join(plan_df, slice_keys, "left")
        .withColumn("place", rank)
        .withColumn("copies", (floor("rate") + extra_copies).cast("int"))
        .withColumn("taken", col("copies") * col("size"))
    )


def _source_weight(weights: Weights) -> Column:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or not all(0 <= weight < math.inf for weight in weight_values):
        raise ValueError(
            "Give at least one weight, and only finite ones that are not negative"
        )
    if isinstance(weights, Mapping):
        source = col("origin.source")
        cases = [
            when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        return coalesce(*cases, lit(0.0))
    rank = row_number().over(Window.orderBy(asc_nulls_last("origin.source")))
    return lit([float(weight) for weight in weight_values])[
        (rank - 1) % len(weight_values)
    ]


def _allocate_budget(
    histogram_df: DataFrame, weights: Weights, budget: float, max_copies: int
) -> DataFrame:
    """Allocate the budget by water-filling. The unpartitioned windows hold one row per source."""
    word_count = col("size") * col("docs")
    size = nullif("size", lit(0))
    source_stats_df = histogram_df.groupBy("origin").agg(
        F.sum(word_count).alias("source_size"),
        F.min(size).alias("shortest"),
        F.max(size).alias("longest"),
        exp(try_divide(F.sum(word_count * log(size)), F.sum(word_count))).alias(
            "typical"
        ),
    )
    weight = col("weight")
    capacity = col("source_size") * float(max_copies)
    # Each row assumes that all preceding sources are saturated and the rest split the remaining
    # budget at one level of words per unit weight. The true level is the maximum over all rows.
    saturation_window = Window.orderBy(
        try_divide(capacity, weight).asc_nulls_last(), "origin"
    )
    global_window = Window.partitionBy()
    saturated_words = F.sum(capacity).over(saturation_window) - capacity
    remaining_weight = F.sum(weight).over(
        saturation_window.rowsBetween(0, Window.unboundedFollowing)
    )
    level = try_divide(
        F.sum("source_size").over(global_window) * budget - saturated_words,
        remaining_weight,
    )
    allocation = weight * coalesce(F.max("level").over(global_window), lit(0.0))
    return (
        source_stats_df.withColumn("weight", _source_weight(weights))
        .withColumn("level", level)
        .withColumn("target", least(capacity, allocation))
        .drop("weight", "level")
    )


def _sampling_rate(max_copies: int) -> Column:
    return least(exp(col("tilt") * col("size")), lit(float(max_copies)))


def _solve_tilts(
    histogram_df: DataFrame, targets_df: DataFrame, max_copies: int
) -> DataFrame:
    """Add the ``tilt`` at which the dual gradient (expected minus target word count) is zero.

    Newton steps are taken in log space, where the gradient varies gradually even if sizes span
    orders of magnitude. A step that leaves the bracketing interval falls back to bisection.
    """
    tilt, target, inner_bound, outer_bound = map(
        col, ("tilt", "target", "weak", "strong")
    )
    log_ratio = log(try_divide(target, "source_size"))
    boundary_tilt = when(target == 0, _UNDERFLOW_TILT).when(
        target == col("source_size") * max_copies, float(max_copies)
    )
    initial_state = {
        "tilt": coalesce(boundary_tilt, log_ratio / col("typical")),
        "weak": log_ratio / col("longest"),
        "strong": log_ratio / col("shortest"),
        "done": boundary_tilt.isNotNull(),
    }
    state_df = materialize(targets_df.withColumns(initial_state), "tilts")

    expected_words = col("docs") * col("size") * _sampling_rate(max_copies)
    curvature = when(
        _sampling_rate(max_copies) < max_copies, expected_words * col("size")
    )
    gradient = col("expected") - target
    converged = F.abs(gradient) <= _TOLERANCE * target
    overshoots = gradient * tilt > 0
    updated_bounds = {
        "weak": when(overshoots, inner_bound).otherwise(tilt),
        "strong": when(overshoots, tilt).otherwise(outer_bound),
    }
    newton_tilt = tilt * exp(-try_divide(gradient, tilt * col("hessian")))
    midpoint = signum(tilt) * sqrt(inner_bound * outer_bound)
    next_tilt = when(
        F.abs(newton_tilt).between(F.abs(inner_bound), F.abs(outer_bound)), newton_tilt
    ).otherwise(midpoint)
    for _ in range(_MAX_ITERATIONS):
        if state_df.filter(~col("done")).isEmpty():
            return state_df
        next_state_df = (
            histogram_df.join(state_df, "origin")
            .groupBy(*state_df.columns)
            .agg(
                _deterministic_sum(expected_words).alias("expected"),
                _deterministic_sum(curvature).alias("hessian"),
            )
            .withColumns(updated_bounds)
            .withColumns(
                {"tilt": when(converged, tilt).otherwise(next_tilt), "done": converged}
            )
        )
        state_df = materialize(next_state_df.select(*state_df.columns), "tilts")
    raise ArithmeticError(
        f"Entropy balancing did not converge in {_MAX_ITERATIONS} iterations"
    )


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals so that the result is independent of row order and reruns round the same."""
    return F.sum(value.cast("decimal(38,12)")).cast("double")


def _compute_sampling_rates(
    histogram_df: DataFrame, tilts_df: DataFrame, max_copies: int
) -> DataFrame:
    """Compute each size's ``rate`` and the fractional copies ``carried`` from all larger sizes."""
    fractional_copies = col("docs") * (col("rate") % 1)
    size_desc_window = Window.partitionBy("origin").orderBy(desc("size"))
    carried = F.sum(fractional_copies).over(size_desc_window) - fractional_copies
    rates_df = histogram_df.join(tilts_df, "origin").withColumn(
        "rate", _sampling_rate(max_copies)
    )
    return rates_df.select(
        "origin", "size", "source_size", "target", "rate", carried.alias("carried")
    )


def _cumulative_extra_copies(rank: Column) -> Column:
    """Return a source's running total of extra copies up to ``rank``, longest documents first."""
    return floor(col("carried") + rank * (col("rate") % 1) + 0.5)
