"""Helpers for running NumPy code on bounded-size batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from quayhouse.llm.arrays import lengths_to_offsets, run_start_mask

# Small enough that the arrays derived from one slice fit in the CPU cache.
_SLICE_BYTES = 256 * 1024
# Overhead added to every text, even an empty one, to bound the number of texts per slice.
_BYTES_PER_TEXT = 32
_GROUPS_PER_BATCH = 256


def slices(texts: pa.Array, slice_bytes: int = _SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of about ``slice_bytes``, never splitting a text. Nulls become empty strings."""
    texts = texts.fill_null("")
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + _BYTES_PER_TEXT)[
        :-1
    ]
    boundaries = np.flatnonzero(run_start_mask(starts // slice_bytes))[1:]
    for start, end in pairwise([0, *boundaries, len(texts)]):
        yield texts[start:end]


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch into slices of at most ``max_rows`` rows."""
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def map_texts(
    text_col: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = _SLICE_BYTES,
) -> Column:
    """Apply ``func`` to ``slices`` of ``text_col`` in an Arrow UDF.

    Results are streamed slice by slice, so only Spark's input batch is held in memory in full.
    """

    @arrow_udf(result_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(chunk) for texts in batches for chunk in slices(texts, slice_bytes)
        )

    return apply_to_slices(text_col)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    schema: str,
) -> DataFrame:
    """Apply ``func``, which returns one array per column of ``schema``, to each group.

    Like ``applyInArrow``, but optimized for many small groups: they share Arrow batches, avoiding
    the overhead of one stream per group. ``key`` must be a non-null integer column, and the caller
    must bound the group size.
    """
    column_names = [field.split()[0] for field in schema.split(",")]

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in batched(
            map(func, _iter_groups(batches, key)), _GROUPS_PER_BATCH
        ):
            yield pa.record_batch(
                [np.concatenate(chunks) for chunks in zip(*results)], column_names
            )

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(apply_to_groups, schema)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, overwriting any with the same names."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def _iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch for each run of consecutive rows with the same ``key``."""

    def iter_keyed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(keys)), len(keys)]
            ):
                yield keys[start], batch.slice(start, end - start)

    for _, group in groupby(iter_keyed_slices(), key=lambda pair: pair[0]):
        yield pa.concat_batches([batch for _, batch in group])
