"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary made of sample text in that language. A text
compresses best with the dictionary that shares its vocabulary. Both are first normalized to
lowercase words so that formatting and punctuation do not affect the result.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    floor,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from quayhouse.llm.tasks import map_texts, with_struct_fields

UNDETERMINED = "und"

_COMPRESSION_LEVEL = 6
# Zstandard leaves a block uncompressed unless it can save a few bytes, which would make all
# dictionaries tie on short texts. This padding ensures that compression is always applied.
_PADDING = b" " * 32
# A long text would soon match its own history more than any dictionary, so it is compressed in
# independent segments whose sizes are summed.
_SEGMENT_BYTES = 4096
# Use large slices because the dictionaries are indexed once per slice.
_SLICE_BYTES = 8 * 2**20
# Saving this many bytes makes a language e times as likely.
_BYTES_PER_NAT = 2.0
_RESULT_TYPE = "best_language string, score double, margin double"


def train_dictionaries(
    docs: DataFrame,
    *,
    max_excerpts: int = 512,
    excerpt_length: int = 512,
    max_languages: int = 250,
) -> dict[str, bytes]:
    """Build a dictionary per ``lang`` from the middle excerpts of up to ``max_excerpts`` texts.

    Texts are sampled by hash, so duplicates count once and the result is independent of IDs and
    row order. Rows with a null ``lang`` or a null or empty ``text`` are ignored. Raises
    ``ValueError`` for more than ``max_languages`` languages, which bounds the amount of data
    collected and broadcast.
    """
    start = greatest(floor((length("text") - excerpt_length) / 2), lit(0)) + 1
    excerpts = docs.filter(col("lang").isNotNull() & (col("text") != "")).select(
        "lang",
        xxhash64("text").alias("turn"),
        substring("text", start.cast("int"), excerpt_length).alias("excerpt"),
    )
    content = array_join(array_sort(collect_list("chosen"))["excerpt"], "\n")
    dictionaries = (
        excerpts.groupBy("lang", pmod("turn", lit(max_excerpts)))
        .agg(F.min(struct("turn", "excerpt")).alias("chosen"))
        .groupBy("lang")
        .agg(content)
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(dictionaries) > max_languages:
        raise ValueError(f"There are more than {max_languages} languages")
    contents = _normalize_texts(
        pa.array([content for _, content in dictionaries], pa.string())
    )
    return dict(zip((language for language, _ in dictionaries), contents))


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Add ``best_language``, ``score``, ``margin`` and ``language`` based on the full ``text``.

    ``best_language`` has the smallest compressed size, with ties broken by name. ``score`` is its
    normalized likelihood (0 to 1), and ``margin`` is the fraction of bytes it saves over the
    runner-up. ``language`` is ``best_language``, or ``und`` if the margin is below ``min_margin``.

    Texts that are null or contain no letters get ``und`` with a score and margin of 0, as do all
    texts if ``dictionaries`` is empty. Duplicate rows are preserved, and output columns overwrite
    existing columns with the same name.
    """
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(
        dict(sorted(dictionaries.items()))
    )
    prediction = map_texts(
        "text",
        lambda texts: _classify(texts, broadcast_dicts.value),
        _RESULT_TYPE,
        _SLICE_BYTES,
    )
    accepted_language = when(col("margin") >= min_margin, col("best_language"))
    return with_struct_fields(docs, prediction).withColumn(
        "language", accepted_language.otherwise(UNDETERMINED)
    )


def _classify(texts: pa.Array, dictionaries: dict[str, bytes]) -> pa.StructArray:
    languages = np.array([*dictionaries, UNDETERMINED], object)
    best_idx, (score, margin) = np.full(len(texts), -1), np.zeros((2, len(texts)))
    if dictionaries:
        rows = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
        sizes = _compressed_sizes(_normalize_texts(texts.take(rows)), dictionaries)
        sorted_sizes = np.sort(sizes, axis=0)
        best_idx[rows] = sizes.argmin(axis=0)
        score[rows] = 1 / np.exp((sorted_sizes[0] - sorted_sizes) / _BYTES_PER_NAT).sum(
            axis=0
        )
        margin[rows] = (
            1 - sorted_sizes[0] / sorted_sizes[1] if len(sorted_sizes) > 1 else 1
        )
    return pa.StructArray.from_arrays(
        [pa.array(languages[best_idx], pa.string()), score, margin],
        ["best_language", "score", "margin"],
    )


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM ][^\pL\pM]*", " "
    )
    return [b" " + text for text in normalized.cast(pa.binary()).to_pylist()]


def _compressed_sizes(texts: list[bytes], dictionaries: dict[str, bytes]) -> np.ndarray:
    """Return compressed sizes in bytes, with one row per dictionary and one column per text."""
    starts = [
        (i, start)
        for i, text in enumerate(texts)
        for start in range(0, len(text), _SEGMENT_BYTES)
    ]
    segments = [
        texts[i][start : start + _SEGMENT_BYTES] + _PADDING for i, start in starts
    ]
    text_idx = np.array([i for i, _ in starts], np.int64)
    sizes = []
    for content in dictionaries.values():
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        compress = zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dictionary).compress
        sizes.append(
            np.bincount(
                text_idx, [len(compress(segment)) for segment in segments], len(texts)
            )
        )
    return np.array(sizes)
