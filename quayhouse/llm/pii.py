"""Detect and redact personally identifiable information (PII).

Regex patterns detect fixed-format PII. A conditional random field (CRF) detects additional
entities from word shape and context, for whichever kinds appear in its labelled training data.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, when, xxhash64

from quayhouse.llm.arrays import parent_indices, run_start_mask, find_true_runs
from quayhouse.llm.corpus import bounded_sample
from quayhouse.llm.crf import Crf
from quayhouse.llm.pii_patterns import Span, find_pattern_spans
from quayhouse.llm.tasks import map_texts
from quayhouse.llm.word_shapes import Tokens, build_shape_table, tokenize

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"

_ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
# For each attribute, the relative token positions that are used as features.
_FEATURE_WINDOWS = {
    "shape": (-1, 0, 1, 2),
    "summary": (0, 1),
    "word": (-3, -2, -1, 0, 1, 2),
}
_CONTEXT_RADIUS = 3
# Rarer attribute values share one out-of-vocabulary weight, which also applies to unseen values.
_MIN_OCCURRENCES = 4


@dataclass(frozen=True)
class FeatureIndex:
    """Maps each combination of attribute value and relative token position to a feature id."""

    shapes: np.ndarray
    known: dict[str, pd.Index]

    def __len__(self) -> int:
        return sum(
            (len(self.known[name]) + 2) * len(_FEATURE_WINDOWS[name])
            for name in _FEATURE_WINDOWS
        )

    def of(self, tokens: Tokens) -> np.ndarray:
        """Return feature ids: one row per attribute and relative position, one column per token."""
        positions = np.arange(len(tokens.starts)) + _CONTEXT_RADIUS * (
            parent_indices(tokens.offsets) + 1
        )
        rows, base_id = [], 0
        for name, window in _FEATURE_WINDOWS.items():
            # Id 0 is padding at text boundaries, and id 1 is an out-of-vocabulary value.
            value_ids = np.zeros(
                len(positions) + _CONTEXT_RADIUS * len(tokens.offsets), np.int64
            )
            value_ids[positions] = (
                self.known[name].get_indexer(tokens.attributes[name]) + 2
            )
            for offset in window:
                rows.append(value_ids[positions + offset] + base_id)
                base_id += len(self.known[name]) + 2
        return np.array(rows)


@dataclass(frozen=True)
class Tagger:
    """A trained CRF tagger. Consecutive tokens labelled ``i + 1`` form a span of ``kinds[i]``."""

    kinds: list[str]
    features: FeatureIndex
    crf: Crf

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """Return the predicted spans for each text, ordered by start offset."""
        tokens = tokenize(texts, self.features.shapes)
        labels = self.crf.decode(self.features.of(tokens), tokens.offsets)
        boundaries = np.concatenate(
            [tokens.offsets, np.flatnonzero(run_start_mask(labels))]
        )
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        for start, end in zip(*find_true_runs(labels > 0, boundaries)):
            row = np.searchsorted(tokens.offsets, start, side="right") - 1
            kind = self.kinds[labels[start] - 1]
            spans_by_text[row].append(
                (kind, int(tokens.starts[start]), int(tokens.ends[end - 1]))
            )
        return spans_by_text


def train_tagger(labelled_df: DataFrame, max_examples: int = 20_000) -> Tagger:
    """Train a tagger on sentence-length ``text`` with fully annotated ``spans`` (``SPANS_TYPE``).

    At most ``max_examples`` rows are sampled by hash and collected to the driver. Null texts and
    null spans are ignored. If there are no labelled spans, the tagger predicts none.
    """
    valid_df = labelled_df.where(col("text").isNotNull()).select("text", "spans")
    examples = bounded_sample(
        valid_df, xxhash64("text", "spans"), max_examples
    ).toArrow()
    annotations = [
        (row, span)
        for row, spans in enumerate(examples["spans"].to_pylist())
        for span in spans or []
        if span and None not in span.values()
    ]
    kinds = sorted({span["kind"] for _, span in annotations})
    shapes = build_shape_table()
    tokens = tokenize(examples["text"].to_pylist(), shapes)
    labels = np.zeros(len(tokens.starts), np.int64)
    for row, span in annotations:
        token_idx = np.arange(tokens.offsets[row], tokens.offsets[row + 1])
        overlap_idx = token_idx[
            (tokens.ends[token_idx] > span["start"])
            & (tokens.starts[token_idx] < span["end"])
        ]
        labels[overlap_idx] = kinds.index(span["kind"]) + 1

    value_counts = {
        name: np.unique_counts(values) for name, values in tokens.attributes.items()
    }
    vocabularies = {
        name: pd.Index(v[n >= _MIN_OCCURRENCES])
        for name, (v, n) in value_counts.items()
    }
    features = FeatureIndex(shapes, vocabularies)
    weight_shape = (len(features), len(kinds) + 1)
    return Tagger(
        kinds,
        features,
        Crf.fit(features.of(tokens), labels, tokens.offsets, weight_shape),
    )


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start`` and exclusive ``end`` of each match, in code points.

    Pattern spans come first, ordered by kind (email, ip, card, phone) and then by start; spans from
    different patterns may overlap. Tagger spans follow, ordered by kind and start, excluding any
    that overlap a pattern span. Full texts are scanned in linear time, without a shuffle. Null or
    empty text has no spans, duplicate rows are preserved, and an existing ``spans`` column is
    overwritten.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_find_all_spans(texts, tagger), _ARROW_SPANS_TYPE)

    return docs.withColumn("spans", map_texts("text", detect_batch, SPANS_TYPE))


def redact_personal_data(
    docs: DataFrame, tagger: Tagger, length_column: str | None = None
) -> DataFrame:
    """Replace each ``find_personal_data`` span in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null text stays null. All
    rows and other columns are preserved, except that ``length_column`` is recomputed where the
    text changed.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_spans, texts.to_pylist(), _find_all_spans(texts, tagger)),
            pa.string(),
        )

    redacted = map_texts("text", redact_batch, "string")
    updates = {"text": redacted} | (
        {length_column: length(redacted)} if length_column else {}
    )
    is_changed = redacted != col("text")
    return docs.withColumns(
        {
            name: when(is_changed, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )


def _find_all_spans(texts: pa.Array, tagger: Tagger) -> list[list[Span]]:
    strings = texts.to_pylist()
    spans = find_pattern_spans(texts)
    for text, pattern_spans, tagger_spans in zip(strings, spans, tagger.spans(strings)):
        if tagger_spans:
            is_covered = np.zeros(len(text), bool)
            for _, start, end in pattern_spans:
                is_covered[start:end] = True
            pattern_spans += sorted(
                span for span in tagger_spans if not is_covered[span[1] : span[2]].any()
            )
    return spans


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
