"""Batch tokenization and word-shape features for the PII tagger."""

import unicodedata
from typing import NamedTuple

import numpy as np

from quayhouse.llm.arrays import hash_spans, lengths_to_offsets, find_true_runs

# Characters that do not split a token when surrounded by letters or digits.
_CONNECTORS = "-._/+@"
# Inclusive upper bounds of the buckets for token length and number of shape transitions.
_LENGTH_BUCKETS = (1, 2, 3, 4, 7, 11, 15, 23)
_TRANSITION_BUCKETS = (0, 1, 2, 4, 6, 10)

_UPPER, _LOWER, _DIGIT, _SPACE, _SYMBOL = b"Xxd ~"
_SHAPE_TO_KIND = np.full(256, 8, np.uint8)
_SHAPE_TO_KIND[[_SPACE, _UPPER, _LOWER, _DIGIT]] = 0, 1, 2, 4
_SHAPE_TO_KIND[list(_CONNECTORS.encode())] = _CONNECTOR = 16


class Tokens(NamedTuple):
    """Flattened tokens of a batch. The tokens of text ``i`` are at ``offsets[i]:offsets[i + 1]``.

    ``starts`` and ``ends`` are code point offsets within the token's text. ``attributes`` holds
    the hash of the shape (``Xxxx``, ``ddd-dddd``), a shape summary, and the hash of the word.
    """

    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    attributes: dict[str, np.ndarray]


def build_shape_table() -> np.ndarray:
    """Build the shape lookup table for BMP code points; higher code points use the last entry."""

    def get_shape(character: str) -> int:
        category = unicodedata.category(character)
        if character.isspace():
            return _SPACE
        if category[0] in "LM":
            return _UPPER if category in ("Lu", "Lt") else _LOWER
        if category == "Nd":
            return _DIGIT
        return ord(character) if character.isascii() else _SYMBOL

    return np.array(
        [get_shape(chr(code_point)) for code_point in range(2**16)], np.uint8
    )


def tokenize(texts: list[str], shape_table: np.ndarray) -> Tokens:
    """Split texts into alphanumeric tokens (including inner connectors) and single symbols."""
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    code_points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.int32)
    shape = shape_table.take(code_points, mode="clip")
    kind = _SHAPE_TO_KIND.take(shape)
    in_word = (kind & 7) > 0
    in_word[1:-1] |= (kind[1:-1] == _CONNECTOR) & in_word[:-2] & in_word[2:]
    symbol_indices = np.flatnonzero((kind > 0) & ~in_word)
    starts, ends = find_true_runs(
        kind > 0, np.concatenate([symbol_indices, symbol_indices + 1])
    )

    transitions = np.concatenate(
        [[0], np.cumsum(shape[1:] != shape[:-1], dtype=np.int32)]
    )
    summary = (
        np.bitwise_or.reduceat(kind, starts)
        | _bucketize(ends - starts, _LENGTH_BUCKETS) << 8
        | _bucketize(transitions[ends - 1] - transitions[starts], _TRANSITION_BUCKETS)
        << 16
    )
    # Setting bit 5 lowercases Latin-1 letters.
    lowercased = code_points.astype(np.uint8) | (shape == _UPPER).view(np.uint8) << 5
    attributes = {
        "shape": hash_spans(shape, starts, ends),
        "summary": summary,
        "word": hash_spans(lowercased, starts, ends),
    }
    offsets = np.searchsorted(starts, text_starts)
    base_offsets = np.repeat(text_starts[:-1], np.diff(offsets))
    return Tokens(offsets, starts - base_offsets, ends - base_offsets, attributes)


def _bucketize(values: np.ndarray, upper_bounds: tuple[int, ...]) -> np.ndarray:
    return np.searchsorted(upper_bounds, np.arange(upper_bounds[-1] + 2)).take(
        values, mode="clip"
    )
