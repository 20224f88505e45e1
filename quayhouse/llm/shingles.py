"""Word shingle sets and MinHash signatures, computed over batches of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    hash_spans,
    mix64,
    lengths_to_offsets,
    parent_indices,
    ranges,
    run_start_mask,
    find_true_runs,
)

SIGNATURE_LENGTH = 256
COLLISION_PROBABILITY = 1 / 256
"""Probability that different minima collide, since a signature stores one byte of each."""

SKETCH_TYPE = "n_shingles long, fingerprint binary, signature binary"

_PERMUTATIONS = (mix64(np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64)) | 1).astype(
    np.uint32
)


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, and the per-text offsets.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_size`` words produces one shingle, and a text with no words produces none.
    """
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    starts, ends = find_true_runs(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
    )
    word_counts = np.diff(np.searchsorted(starts, offsets))

    # Zero-pad each text so that a short text's shingle does not include words from the next one.
    padded_offsets = lengths_to_offsets(word_counts + shingle_size)
    word_hashes = np.zeros(padded_offsets[-1], np.uint64)
    word_hashes[ranges(padded_offsets[:-1], word_counts)] = hash_spans(
        data, starts, ends
    )
    rolling_hashes = np.zeros_like(word_hashes)
    for shift in range(shingle_size):
        rolling_hashes = rolling_hashes * GOLDEN_RATIO_64 + np.roll(word_hashes, -shift)

    counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    shingles = mix64(rolling_hashes[ranges(padded_offsets[:-1], counts)])
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_idx = np.flatnonzero(
        run_start_mask(shingles) | run_start_mask(parent_indices(offsets))
    )
    return shingles[distinct_idx], np.searchsorted(distinct_idx, offsets)


def sketch(texts: pa.Array, shingle_size: int) -> pa.StructArray:
    """Return the size, 128-bit fingerprint and MinHash signature of each text's shingle set."""
    shingles, offsets = shingle_sets(texts, shingle_size)
    sizes = np.diff(offsets)
    starts = offsets[:-1][sizes > 0]

    fingerprints = np.zeros((len(texts), 2), np.uint64)
    fingerprints[sizes > 0] = np.add.reduceat(
        [shingles, mix64(shingles)], starts, axis=1
    ).T

    hashes32 = shingles.astype(np.uint32)
    minima = np.array(
        [np.minimum.reduceat(hashes32 * factor, starts) for factor in _PERMUTATIONS]
    )
    signatures = np.zeros((len(texts), SIGNATURE_LENGTH), np.uint8)
    signatures[sizes > 0] = mix64(minima.T.astype(np.uint64)).astype(np.uint8)

    def as_binary(rows: np.ndarray) -> pa.Array:
        return pa.array([row.tobytes() for row in rows], pa.binary())

    return pa.StructArray.from_arrays(
        [pa.array(sizes), as_binary(fingerprints), as_binary(signatures)],
        ["n_shingles", "fingerprint", "signature"],
    )
