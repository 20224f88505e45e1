"""NumPy helpers for ragged arrays, used to process a batch of texts as one flat array."""

import numpy as np
import pyarrow as pa

# The two multipliers of the SplitMix64 finalizer, and 2**64 divided by the golden ratio.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and value offsets for a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_padded_matrix(vectors: pa.Array, dtype: type, min_width: int = 0) -> np.ndarray:
    """Stack lists without nulls as rows, zero-padded to the longest, or ``min_width`` if larger."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def find_true_runs(mask: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of maximal true runs in ``mask``, split at ``cuts``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[cuts] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, read in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_spans = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_spans] - 1) // 8
    block_indices = ranges(1, extra_block_counts)
    span_indices = np.repeat(long_spans, extra_block_counts)
    block_starts = starts[span_indices] + 8 * block_indices
    block_hashes = mix64(
        uint64_view[block_starts]
        & _LOW_BYTE_MASKS[np.minimum(ends[span_indices] - block_starts, 8)]
    )
    np.add.at(hashes, span_indices, mix64(block_hashes + block_indices.view(np.uint64)))
    return hashes + lengths.view(np.uint64) * GOLDEN_RATIO_64
