"""Byte-pair encoding (BPE) by dynamic programming over prefixes.

A token sequence is the encoding of its bytes if and only if every adjacent pair is the encoding of
its own bytes (Berglund and van der Merwe, 2023). Among the tokens ending at a given byte, exactly
one therefore forms a valid pair with the last token of the preceding prefix. Storing that token at
each position gives the encoding of every prefix, and appending bytes never changes earlier entries.
"""

import base64
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa

from quayhouse.llm.arrays import flatten_bytes, ranges

_NONE = -1
_NO_LIMIT = 2**31
# Use the vectorized path while at least this many pieces remain, then process them one by one.
_MIN_LOCKSTEP_BATCH_SIZE = 48
_PAIR_CACHE_SIZE = 2**16


class Vocabulary:
    """BPE tokens indexed by rank, with lookup tables for the dynamic programming encoder.

    Ranks are both token ids and merge order. All 256 bytes must be tokens, and a merged token must
    rank after any merged tokens it is built from, as in any trained vocabulary.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        size = max(ranks.values()) + 1
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [token_by_rank.get(rank) for rank in range(size)], pa.binary()
        )
        self.lengths = np.array(
            [len(token_by_rank.get(rank, b"")) for rank in range(size)]
        )

        merges = {
            rank: _find_last_merge(token, ranks)
            for token, rank in ranks.items()
            if token[1:]
        }
        merged_ids = np.array([rank for rank, pair in merges.items() if pair], np.int64)
        self.unmergeable = np.array(
            [r for r, pair in merges.items() if not pair], np.int64
        )
        self._left, self._right, self._born = np.full((3, size), _NONE)
        self._left[merged_ids], self._right[merged_ids] = np.reshape(
            [merges[r] for r in merged_ids], (-1, 2)
        ).T
        self._born[merged_ids] = merged_ids
        if (
            np.maximum(
                self._born[self._left[merged_ids]], self._born[self._right[merged_ids]]
            )
            > merged_ids
        ).any():
            raise ValueError(
                "A token ranks before one of the tokens that it is merged from"
            )
        self._merges = pd.Index(self._left[merged_ids] << 32 | self._right[merged_ids])
        self._merged = np.append(merged_ids, _NO_LIMIT)
        self._index_suffixes(
            {t: r for t, r in ranks.items() if len(t) == 1 or merges.get(r)}
        )

    @classmethod
    def parse(cls, lines: Sequence[str]) -> "Vocabulary":
        """Parse the lines of a ``.tiktoken`` file, each a Base64 token, a space and its rank."""
        entries = [line.split() for line in lines if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def last_tokens(self, pieces: pa.Array) -> np.ndarray:
        """Return the last token of the prefix ending at each byte of each piece."""
        data, offsets = flatten_bytes(pieces)
        starts, ends = offsets[:-1], offsets[1:]
        last_ids = self._longest_tokens(data, ranges(0, ends - starts))
        byte_offset = 1
        while (
            np.count_nonzero(is_active := starts + byte_offset < ends)
            >= _MIN_LOCKSTEP_BATCH_SIZE
        ):
            starts, ends = starts[is_active], ends[is_active]
            self._settle_together(last_ids, starts + byte_offset, byte_offset)
            byte_offset += 1
        is_valid_pair = lru_cache(_PAIR_CACHE_SIZE)(self._is_valid_pair)
        for start, end in zip(starts[is_active], ends[is_active]):
            self._settle_in_turn(last_ids[start:end], byte_offset, is_valid_pair)
        return last_ids

    def extended(self, piece: bytes, prefix_last_ids: np.ndarray) -> np.ndarray:
        """Compute ``last_tokens`` for one piece, reusing the result for a prefix of it."""
        last_ids = self._longest_tokens(
            np.frombuffer(piece, np.uint8), np.arange(len(piece))
        )
        last_ids[: len(prefix_last_ids)] = prefix_last_ids
        self._settle_in_turn(
            last_ids,
            len(prefix_last_ids),
            lru_cache(_PAIR_CACHE_SIZE)(self._is_valid_pair),
        )
        return last_ids

    def token_ends(self, last_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte positions where tokens end, backtracking from each piece's last byte."""
        is_end = np.zeros(len(last_ids), bool)
        starts, positions = offsets[:-1], offsets[1:] - 1
        while (
            np.count_nonzero(is_active := positions >= starts)
            >= _MIN_LOCKSTEP_BATCH_SIZE
        ):
            starts = starts[is_active]
            positions = positions[is_active]
            is_end[positions] = True
            positions = positions - self.lengths[last_ids[positions]]
        for start, pos in zip(starts[is_active], positions[is_active]):
            while pos >= start:
                is_end[pos] = True
                pos -= self.lengths[last_ids[pos]]
        return np.flatnonzero(is_end)

    def _index_suffixes(self, ranks: dict[bytes, int]) -> None:
        """Build a trie of reversed tokens and link each token to its longest proper suffix token."""
        suffixes = sorted(
            {token[i:] for token in ranks for i in range(len(token))}, key=len
        )
        suffixes[:256] = [bytes([byte]) for byte in range(256)]
        nodes = {suffix: node for node, suffix in enumerate(suffixes)}
        longest_match = {b"": _NONE}
        for suffix in suffixes:
            longest_match[suffix] = ranks.get(suffix, longest_match[suffix[1:]])
        self._edges = pd.Index([nodes.get(s[1:], _NONE) * 256 + s[0] for s in suffixes])
        self._longest_at = np.array([longest_match[suffix] for suffix in suffixes])
        self._shorter = np.full(len(self.tokens), _NONE)
        self._shorter[list(ranks.values())] = [
            longest_match[token[1:]] for token in ranks
        ]

    def _longest_tokens(self, data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
        """Return the longest token ending at each byte, given each byte's offset in its piece."""
        positions = np.arange(len(data))
        nodes = data.astype(np.int64)
        lookback = 1
        deepest_nodes = nodes.copy()
        while len(positions):
            nodes = self._edges.get_indexer(nodes * 256 + data[positions - lookback])
            matched_idx = np.flatnonzero(
                (nodes >= 0) & (byte_offsets[positions] >= lookback)
            )
            positions = positions[matched_idx]
            nodes = nodes[matched_idx]
            lookback = lookback + 1
            deepest_nodes[positions] = nodes
        return self._longest_at[deepest_nodes]

    def _settle_together(
        self, last_ids: np.ndarray, positions: np.ndarray, byte_offset: int
    ) -> None:
        """Shorten each piece's token at ``byte_offset`` until it validly follows its predecessor."""
        while len(
            positions := positions[self.lengths[last_ids[positions]] <= byte_offset]
        ):
            candidates = last_ids[positions]
            pair_codes, unique_pairs = pd.factorize(
                last_ids[positions - self.lengths[candidates]] << 32 | candidates
            )
            is_invalid = ~self._are_valid_pairs(
                unique_pairs >> 32, unique_pairs & 0xFFFFFFFF
            )[pair_codes]
            positions = positions[is_invalid]
            last_ids[positions] = self._shorter[candidates[is_invalid]]

    def _settle_in_turn(
        self,
        last_ids: np.ndarray,
        start: int,
        is_valid_pair: Callable[[int, int], bool],
    ) -> None:
        """Apply the ``_settle_together`` logic to one piece, byte by byte from ``start``."""
        tokens, lengths, suffix_links = map(
            memoryview, (last_ids, self.lengths, self._shorter)
        )
        for pos in range(start, len(last_ids)):
            token = tokens[pos]
            while lengths[token] <= pos and not is_valid_pair(
                tokens[pos - lengths[token]], token
            ):
                token = suffix_links[token]
            tokens[pos] = token

    def _are_valid_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each token pair is the BPE encoding of its bytes.

        Merges next to the pair's boundary are undone, latest first. A pair is invalid if a merge
        across the boundary would have been applied earlier.
        """
        is_valid = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        rank_limit = _NO_LIMIT
        while len(pair_idx):
            crosses_boundary = (
                self._merged[self._merges.get_indexer(left << 32 | right)] < rank_limit
            )
            is_valid[pair_idx[crosses_boundary]] = False
            pending = np.flatnonzero(
                ~crosses_boundary
                & (np.maximum(self._born[left], self._born[right]) >= 0)
            )
            pair_idx = pair_idx[pending]
            left = left[pending]
            right = right[pending]
            # Equal-rank merges apply left to right, so a boundary merge precedes one on its right.
            left_is_later = self._born[left] > self._born[right]
            rank_limit = np.where(left_is_later, left, right + 1)
            left = np.where(left_is_later, self._right[left], left)
            right = np.where(left_is_later, right, self._left[right])
        return is_valid

    def _is_valid_pair(self, left: int, right: int) -> bool:
        rank_limit = _NO_LIMIT
        while True:
            pair = left << 32 | right
            if (
                pair in self._merges
                and self._merged[self._merges.get_loc(pair)] < rank_limit
            ):
                return False
            if self._born[left] > self._born[right]:
                rank_limit, left = left, self._right[left]
            elif self._born[right] == _NONE:
                return True
            else:
                rank_limit, right = right + 1, self._left[right]


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int] | None:
    """Return the final pair that BPE merges to form ``token``, or None if it is unreachable."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, _NO_LIMIT) for left, right in zip(parts, parts[1:])
        ]
        if (min_rank := min(pair_ranks)) == _NO_LIMIT:
            return None
        pos = pair_ranks.index(min_rank)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return ranks[parts[0]], ranks[parts[1]]
