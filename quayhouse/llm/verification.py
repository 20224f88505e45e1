"""Sequential Bayesian verification of MinHash candidates (Satuluri and Parthasarathy, 2012).

Signatures are compared one batch of hashes at a time. After each batch, a pair is pruned if the
posterior probability that its similarity meets the threshold falls below the configured miss
probability. Most candidates are pruned after one batch; the rest are verified on their shingles.

The unit of work is a tile: a bounded batch of documents with the columns ``component``, ``side``,
``band``, ``n_shingles`` and ``signature``. Rows on side -1 are compared with rows on side 1, and
rows on side 0 with each other. A pair is skipped if it is already in the same connected component,
or if it matches in a band before ``band``, since that band has its own tile.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from quayhouse.llm.arrays import GOLDEN_RATIO_64, flatten_bytes
from quayhouse.llm.shingles import COLLISION_PROBABILITY, SIGNATURE_LENGTH, shingle_sets
from quayhouse.llm.tasks import slices

HASHES_PER_BATCH = 32

_GRID_POINTS = 4_000


@dataclass(frozen=True)
class JaccardVerifier:
    """Finds document pairs with a Jaccard similarity of at least ``percent / 100``.

    ``band_miss`` bounds the probability that a pair exactly at the threshold shares no LSH band,
    and ``prune_miss`` is the posterior below which a candidate is pruned. False negatives are far
    less likely above the threshold, and pairs below it are never linked.
    """

    percent: int = 80
    shingle_words: int = 5
    band_miss: float = 5e-4
    prune_miss: float = 1e-5

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and shingle_words at least 1"
            )

    @cached_property
    def band_rows(self) -> int:
        """The largest band width allowed by ``band_miss``, which minimizes false positives."""
        widths = np.arange(1, HASHES_PER_BATCH + 1)
        miss_probs = (1 - (self.percent / 100) ** widths) ** (
            SIGNATURE_LENGTH // widths
        )
        return int(widths[miss_probs <= self.band_miss].max(initial=1))

    @property
    def bands(self) -> int:
        """The number of LSH bands per signature."""
        return SIGNATURE_LENGTH // self.band_rows

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum cumulative hash matches required after each batch, under a uniform prior."""
        similarity = (np.arange(_GRID_POINTS) + 0.5) / _GRID_POINTS
        match_prob = similarity + (1 - similarity) * COLLISION_PROBABILITY
        meets_threshold = similarity + 1 / _GRID_POINTS >= self.percent / 100
        min_matches = []
        for num_hashes in range(
            HASHES_PER_BATCH, SIGNATURE_LENGTH + 1, HASHES_PER_BATCH
        ):
            matches = np.arange(num_hashes + 1)[:, None]
            likelihood = np.exp(
                matches * np.log(match_prob)
                + (num_hashes - matches) * np.log1p(-match_prob)
            )
            posterior = likelihood[:, meets_threshold].sum(axis=1) / likelihood.sum(
                axis=1
            )
            min_matches.append(int(np.argmax(posterior >= self.prune_miss)))
        return min_matches

    def survivors(self, tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return row index pairs that pass the size and signature filters, sorted by first row."""
        side, component, size = (
            tile[c].to_numpy() for c in ("side", "component", "n_shingles")
        )
        signatures = flatten_bytes(tile["signature"])[0].reshape(-1, SIGNATURE_LENGTH)
        left = np.flatnonzero(side <= 0)
        right = np.flatnonzero(side >= 0)

        compare_components = np.not_equal if side.any() else np.less
        is_candidate = compare_components(component[left, None], component[right])
        is_candidate &= 100 * size[left, None] >= self.percent * size[right]
        is_candidate &= 100 * size[right] >= self.percent * size[left, None]
        if band := tile["band"][0].as_py():
            earlier_bands = signatures[:, : band * self.band_rows].reshape(
                -1, band, self.band_rows
            )
            band_keys = earlier_bands @ np.cumprod(
                np.full(self.band_rows, GOLDEN_RATIO_64)
            )
            is_candidate &= (band_keys[left, None] != band_keys[right]).all(axis=2)

        rows, columns = np.nonzero(is_candidate)
        first = left[rows]
        second = right[columns]
        matches = np.zeros(len(rows), np.uint64)
        batches = signatures.reshape(len(side), -1, HASHES_PER_BATCH)
        for batch_idx, min_matches in enumerate(self.least_matches):
            if not len(first):
                break
            is_equal = batches[first, batch_idx] == batches[second, batch_idx]
            matches += np.bitwise_count(is_equal.view(np.uint64)).sum(axis=1)
            keep_mask = matches >= min_matches
            first = first[keep_mask]
            second = second[keep_mask]
            matches = matches[keep_mask]
        return first, second

    def suspects(self, tile: pa.RecordBatch) -> list[np.ndarray]:
        """Return ``tile``, ``node``, ``component``, ``side`` and ``band`` for candidate rows.

        A row is a candidate if it belongs to at least one pair returned by ``survivors``.
        """
        rows = np.union1d(*self.survivors(tile))
        return [
            tile[c].to_numpy()[rows]
            for c in ("tile", "node", "component", "side", "band")
        ]

    def links(self, tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return edges between components that connect all verified pairs in a tile.

        The tile must also have a ``text`` column. Pairs that are already transitively connected
        are skipped, so a tile of mutual near-duplicates takes one comparison and one edge per row.
        """
        first, second = self.survivors(tile)
        old_labels = tile["component"].to_numpy()
        new_labels = old_labels.copy()
        sets = self._sets(tile["text"]) if len(first) else []
        rows, starts = np.unique(first, return_index=True)
        for row, candidates in zip(rows, np.split(second, starts[1:])):
            candidates = candidates[new_labels[candidates] != new_labels[row]]
            similar_rows = [
                other
                for other in candidates
                if self._are_similar(sets[row], sets[other])
            ]
            if similar_rows:
                new_labels[np.isin(new_labels, new_labels[similar_rows])] = new_labels[
                    row
                ]
        return (
            old_labels[old_labels != new_labels],
            new_labels[old_labels != new_labels],
        )

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        batches = (shingle_sets(chunk, self.shingle_words) for chunk in slices(texts))
        return [
            hashes
            for shingles, offsets in batches
            for hashes in np.split(shingles, offsets[1:-1])
        ]

    def _are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        combined = np.concatenate([left, right])
        combined.sort()
        intersection_size = np.count_nonzero(combined[1:] == combined[:-1])
        return 100 * intersection_size >= self.percent * (
            len(combined) - intersection_size
        )
