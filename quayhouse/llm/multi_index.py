"""An inverted multi-index over unit vectors (Babenko and Lempitsky, 2012).

Each half of a vector has its own codebook. A pair of codewords defines a cell, so two codebooks of
K codewords give K * K cells at the cost of 2 * K distance computations per vector.
"""

from dataclasses import dataclass, replace

import numpy as np

_LLOYD_ITERATIONS = 6
_CALIBRATION_PAIRS = 8192
_BRUTE_FORCE_ROWS = 2048
_DISTANCE_BATCH_SIZE = 2**21


def l2_normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length without overflow or underflow. Rows must be nonzero."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks and ``slack``, the extra distance to probe beyond a vector's nearest cell."""

    first: np.ndarray
    second: np.ndarray
    slack: float = 0.0

    @classmethod
    def fit(
        cls, sample: np.ndarray, words: int, threshold: float, recall: float
    ) -> "MultiIndex":
        """Fit the codebooks and calibrate the smallest slack that reaches the target ``recall``.

        The target must be met both on the sample's similar pairs, found by brute force, and on
        synthetic worst-case pairs whose cosine similarity is exactly ``threshold``.
        """
        rng = np.random.default_rng(0)
        halves = np.split(sample, [sample.shape[1] // 2], axis=1)
        index = cls(*(_fit_codebook(half, words, rng) for half in halves))

        subsample = sample[:_BRUTE_FORCE_ROWS]
        similar_pairs = np.argwhere(np.triu(subsample @ subsample.T >= threshold, 1))
        similar_pairs = rng.permutation(similar_pairs)[:_CALIBRATION_PAIRS]
        anchors = sample[rng.integers(len(sample), size=_CALIBRATION_PAIRS)]
        calibration_sets = [
            (anchors, _rotate_randomly(anchors, threshold, rng)),
            subsample[similar_pairs.T],
        ]
        min_slacks = [
            np.quantile(index._excess(*pairs), recall)
            for pairs in calibration_sets
            if len(pairs[0])
        ]
        return replace(index, slack=float(max(min_slacks)))

    def traverse(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and cell id of every probe. Nearest cells come first, in row order.

        This is the multi-sequence algorithm, vectorized across rows. Codewords are sorted by
        distance in each half. For each first-half codeword, a vector tracks the next second-half
        codeword, and it probes the nearest of those cells until all exceed the distance limit.
        """
        distances = self._distances(vectors)
        sorted_ids = [np.argsort(half, axis=1, kind="stable") for half in distances]
        first_dists, second_dists = (np.sort(half, axis=1) for half in distances)
        second_dists = np.pad(second_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        frontier = first_dists + second_dists[:, :1]
        cursors = np.zeros(first_dists.shape, np.int64)
        max_distance = frontier[:, 0] + self.slack

        rows = np.arange(len(vectors))
        first_rank = np.zeros(len(vectors), np.int64)
        probes = []
        while len(rows):
            second_rank = cursors[rows, first_rank]
            probes.append(
                [
                    rows,
                    sorted_ids[0][rows, first_rank] * len(self.second)
                    + sorted_ids[1][rows, second_rank],
                ]
            )
            cursors[rows, first_rank] += 1
            frontier[rows, first_rank] = (
                first_dists[rows, first_rank] + second_dists[rows, second_rank + 1]
            )
            first_rank = frontier[rows].argmin(axis=1)
            in_range = frontier[rows, first_rank] <= max_distance[rows]
            rows = rows[in_range]
            first_rank = first_rank[in_range]
        return tuple(np.hstack(probes))

    def _distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        halves = np.split(vectors, [self.first.shape[1]], axis=1)
        return list(map(_relative_distances, halves, (self.first, self.second)))

    def _excess(self, vectors: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
        """Return how much farther each vector is from its neighbour's cell than from its own."""
        rows = np.arange(len(vectors))
        halves = zip(self._distances(vectors), self._distances(neighbours))
        return sum(
            dists[rows, neighbour_dists.argmin(axis=1)] - dists.min(axis=1)
            for dists, neighbour_dists in halves
        )


def _relative_distances(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return squared distances to the codewords, omitting each point's constant squared norm."""
    return (words**2).sum(axis=1) - 2 * points @ words.T


def _fit_codebook(
    points: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    """Run k-means. K-means++ seeding avoids spending many centroids on near-duplicate points."""
    seeds = [points[0]]
    min_distance = ((points - points[0]) ** 2).sum(axis=1)
    while len(seeds) < num_centroids and min_distance.sum() > 0:
        seeds.append(
            points[rng.choice(len(points), p=min_distance / min_distance.sum())]
        )
        min_distance = np.minimum(min_distance, ((points - seeds[-1]) ** 2).sum(axis=1))
    centroids = np.array(seeds)
    batches = np.array_split(
        points, len(points) * len(centroids) // _DISTANCE_BATCH_SIZE + 1
    )
    for _ in range(_LLOYD_ITERATIONS):
        assignments = np.concatenate(
            [_relative_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        # Include each centroid in its own mean so that an empty cluster keeps its position.
        np.add.at(centroids, assignments, points)
        centroids /= np.bincount(assignments, minlength=len(centroids))[:, None] + 1
    return centroids


def _rotate_randomly(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each unit vector in a random direction to similarity ``cosine`` with the original."""
    if vectors.shape[1] == 1:
        return vectors
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal
