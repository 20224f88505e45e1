"""A linear-chain conditional random field (Lafferty et al., 2001) over batches of sequences.

Sequences are concatenated into flat arrays, and each timestep is vectorized across the batch.
Label 0 means "outside" and is also the implicit start and end state of every sequence.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from quayhouse.llm.arrays import lengths_to_offsets, ranges, find_true_runs

_SEQUENCES_PER_UPDATE = 128


@dataclass(frozen=True)
class Crf:
    """A CRF with emission weights per (feature, label) and transition weights per label pair."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        shape: tuple[int, int],
        epochs: int = 5,
        learning_rate: float = 1.0,
        margin: float = 3.0,
    ) -> "Crf":
        """Train a model by maximizing the likelihood of ``labels`` with AdaGrad.

        ``shape`` is (number of features, number of labels). ``features`` has one row per template
        and one column per position. At "outside" positions, the true label must lead by ``margin``
        during training, which reduces false positives.
        """
        model = cls(
            np.zeros(shape, np.float32), np.zeros((shape[1], shape[1]), np.float32)
        )
        params = (model.weights, model.transitions)
        squared_grad_sums = [np.ones(param.shape) for param in params]
        lengths = np.diff(offsets)
        rng = np.random.default_rng(0)
        for _ in range(epochs):
            order = rng.permutation(np.flatnonzero(lengths))
            for start in range(0, len(order), _SEQUENCES_PER_UPDATE):
                batch = order[start : start + _SEQUENCES_PER_UPDATE]
                idx = ranges(offsets[batch], lengths[batch])
                batch_offsets = lengths_to_offsets(lengths[batch])
                grads = model.gradients(
                    features[:, idx], labels[idx], batch_offsets, margin
                )
                for param, squared_grad_sum, grad in zip(
                    params, squared_grad_sums, grads
                ):
                    squared_grad_sum += grad**2
                    param += learning_rate * grad / np.sqrt(squared_grad_sum)
        return model

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score of each label at each position."""
        return sum(self.weights.take(template, axis=0) for template in features)

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence.

        If the "outside" emission score leads by more than the two adjacent transitions can offset,
        every optimal path labels that position "outside". These positions split the sequences into
        independent spans. Running Viterbi only on those spans is exact, and cheap for plain prose.
        """
        emissions = self.emissions(features)
        transitions = self.transitions
        max_transition_gain = (transitions - transitions[:, :1]).max(axis=0) + (
            transitions - transitions[0]
        ).max(axis=1)
        is_ambiguous = np.zeros(len(emissions), bool)
        for label in range(1, len(max_transition_gain)):
            is_ambiguous |= (
                emissions[:, label] + max_transition_gain[label] >= emissions[:, 0]
            )
        starts, ends = find_true_runs(is_ambiguous, offsets)
        labels = np.zeros(len(emissions), np.int64)
        labels[is_ambiguous] = viterbi(
            emissions[is_ambiguous], transitions, lengths_to_offsets(ends - starts)
        )
        return labels

    def gradients(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        margin: float = 0.0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute observed minus expected feature and transition counts using forward-backward."""
        emissions = self.emissions(features).astype(np.float64)
        emissions[labels == 0, 0] -= margin
        exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        exp_transitions = np.exp(self.transitions, dtype=np.float64)
        targets = np.eye(len(exp_transitions))[labels]
        outside_one_hot = np.eye(len(exp_transitions))[0]
        first_idx = offsets[:-1]
        last_idx = offsets[1:] - 1
        timesteps = list(_iter_timestep_indices(offsets))

        def lag(rows: np.ndarray) -> np.ndarray:
            shifted = np.roll(rows, 1, axis=0)
            shifted[first_idx] = outside_one_hot
            return shifted

        forward = _normalize_rows(exp_emissions * exp_transitions[0])
        backward = np.tile(exp_transitions[:, 0], (len(labels), 1))
        for idx in timesteps:
            forward[idx] = _normalize_rows(
                forward[idx - 1] @ exp_transitions * exp_emissions[idx]
            )
        for idx in reversed(timesteps):
            backward[idx - 1] = _normalize_rows(
                backward[idx] * exp_emissions[idx] @ exp_transitions.T
            )

        errors = targets - _normalize_rows(forward * backward)
        prev_forward = lag(forward)
        weighted_backward = exp_emissions * backward
        weighted_backward /= (prev_forward @ exp_transitions * weighted_backward).sum(
            axis=1, keepdims=True
        )
        transition_grads = (
            lag(targets).T @ targets
            - prev_forward.T @ weighted_backward * exp_transitions
        )
        transition_grads[:, 0] += errors[last_idx].sum(axis=0)
        weight_grads = [
            np.bincount(
                features.ravel(), np.tile(error, len(features)), len(self.weights)
            )
            for error in errors.T
        ]
        return np.transpose(weight_grads), transition_grads


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring labels for non-empty sequences. Ties go to the smaller label."""
    scores = emissions.astype(np.float64)
    scores[offsets[:-1]] += transitions[0]
    timesteps = list(_iter_timestep_indices(offsets))
    for idx in timesteps:
        scores[idx] += (scores[idx - 1, :, None] + transitions).max(axis=1)
    labels = (scores + transitions[:, 0]).argmax(axis=1)
    for idx in reversed(timesteps):
        labels[idx - 1] = (scores[idx - 1] + transitions.T[labels[idx]]).argmax(axis=1)
    return labels


def _iter_timestep_indices(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the flat indices of each timestep after the first, skipping finished sequences."""
    idx, ends = offsets[:-1] + 1, offsets[1:]
    while (in_bounds := idx < ends).any():
        yield idx[in_bounds]
        idx, ends = idx[in_bounds] + 1, ends[in_bounds]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
