"""Toxicity scoring with logistic regression trained by FTRL-proximal (McMahan et al., 2013).

Each text is a bag of hashed words, word stems, n-grams and skip-grams. Counts saturate quickly and
are not length-normalized, so an insult carries the same weight in long and short texts. Features
are scaled by their log-count ratio (Wang and Manning, 2012), so a few hundred labels are enough to
separate insults from words that merely co-occur with them. The hash space is far too large for a
dense vector, but its size keeps long non-toxic texts from colliding with toxic features. L1
regularization leaves a few hundred nonzero weights per shard, and only those are broadcast.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from quayhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    hash_spans,
    mix64,
    parent_indices,
    run_start_mask,
    find_true_runs,
)
from quayhouse.llm.corpus import bounded_sample
from quayhouse.llm.tasks import map_texts, slices
from quayhouse.storage import materialize

THRESHOLD = 0.7

# Word offsets relative to a phrase's first word: a bigram, a trigram and two skip-grams.
_PHRASE_OFFSETS = ((1,), (1, 2), (2,), (3,))
_STEM_BYTES = (4, 5, 6, 7)
# A feature is a 44-bit hash whose lowest bit flags a phrase; the top 20 bits hold the text index.
_FEATURE_BITS = 44
_FEATURE_MASK = np.uint64(2**_FEATURE_BITS - 1)
_BIAS = np.uint64(0)
# Scale up the bias so that regularization has little effect on it.
_BIAS_SCALE = 6.0
# Downweight phrases so that regularization favors an equally predictive single word.
_PHRASE_SCALE = 0.5
# Downweight non-toxic features so that padding with benign text does not mask an insult.
_NON_TOXIC_SCALE = 0.4
# Pseudocount added per feature and class, which shrinks the log ratios of rare features.
_SMOOTHING = 8
_SATURATING_COUNT = 4
_FILTER_SIZE = 2**18
_SHARD_ROWS = 100_000
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the toxicity model.

    At most ``max_examples`` labelled documents are sampled by id hash and partitioned into shards
    of about ``shard_bytes`` of text. Each shard runs FTRL for ``epochs`` passes in its own task,
    and the resulting weights are averaged. The per-coordinate learning rate is
    ``alpha / (beta + sqrt(sum of squared gradients))``, and ``l1`` is the penalty per epoch.
    """

    max_examples: int = 40_000
    shard_bytes: int = 8 * 2**20
    epochs: int = 6
    alpha: float = 0.4
    beta: float = 1.0
    l1: float = 0.3
    l2: float = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: sorted feature hashes and their nonzero weights."""

    features: np.ndarray
    weights: np.ndarray


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to the ``text`` of ``docs`` and the 0/1 column ``toxic`` of ``labels``.

    ``doc_id`` is the join key and is not used as a feature. Null ids and labels are ignored,
    conflicting labels resolve to toxic, and null text is treated as empty. With no labelled
    documents, the model has no weights and scores every text 0.5.
    """
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("boolean").cast("int")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = bounded_sample(doc_labels, xxhash64("doc_id"), config.max_examples)
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    examples = texts.join(broadcast(sampled_labels), "doc_id").select(
        xxhash64("doc_id", "text").alias("turn"),
        octet_length("text").alias("bytes"),
        "text",
        "toxic",
    )
    examples = materialize(examples.distinct(), "toxicity-examples")
    num_examples, total_bytes = examples.agg(F.count("*"), F.sum("bytes")).first()
    if not num_examples:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0))
    num_shards = math.ceil(
        max(total_bytes / config.shard_bytes, num_examples / _SHARD_ROWS)
    )

    def fit(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("turn").combine_chunks().to_batches()[0]
        features, weights = _fit_shard(shard["text"], shard["toxic"].to_numpy(), config)
        shard_fraction = shard.num_rows / num_examples
        return pa.table(
            {"feature": features.view(np.int64), "weight": weights * shard_fraction}
        )

    averaged_weights = (
        examples.groupBy(pmod("turn", lit(num_shards)))
        .applyInArrow(fit, "feature long, weight double")
        .groupBy("feature")
        .agg(F.round(F.sum("weight"), 9).alias("weight"))
        .toArrow()
        .sort_by("feature")
    )
    features = averaged_weights["feature"].to_numpy().view(np.uint64)
    return ToxicityModel(features, averaged_weights["weight"].to_numpy())


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    Each ``text`` is scored in full and independently, without a shuffle, so identical texts get
    the same score and duplicate rows are kept. Null or empty text is scored on the bias alone.
    Existing ``score`` and ``predicted`` columns are overwritten; other columns pass through.
    """
    scored_df = docs.withColumn("score", _score_column(docs, model))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out rows that ``score_toxicity`` predicts to be toxic, leaving the rest unchanged."""
    return docs.filter(_score_column(docs, model) < threshold)


def _score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    may_have_weight = np.zeros(_FILTER_SIZE, bool)
    may_have_weight[model.features % _FILTER_SIZE] = True
    sc = docs.sparkSession.sparkContext
    model_broadcast = sc.broadcast((model.features, model.weights, may_have_weight))
    return map_texts(
        "text",
        lambda texts: pa.array(_score_texts(texts, *model_broadcast.value)),
        "double",
    )


def _extract_feature_occurrences(texts: pa.Array) -> np.ndarray:
    """Return every feature occurrence, with its text index packed into the high bits."""
    cleaned_texts = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pN\pM]", " ")
    data, offsets = flatten_bytes(pc.utf8_lower(cleaned_texts))
    starts, ends = find_true_runs(_IS_WORD_BYTE.take(data), offsets)
    text_bits = np.arange(len(texts), dtype=np.uint64) << _FEATURE_BITS
    word_text_bits = text_bits[parent_indices(np.searchsorted(starts, offsets))]

    def to_features(hashes: np.ndarray) -> np.ndarray:
        return mix64(hashes) & (_FEATURE_MASK - 1)

    word_hashes = hash_spans(data, starts, ends)
    occurrences = [text_bits | _BIAS, word_text_bits | to_features(word_hashes)]
    for length in _STEM_BYTES:
        word_idx = np.flatnonzero(ends - starts >= length)
        stem_hashes = hash_spans(data, starts[word_idx], starts[word_idx] + length)
        occurrences.append(word_text_bits[word_idx] | to_features(~stem_hashes))
    for distances in _PHRASE_OFFSETS:
        count = max(len(word_hashes) - distances[-1], 0)
        phrase_hashes = word_hashes[:count]
        for distance in distances:
            phrase_hashes = (phrase_hashes + distance) * GOLDEN_RATIO_64 + word_hashes[
                distance : distance + count
            ]
        in_same_text = word_text_bits[:count] == word_text_bits[distances[-1] :]
        occurrences.append(
            (word_text_bits[:count] | to_features(phrase_hashes) | 1)[in_same_text]
        )
    return np.concatenate(occurrences)


def _build_feature_bags(
    occurrences: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct (text index, feature) pairs, sorted by text, and their term weights."""
    sorted_keys = np.sort(occurrences)
    run_starts = np.flatnonzero(run_start_mask(sorted_keys))
    counts = np.diff(run_starts, append=len(sorted_keys)).clip(max=_SATURATING_COUNT)
    distinct_keys = sorted_keys[run_starts]
    values = np.sqrt(counts).astype(np.float16)
    return (
        (distinct_keys >> _FEATURE_BITS).astype(np.int32),
        distinct_keys & _FEATURE_MASK,
        values,
    )


def _compute_feature_scales(
    features: np.ndarray, rows: list[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Compute scales from the squared log ratio of toxic to non-toxic document frequency."""
    doc_counts = np.zeros((2, len(features)))
    for idx, label in zip(rows, labels):
        doc_counts[label, idx] += 1
    balanced_counts = (
        doc_counts * len(rows) / np.bincount(labels, minlength=2).clip(min=1)[:, None]
    )
    log_ratio = np.log(
        (balanced_counts[1] + _SMOOTHING) / (balanced_counts[0] + _SMOOTHING)
    )
    scales = log_ratio**2 * np.where(log_ratio < 0, _NON_TOXIC_SCALE, 1.0)
    scales[features & 1 == 1] *= _PHRASE_SCALE
    scales[features == _BIAS] = _BIAS_SCALE
    return scales


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _score_texts(
    texts: pa.Array,
    features: np.ndarray,
    weights: np.ndarray,
    may_have_weight: np.ndarray,
) -> np.ndarray:
    occurrences = _extract_feature_occurrences(texts)
    passes_filter = may_have_weight.take(
        (occurrences & (_FILTER_SIZE - 1)).view(np.int64)
    )
    text_idx, text_features, values = _build_feature_bags(occurrences[passes_filter])
    idx = np.searchsorted(features, text_features).clip(max=len(features) - 1)
    terms = np.where(features[idx] == text_features, weights[idx] * values, 0.0)
    return _sigmoid(np.bincount(text_idx, terms, len(texts)))


def _build_design_matrix(
    texts: pa.Array,
) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Return the vocabulary and each text's sparse feature indices and values.

    The vocabulary contains the bias and every feature that occurs in at least two texts.
    """
    rows, row_values = [], []
    for chunk in slices(texts):
        text_idx, features, values = _build_feature_bags(
            _extract_feature_occurrences(chunk)
        )
        boundaries = np.searchsorted(text_idx, np.arange(1, len(chunk)))
        rows += np.split(features, boundaries)
        row_values += np.split(values, boundaries)
    vocabulary = np.union1d(_find_duplicate_values(np.concatenate(rows)), [_BIAS])
    for i, row in enumerate(rows):
        idx = (
            np.searchsorted(vocabulary, row)
            .clip(max=len(vocabulary) - 1)
            .astype(np.int32)
        )
        in_vocabulary = vocabulary[idx] == row
        rows[i], row_values[i] = idx[in_vocabulary], row_values[i][in_vocabulary]
    return vocabulary, rows, row_values


def _find_duplicate_values(values: np.ndarray) -> np.ndarray:
    """Return the distinct values that occur more than once. Sorts ``values`` in place."""
    values.sort()
    is_duplicate = values[1:] == values[:-1]
    return values[1:][is_duplicate & run_start_mask(is_duplicate)]


def _fit_shard(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Run FTRL-proximal on one shard and return its features and weights, omitting zero weights."""
    features, rows, row_values = _build_design_matrix(texts)
    scales = _compute_feature_scales(features, rows, labels)
    adjusted_gradients, squared_gradients = np.zeros((2, len(features)))

    def compute_weights(idx: np.ndarray | slice, l1: float) -> np.ndarray:
        z = adjusted_gradients[idx]
        inverse_rate = (config.beta + np.sqrt(squared_gradients[idx])) / config.alpha
        return (z.clip(-l1, l1) - z) / (inverse_rate + config.l2)

    l1 = config.l1 * config.epochs
    for _ in range(config.epochs):
        for feature_idx, raw_values, label in zip(rows, row_values, labels):
            idx = feature_idx.astype(np.intp)
            weights = compute_weights(idx, l1)
            old_sum_sq = squared_gradients[idx]
            values = scales[idx] * raw_values
            gradient = (_sigmoid(weights @ values) - label) * values
            squared_gradients[idx] = new_sum_sq = old_sum_sq + gradient**2
            sigma = (np.sqrt(new_sum_sq) - np.sqrt(old_sum_sq)) / config.alpha
            adjusted_gradients[idx] += gradient - sigma * weights
    weights = compute_weights(slice(None), l1) * scales
    return features[weights != 0], weights[weights != 0]
