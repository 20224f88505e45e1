"""Tests for the toxicity model on synthetic texts with invented insults, and on held-out labels."""

import random
import zlib

import numpy as np
import pytest

from quayhouse.llm import queries, toxicity
from quayhouse.sources.datasets import read_dataset
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_df, words
from tests.support import read_input_rows, tuples

LABELS_SCHEMA = "doc_id long, toxic int"


def generate_labelled_texts(seed, count):
    """Generate texts and labels, with one toxic unigram and one order-sensitive toxic skip-gram."""
    rng = random.Random(seed)
    vocabulary = words(random.Random(0), 500)
    templates = [
        ("Grubnik!", 1),
        ("you {} toad", 1),
        ("toad {} you", 0),
        ("{}", 0),
        ("{}", 0),
    ]
    rows = []
    for template, label in rng.choices(templates, k=count):
        tokens = rng.choices(vocabulary, k=rng.randint(3, 60))
        tokens.insert(
            rng.randrange(len(tokens)), template.format(rng.choice(vocabulary))
        )
        rows.append((" ".join(tokens), label))
    return list(zip(*rows, strict=True))


@pytest.fixture(scope="module")
def training_data(spark):
    texts, labels = generate_labelled_texts(1, 1500)
    edge_cases = [
        (None, 1),
        (len(texts), None),
        (len(texts) + 1, 0),
        (10**9, 1),
        (0, labels[0]),
    ]
    docs = documents(spark, [*texts, "unlabelled", None])
    return docs, make_df(spark, [*enumerate(labels), *edge_cases], LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(training_data):
    return toxicity.train_toxicity(
        *training_data, toxicity.TrainingConfig(shard_bytes=150_000)
    )


def test_learns_unigrams_and_skip_grams_with_sparse_weights(spark, model):
    texts, labels = generate_labelled_texts(2, 400)
    actual = tuples(
        toxicity.score_toxicity(documents(spark, texts), model), "doc_id", "predicted"
    )
    assert (
        np.mean([predicted == labels[doc_id] for doc_id, predicted in actual]) >= 0.99
    )
    assert 0 < len(model.weights) < 300


def test_training_is_invariant_to_partitioning_and_duplicates(training_data, model):
    docs, labels = training_data
    config = toxicity.TrainingConfig(shard_bytes=150_000)
    retrained = toxicity.train_toxicity(docs.union(docs).repartition(5), labels, config)
    assert np.array_equal(retrained.features, model.features)
    assert retrained.weights == pytest.approx(model.weights)


def test_scores_edge_cases_and_long_texts_without_truncation(spark, model):
    texts = [*EDGE_CASE_TEXTS, "calm words " * 50_000 + "“GRUBNIK”"]
    docs = documents(spark, texts).selectExpr(
        "*", "'own' AS score", "'own' AS predicted"
    )
    scores = [
        s for _, s in tuples(toxicity.score_toxicity(docs, model), "doc_id", "score")
    ]
    assert scores[0] == scores[1] and all(0 <= score < 0.5 for score in scores[:-1])
    assert scores[-1] > toxicity.THRESHOLD
    assert tuples(toxicity.drop_toxic(docs, model)) == tuples(docs)[:-1]


def test_model_trained_without_labels_predicts_non_toxic(spark):
    docs = documents(spark, ["anything"])
    model = toxicity.train_toxicity(docs, make_df(spark, [], LABELS_SCHEMA))
    assert tuples(toxicity.score_toxicity(docs, model), "score", "predicted") == [
        (0.5, 0)
    ]
    assert toxicity.score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_one_class_always_predicts_it(spark, label):
    docs = documents(spark, ["one text", "another text", "a third", None, "unlabelled"])
    model = toxicity.train_toxicity(
        docs, make_df(spark, [(i, label) for i in range(4)], LABELS_SCHEMA)
    )
    assert set(tuples(toxicity.score_toxicity(docs, model), "predicted")) == {(label,)}


def test_score_saturates_with_repeated_insults(spark, model):
    texts = ["grubnik a b c d " * repeats for repeats in (1, 2, 6, 600)]
    scored_df = toxicity.score_toxicity(documents(spark, texts), model)
    score_1x, score_2x, score_6x, score_600x = (
        s for _, s in tuples(scored_df, "doc_id", "score")
    )
    assert score_1x < score_2x and score_6x == score_600x


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    def flip_held_out(row):
        is_held_out = zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1
        return row["doc_id"], 1 - row["toxic"] if is_held_out else row["toxic"]

    labels = make_df(
        spark, map(flip_held_out, read_input_rows(sample_dir, "labels")), LABELS_SCHEMA
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    read_dataset(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    before, after = (
        queries.toxicity_scores(spark, path) for path in (sample_dir, str(tmp_path))
    )
    assert tuples(before) == tuples(after)


def test_held_out_auc_recall_and_false_positive_rate(spark, larger_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_input_rows(larger_dir, "labels")
    }
    rows = tuples(
        queries.toxicity_scores(spark, larger_dir), "doc_id", "held_out", "score"
    )
    assert all(held_out == (zlib.crc32(b"%d" % i) % 3 == 1) for i, held_out, _ in rows)
    neg, pos = (
        [s for i, held_out, s in rows if held_out and labels.get(i) == y]
        for y in (0, 1)
    )
    assert np.mean(np.greater.outer(pos, neg)) >= 0.85
    assert np.mean(np.array(pos) >= toxicity.THRESHOLD) >= 0.5
    assert np.mean(np.array(neg) >= toxicity.THRESHOLD) <= 0.02
