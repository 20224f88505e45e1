"""Test language identification on synthetic languages and held-out documents."""

import random

import numpy as np
import pytest

from quayhouse.llm import language, queries
from tests.llm.corpus import documents, make_df, words
from tests.support import read_input_rows, tuples

VOCABULARIES = {lang: words(random.Random(lang), 150) for lang in ("aa", "bb", "cc")}
LABELLED_SCHEMA = "text string, lang string"


def generate_text(lang, n_words, seed=0):
    return " ".join(random.Random(seed).choices(VOCABULARIES[lang], k=n_words))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(lang, 60, seed), lang)
        for lang in VOCABULARIES
        for seed in range(1, 30)
    ]
    edge_case_rows = [
        (None, "dd"),
        ("", "dd"),
        (generate_text("aa", 60), None),
        *[rows[0]] * 500,
    ]
    return make_df(spark, rows + edge_case_rows, LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def dictionaries(labelled):
    return language.train_dictionaries(labelled)


def test_training_ignores_duplicates_and_row_order(labelled, dictionaries):
    assert list(dictionaries) == list(VOCABULARIES)
    assert (
        language.train_dictionaries(labelled.distinct().repartition(3)) == dictionaries
    )
    with pytest.raises(ValueError, match="more than 2"):
        language.train_dictionaries(labelled, max_languages=2)


def test_scores_full_text_and_rejects_low_margin_predictions(spark, dictionaries):
    cases = {
        generate_text("bb", 3): "bb",
        generate_text("cc", 40).upper().replace(" ", "!! "): "cc",
        f"{generate_text('aa', 10_000)} {generate_text('bb', 90_000)}": "bb",
        " ".join(words(random.Random(9), 300)): "und",
        "漢字": "und",
    }
    docs_df = documents(spark, cases).selectExpr(
        "*", "'aa' AS lang", "1 AS language", "2 AS margin"
    )
    predictions = (
        language.identify_language(docs_df, dictionaries).orderBy("doc_id").collect()
    )
    assert [row.language for row in predictions] == list(cases.values())
    assert all(
        row.best_language in dictionaries and 0 < row.score <= 1 for row in predictions
    )
    assert (predictions[-1].best_language, predictions[-1].score) == (
        "aa",
        pytest.approx(1 / 3),
    )


def test_language_is_undetermined_without_letters_or_dictionaries(spark, dictionaries):
    def predict(texts, lang_dictionaries):
        predictions_df = language.identify_language(
            documents(spark, texts), lang_dictionaries
        )
        return tuples(predictions_df, "best_language", "language", "score")

    assert predict([None, "", "12 + 3 🙂"], dictionaries) == [("und", "und", 0.0)] * 3
    empty_dictionaries = language.train_dictionaries(
        make_df(spark, [], LABELLED_SCHEMA)
    )
    assert predict(["words"], empty_dictionaries) == [("und", "und", 0.0)]
    assert predict([], dictionaries) == []


def test_accuracy_on_held_out_documents(spark, larger_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_input_rows(larger_dir, "documents")
    }
    predictions_df = queries.document_languages(spark, larger_dir).filter("held_out")
    is_correct = [
        labels[doc_id] == lang
        for doc_id, lang in tuples(predictions_df, "doc_id", "lang_pred")
    ]
    assert np.mean(is_correct) > 0.98
