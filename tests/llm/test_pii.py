"""Tests for PII patterns, the CRF and redaction. All names, numbers and credentials are fake."""

import hashlib
import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayhouse.llm import pii, queries
from quayhouse.llm.crf import Crf
from quayhouse.llm.pii_examples import generate_synthetic_examples
from quayhouse.llm.pii_patterns import find_pattern_spans
from quayhouse.sources.datasets import read_dataset
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_df
from tests.support import read_input_rows, collect_rows, tuples

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [*"a@_. -0🙂", "b.c", "+1", "256", "1.2.3", "4111 1111", "1111"]


def passes(kind, match):
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    luhn_sum = sum(
        d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))
    )
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def reference_spans(text):
    matches = (
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [(kind, *match.span()) for kind, match in matches if passes(kind, match[0])]


def path_scores(crf, features):
    """Return the score of every possible label path for one sequence."""
    emissions = crf.emissions(features)
    transitions = crf.transitions
    return {
        path: emissions[range(len(path)), path].sum()
        + transitions[(0, *path), (*path, 0)].sum()
        for path in itertools.product(range(3), repeat=features.shape[1])
    }


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return read_dataset(spark, sample_dir, "documents")


@pytest.fixture(scope="module")
def tagger(sample):
    return pii.train_tagger(generate_synthetic_examples(sample))


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, "a@b.c", "4111111111111111"])).map("".join)
)
def test_pattern_spans_match_regex_reference(text):
    assert find_pattern_spans(pa.array([text])) == [reference_spans(text)]


@pytest.mark.parametrize("seed", range(20))
def test_decode_returns_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    crf = Crf(rng.normal([2, 0, 0], 3, (10, 3)), rng.normal(0, 1.5, (3, 3)))
    features = rng.integers(10, size=(2, 12))
    offsets = np.array([0, 5, 5, 6, 12])
    scores = [
        path_scores(crf, features[:, a:b])
        for a, b in itertools.pairwise(offsets)
        if a < b
    ]
    expected = [label for paths in scores for label in max(paths, key=paths.get)]
    assert crf.decode(features, offsets).tolist() == expected


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    crf = Crf(rng.normal(size=(4, 3)), rng.normal(size=(3, 3)))
    features = rng.integers(4, size=(2, 5))
    labels = np.array([0, 1, 1, 2, 1])
    offsets = [0, 4, 5]

    def log_likelihood():
        total = 0
        for start, end in itertools.pairwise(offsets):
            scores = path_scores(crf, features[:, start:end])
            total += scores[tuple(labels[start:end])] - np.logaddexp.reduce(
                list(scores.values())
            )
        return total

    gradients = crf.gradients(features, labels, np.array(offsets))
    baseline = log_likelihood()
    for params, gradient in zip((crf.weights, crf.transitions), gradients, strict=True):
        for idx in np.ndindex(params.shape):
            params[idx] += 1e-6
            assert (log_likelihood() - baseline) / 1e-6 == pytest.approx(
                gradient[idx], abs=1e-4
            )
            params[idx] -= 1e-6


def test_tagger_accuracy_on_held_out_examples(sample, tagger):
    examples = collect_rows(generate_synthetic_examples(sample, count=1000, seed=1))
    predicted = tagger.spans([example["text"] for example in examples])
    expected = [
        [tuple(span.values()) for span in example["spans"]] for example in examples
    ]
    assert (
        np.mean([pred == gold for pred, gold in zip(predicted, expected, strict=True)])
        >= 0.97
    )


def test_redaction_replaces_pattern_and_tagger_spans(spark, tagger):
    cases = {
        "🙂 write to ann@example.com or 10.0.0.1": "🙂 write to [EMAIL] or [IP]",
        "overlap +1234567890@example.com here": "overlap [EMAIL] here",
        "we then asked Dr. Jane Roe about it": "we then asked Dr. [NAME] about it",
        "so call 555-010-0199 at any time": "so call [LOCAL_PHONE] at any time",
        "and password=0a1b2c3d4e5f6a7b8c in it": "and password=[SECRET] in it",
        "it came on 2024-01-31 as version 2.1": "it came on 2024-01-31 as version 2.1",
        "b" * 300_000 + " a@example.com": "b" * 300_000 + " [EMAIL]",
        "9" * 300_000 + " and 1.2.3.4": "9" * 300_000 + " and [IP]",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    docs = documents(spark, cases).selectExpr("*", "-1 AS n_chars", "'own' AS spans")
    assert tuples(pii.redact_personal_data(docs, tagger, "n_chars")) == [
        (doc_id, redacted, -1 if original == redacted else len(redacted), "own")
        for doc_id, (original, redacted) in enumerate(cases.items())
    ]
    assert (
        pii.find_personal_data(docs, tagger).filter("text IS NULL").first().spans == []
    )


@pytest.mark.parametrize("rows", [[], [(None, None), ("", []), ("nothing here", None)]])
def test_tagger_trained_without_labels_adds_no_spans(spark, rows):
    tagger = pii.train_tagger(
        make_df(spark, rows, f"text string, spans {pii.SPANS_TYPE}")
    )
    spans_df = pii.find_personal_data(
        documents(spark, ["Dr. Jane Roe, a@b.c"] * 2), tagger
    )
    assert tuples(spans_df, "spans") == [([("email", 14, 19)],)] * 2
    assert pii.find_personal_data(documents(spark, []), tagger).collect() == []


def test_sample_documents_keep_pattern_spans_and_tagger_adds_only_secrets(
    spark, larger_dir
):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_input_rows(larger_dir, "documents")
    }
    actual = tuples(queries.personal_data_spans(spark, larger_dir))
    assert [row[0] for row in actual] == sorted(texts)
    for doc_id, *counts, digest, spans in actual:
        pattern_spans = reference_spans(texts[doc_id])
        prefix = ",".join(":".join(map(str, span)) for span in pattern_spans)
        assert counts == [
            sum(span[0] == kind for span in pattern_spans) for kind in PATTERNS
        ]
        assert digest == hashlib.sha256(
            prefix.encode()
        ).hexdigest() and spans.startswith(prefix)
        assert (spans != prefix) == bool(re.search("(?i)token.{0,12}=", texts[doc_id]))
