"""Test MinHash near-duplicate detection against brute-force comparison of shingle sets."""

import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quayhouse.llm import minhash
from quayhouse.llm.shingles import COLLISION_PROBABILITY, sketch
from quayhouse.llm.verification import HASHES_PER_BATCH, JaccardVerifier
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    reference_components,
    words,
)
from tests.support import count_shuffle_records, tuples


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def brute_force_dedup(texts, threshold_percent):
    shingle_sets = dict(enumerate(map(shingles, texts)))
    edges = [
        (a, b)
        for a, b in itertools.combinations(shingle_sets, 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    components = reference_components(shingle_sets, edges)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    ]


def apply_random_edits(rng, tokens, n_edits):
    edited_tokens = list(tokens)
    for i, word in zip(
        rng.sample(range(len(tokens)), n_edits), words(rng, n_edits), strict=True
    ):
        edited_tokens[i] = word
    return edited_tokens


def make_tile(texts):
    """Build a comparison tile with all ``texts`` on one side, each in its own component."""
    zeros = [0] * len(texts)
    columns = {
        "component": range(len(texts)),
        "side": zeros,
        "band": zeros,
        "text": texts,
    }
    sketches = sketch(pa.array(texts), 5)
    return pa.record_batch(
        columns | {c: sketches.field(c) for c in ("n_shingles", "signature")}
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    original = words(rng, 150)
    boilerplate = words(rng, 70)
    token_stream = words(rng, 500)
    near_threshold = [
        apply_random_edits(rng, original, rng.randint(0, 4)) for _ in range(120)
    ]
    boilerplate_docs = [boilerplate + words(rng, 9) for _ in range(60)]
    sliding_windows = [token_stream[i : i + 150] for i in range(0, 350, 9)]
    # Boundary pairs that share 85 and 84 of their 100 shingles, respectively.
    at_threshold = words(rng, 104)
    below_threshold = words(rng, 104)
    boundary_docs = [
        at_threshold,
        at_threshold[:89],
        below_threshold,
        below_threshold[:88],
    ]
    short_texts = [
        "one two",
        "ONE\ttwo ",
        "one two three",
        "É",
        "é",
        "a b c d e",
        "a b c d e a b c d e",
    ]
    corpus = [
        *map(
            " ".join,
            near_threshold + boilerplate_docs + sliding_windows + boundary_docs,
        ),
        *short_texts,
    ]
    corpus += EDGE_CASE_TEXTS * 2
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(("percent", "block_rows"), [(85, 4), (80, minhash.BLOCK_ROWS)])
def test_components_match_brute_force(spark, texts, percent, block_rows):
    docs_df = documents(spark, texts).selectExpr(
        "*", "1 AS node", "2 AS kept", "3 AS signature"
    )
    result_df = minhash.find_near_duplicates(
        docs_df, JaccardVerifier(percent), block_rows
    )
    assert tuples(result_df) == brute_force_dedup(texts, percent)


def test_shared_boilerplate_does_not_cause_quadratic_shuffle(spark):
    rng = random.Random(4)
    boilerplate = words(rng, 44)
    texts = [" ".join(boilerplate + words(rng, 10)) for _ in range(3000)]
    docs_df = documents(spark, [*texts, f"{texts[7]} again"])
    duplicates = []

    def run_dedup():
        result_df = minhash.find_near_duplicates(
            docs_df, JaccardVerifier(85), block_rows=4
        )
        duplicates.extend(
            tuples(result_df.filter("NOT kept"), "doc_id", "component_id")
        )

    assert count_shuffle_records(spark, run_dedup) < 300 * len(texts)
    assert duplicates == [(len(texts), 7)]


def test_drop_near_duplicates_keeps_one_row_per_group_and_all_columns(spark):
    text = "the same seven words in each copy"
    rows = [
        (2, text),
        (2, text),
        (5, text.upper()),
        (None, text),
        (7, None),
        (8, None),
        (9, ""),
    ]
    docs_df = make_df(spark, rows, "doc_id long, text string")
    docs_df = docs_df.selectExpr("*", "0 AS text_hash", "1 AS kept")
    expected = [(None, text), (2, text), (7, None), (8, None), (9, "")]
    assert tuples(minhash.drop_near_duplicates(docs_df)) == [
        (*row, 0, 1) for row in expected
    ]


def test_empty_input_has_no_duplicates(spark):
    assert minhash.find_near_duplicates(documents(spark, [])).collect() == []


@given(st.lists(st.text("aAb \n\x0b\x00é ", max_size=40), min_size=2, max_size=6))
def test_sketches_preserve_shingle_set_size_and_equality(texts):
    shingle_sets = list(map(shingles, texts))
    sketches = sketch(pa.array(texts), 5).to_pylist()
    assert [row["n_shingles"] for row in sketches] == list(map(len, shingle_sets))
    assert (sketches[0] == sketches[1]) == (shingle_sets[0] == shingle_sets[1])


def test_signature_match_counts_fit_binomial_model():
    rng = random.Random(1)
    token_lists = [words(rng, 204) for _ in range(300)]
    pairs = pa.array(
        [
            " ".join(variant)
            for tokens in token_lists
            for variant in (tokens, tokens[:104])
        ]
    )
    signatures = np.array(
        [list(row) for row in sketch(pairs, 5).field("signature").to_pylist()]
    )
    match_counts = (signatures[::2] == signatures[1::2]).sum(axis=1)
    match_prob = 0.5 + 0.5 * COLLISION_PROBABILITY
    assert match_counts.mean() == pytest.approx(256 * match_prob, rel=0.02)
    assert match_counts.var() == pytest.approx(
        256 * match_prob * (1 - match_prob), rel=0.25
    )


@pytest.mark.parametrize("percent", [50, 80, 85, 95, 100])
def test_false_negative_rates_are_bounded_at_threshold(percent):
    verifier = JaccardVerifier(percent)
    match_prob = percent / 100
    hash_counts = itertools.count(HASHES_PER_BATCH, HASHES_PER_BATCH)
    prune_prob_bound = sum(
        math.comb(n_hashes, n_matches)
        * match_prob**n_matches
        * (1 - match_prob) ** (n_hashes - n_matches)
        for n_hashes, min_matches in zip(hash_counts, verifier.least_matches)
        for n_matches in range(min_matches)
    )
    assert prune_prob_bound < 100 * verifier.prune_miss
    assert (1 - match_prob**verifier.band_rows) ** verifier.bands <= verifier.band_miss


def test_signatures_prune_pairs_sharing_only_boilerplate():
    rng = random.Random(2)
    boilerplate = words(rng, 100)
    tile = make_tile([" ".join(boilerplate + words(rng, 50)) for _ in range(50)])
    assert len(JaccardVerifier(85).survivors(tile)[0]) == 0


def test_near_duplicate_tile_yields_linear_number_of_links():
    rng = random.Random(3)
    original = words(rng, 400)
    tile = make_tile(
        [" ".join(apply_random_edits(rng, original, 1)) for _ in range(200)]
    )
    assert len(JaccardVerifier(85).links(tile)[0]) == 199
