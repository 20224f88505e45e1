"""Test that prefix dynamic programming matches standard BPE merging, including after edits."""

import hashlib
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from quayhouse.llm import bpe, queries
from quayhouse.llm.pieces import pretokenize
from quayhouse.llm.prefixes import Vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_df, words
from tests.support import read_input_rows, tuples

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}
TEXTS = st.text("aeht's \n1.é漢", max_size=40) | st.text()


def encode_to_lists(tokenizer, texts):
    return tokenizer.encode(
        pa.array(texts, pa.string()), keep_prefixes=True
    ).to_pylist()


def test_batch_encoding_matches_tiktoken(tokenizer, expected_ids):
    rng = random.Random(0)
    texts = [
        " ".join(words(rng, 300, alphabet))
        for alphabet in (
            "ab",
            "etaoinshr",
            "0123456789",
            "=-.!",
            "дание",
            "漢字語",
            "🙂é \t\n",
        )
    ]
    assert [row["token_ids"] for row in encode_to_lists(tokenizer, texts)] == list(
        map(expected_ids, texts)
    )


def test_pretokenize_matches_tiktoken_for_all_code_points():
    text = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    for pattern in (r"\p{L}+", r"\p{N}+", r"\s+"):
        reference = tiktoken.Encoding(
            "own", pat_str=pattern, mergeable_ranks=BYTE_VOCAB, special_tokens={}
        )
        (pieces,) = pretokenize(pa.array([text]), pattern)
        assert set("".join(pieces)) == set(
            reference.decode(reference.encode_ordinary(text))
        )


def test_recent_unicode_letters_and_digits_match_tiktoken(tokenizer, expected_ids):
    texts = ["\u088f's", "a\U000323b0... 1\U00011de0'll", "\uffff's plain"]
    assert [row["token_ids"] for row in encode_to_lists(tokenizer, texts)] == list(
        map(expected_ids, texts)
    )


@settings(deadline=None)
@given(st.text("aehnt", min_size=1, max_size=30))
def test_stores_last_token_of_each_prefix(tokenizer, expected_ids, word):
    expected = [expected_ids(word[:end])[-1] for end in range(1, len(word) + 1)]
    assert encode_to_lists(tokenizer, [word])[0]["last_tokens"] == expected


@settings(deadline=None, max_examples=300)
@given(TEXTS, TEXTS, TEXTS, TEXTS)
def test_reencode_matches_full_encoding(
    tokenizer, expected_ids, prefix, removed, inserted, suffix
):
    old_text = prefix + removed + suffix
    new_text = prefix + inserted + suffix
    before, after = encode_to_lists(tokenizer, [old_text, new_text])
    reencoded = tokenizer.reencode(
        old_text, np.array(before["last_tokens"], np.int32), new_text
    )
    assert (
        reencoded["token_ids"].tolist() == after["token_ids"] == expected_ids(new_text)
    )
    assert reencoded["last_tokens"].tolist() == after["last_tokens"]


def test_reencode_recomputes_only_prefixes_near_edit(tokenizer):
    old_text = "the first part, then the rest"
    new_text = "the first party, then the rest"
    (sentinel,) = encode_to_lists(tokenizer, ["#"])[0]["token_ids"]
    last_tokens = np.array(encode_to_lists(tokenizer, [old_text])[0]["last_tokens"])
    last_tokens[[0, -2]] = sentinel
    assert (
        tokenizer.reencode(old_text, last_tokens, new_text)["last_tokens"][
            [0, -2]
        ].tolist()
        == [sentinel] * 2
    )


def test_token_unreachable_by_merges_only_matches_whole_piece():
    ranks = BYTE_VOCAB | {b"aa": 256, b"ab": 257, b"aaa": 258, b"bbb": 259}
    reference = tiktoken.Encoding(
        "own", pat_str=bpe.PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = ["bbb", *words(random.Random(0), 300, "ab")]
    actual = encode_to_lists(bpe.Tokenizer(Vocabulary(ranks)), texts)
    assert [row["token_ids"] for row in actual] == list(
        map(reference.encode_ordinary, texts)
    )


@pytest.mark.parametrize("ranks", [{b"a": 0}, BYTE_VOCAB | {b"abc": 256, b"ab": 257}])
def test_rejects_invalid_merge_ranks(ranks):
    with pytest.raises(ValueError):
        Vocabulary(ranks)


def test_edge_case_and_duplicate_texts_round_trip(spark, tokenizer, expected_ids):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice"]
    docs_df = documents(spark, texts).selectExpr(
        "*", "1 AS token_ids", "2 AS fields", "3 AS decoded"
    )
    result_df = bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer)
    assert tuples(result_df, "doc_id", "fields", "token_ids", "decoded") == [
        (doc_id, 2, expected_ids(text), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]
    assert (
        bpe.decode(bpe.encode(documents(spark, []), tokenizer), tokenizer).collect()
        == []
    )


def test_unknown_ids_decode_to_null(spark, tokenizer):
    token_id_lists = [None, [], [None], [-1], [10**6, 5]]
    tokens_df = make_df(
        spark, enumerate(token_id_lists), "doc_id long, token_ids array<int>"
    )
    decoded = dict(tuples(bpe.decode(tokens_df, tokenizer), "doc_id", "decoded"))
    assert decoded == {0: None, 1: b"", 2: None, 3: None, 4: None}


def test_append_matches_full_encoding(spark, tokenizer, expected_ids):
    pairs = [
        ("internat", "ional news"),
        ("it'", "ll do"),
        ("gap  ", "x"),
        (None, "a"),
        ("b", None),
    ]
    encoded_df = bpe.encode(
        make_df(spark, pairs, "text string, more string"), tokenizer, True
    )
    full_texts = sorted((text or "") + (suffix or "") for text, suffix in pairs)
    appended = tuples(bpe.append(encoded_df, tokenizer, "more"), "text", "token_ids")
    assert appended == [(text, expected_ids(text)) for text in full_texts]


def test_token_digests_match_reference_on_sample_documents(
    spark, sample_dir, expected_ids
):
    def compute_digests(doc):
        ids = expected_ids(doc["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode()
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    expected = sorted(map(compute_digests, read_input_rows(sample_dir, "documents")))
    assert tuples(queries.token_digests(spark, sample_dir)) == expected
