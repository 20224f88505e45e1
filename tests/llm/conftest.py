"""Fixtures for the tokenizer under test and a tiktoken reference with the same merge ranks."""

import base64
import os
from pathlib import Path

import pytest
import tiktoken

from quayhouse.llm import bpe


@pytest.fixture(scope="session")
def tokenizer(spark):
    return bpe.load_tokenizer(spark)


@pytest.fixture(scope="session")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_RANKS).read_text().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)
    }
    reference = tiktoken.Encoding(
        "own", pat_str=bpe.PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: reference.encode_ordinary(text or "")
