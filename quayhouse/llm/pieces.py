"""Pre-tokenization: split texts into the pieces that byte-level BPE encodes separately.

Character categories depend on the Unicode version. The ``regex`` package uses the latest, whereas
tiktoken and Arrow use Unicode 16. Characters that Arrow does not recognize are therefore treated
as unassigned when splitting, so that token ids match tiktoken's.
"""

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from quayhouse.llm.arrays import find_true_runs

_NONCHARACTER = "\uffff"


def pretokenize(texts: pa.Array, pattern: str) -> Iterator[list[str]]:
    """Yield the matches of ``pattern`` in each text.

    ``pattern`` must have no capturing groups, and ``texts`` must contain no nulls.
    """
    compiled = regex.compile(pattern)
    has_newer_chars = pc.match_substring_regex(
        texts, _newer_unicode_char_class()
    ).to_pylist()
    for text, needs_masking in zip(texts.to_pylist(), has_newer_chars):
        if needs_masking:
            masked = regex.sub(_newer_unicode_char_class(), _NONCHARACTER, text)
            yield [
                text[match.start() : match.end()] for match in compiled.finditer(masked)
            ]
        else:
            yield compiled.findall(text)


@cache
def _newer_unicode_char_class() -> str:
    """Build a character class of letters, marks and numbers known to ``regex`` but not Arrow."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "ignore")
    regex_chars = pa.array(regex.findall(r"[\p{L}\p{M}\p{N}]", all_chars))
    newer_chars = regex_chars.filter(
        pc.invert(pc.utf8_is_printable(regex_chars))
    ).to_pylist()
    is_newer = np.isin(
        code_points, [ord(char) for char in [_NONCHARACTER, *newer_chars]]
    )
    runs = zip(*find_true_runs(is_newer, cuts=np.zeros(0, np.int64)))
    return "[" + "".join(f"{chr(start)}-{chr(end - 1)}" for start, end in runs) + "]"
