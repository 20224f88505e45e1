"""Regex detection of fixed-format PII: email addresses, IPv4 addresses, card and phone numbers."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Span = tuple[str, int, int]


def _extract_digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(match))]
    luhn_doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 16 <= len(digits) <= 19 and (sum(digits[::2]) + luhn_doubled_sum) % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= len(_extract_digits(match)) <= 15


class _PatternRule(NamedTuple):
    """A regex, a validator for its matches, and its leading repeated character class, if any."""

    pattern: str
    passes: Callable[[str], bool]
    opening_run: str = ""


_PATTERN_RULES = {
    "email": _PatternRule(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool, "[A-Za-z0-9._%+-]"
    ),
    "ip": _PatternRule(
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", _is_ip_address, "[0-9]"
    ),
    "card": _PatternRule(r"[0-9]([\x20-]?[0-9])+", _is_card),
    "phone": _PatternRule(r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
}
PATTERN_KINDS = tuple(_PATTERN_RULES)


def find_pattern_spans(texts: pa.Array) -> list[list[Span]]:
    """Return each text's leftmost, non-overlapping matches per kind that pass validation."""
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, rule in _PATTERN_RULES.items():
        for row in np.flatnonzero(pc.match_substring_regex(texts, rule.pattern)):
            matches = _iter_matches(rule, texts[row].as_py())
            spans[row] += [
                (kind, *match.span()) for match in matches if rule.passes(match[0])
            ]
    return spans


def _iter_matches(rule: _PatternRule, text: str) -> Iterator[re.Match]:
    """Yield the same matches as ``finditer``, but in linear time.

    If the pattern fails at the start of a run of ``opening_run`` characters, it also fails inside
    that run. Each run is therefore tried only from its start or from the end of the previous match.
    """
    pattern = re.compile(rule.pattern)
    run_start_pattern = (
        re.compile(f"(?<!{rule.opening_run}){rule.pattern}")
        if rule.opening_run
        else pattern
    )
    pos = 0
    while match := pattern.match(text, pos) or run_start_pattern.search(text, pos):
        yield match
        pos = match.end()
