"""Synthetic PII training data for teams that have no labelled data of their own.

Fake PII values and hard negatives are inserted into snippets sampled from the corpus, so that the
tagger also learns what PII-free text in that corpus looks like.
"""

import re
import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, length, lit, pmod, substring, xxhash64

from quayhouse.llm.corpus import bounded_sample
from quayhouse.llm.pii import SPANS_TYPE

# Template syntax: <...> marks the PII span, (a|b) is a random choice, # a random digit, $name a
# random value, * repeats the preceding word, and braces produce literal parentheses.
PII_TEMPLATES = {
    "name": [
        "(Mr|Mrs|Ms|Dr|Prof|Mme|Sra). <$Word( $Word|)>",
        "(my name is|My name is|Name:|Signed:|Author:|Regards,|Sincerely,|Dear) <$Word $Word>",
    ],
    "address": [
        "<(#|##|###|####) $Word (Street|Road|Avenue|Lane|Drive|Boulevard)>",
        "<(#|##|###) (rue|avenue|boulevard) $Word>",
    ],
    "local_phone": [
        "(call |phone: |Tel. |fax |||)<(###-###-####|###.###.####|{###} ###-####)>",
        "(call|phone:|Tel.|mobile) <(###-####|0### #######|0## #### ####)>",
    ],
    "id_number": [
        "(SSN |SSN: ||)<###-##-####>",
        "(passport|Passport no.|licence number) <($Letter########|#########)>",
        "(IBAN |)<$Letter$Letter####################>",
    ],
    "spelled_email": [
        "<$word(.$word|##|) [at] $word [dot] (com|org|net)>",
        "<$word(.$word|##|) {at} $word {dot} (com|org|net)>",
    ],
    "secret": [
        "(password|passwd|pwd|secret|token|api_key|apikey)(=|: | = )<($hex|$mixed|$word##)>",
        '(password|secret|token|api_key|access_key)(=|: | = )"<($hex|$mixed)>"',
        "Bearer <($hex|$mixed)>",
        "<$key>",
    ],
}
HARD_NEGATIVE_TEMPLATES = [
    "(####-##-##|##/##/####|##.##.####|##:##|##:##:##|####-####|#.#.#|v#.##|##.#%|#,###.##)",
    "(page|item|room|chapter|figure|no.|{c}|Copyright|) (#|##|###|####)( $Word| $word|)",
    "(order |invoice |)(######|#########|################|#### #### #### ####|###.###.###.###)",
    "(commit |checksum |revision |id=|)$hex",
    "$Word $Word( $Word|)",
    "$word(.|,|:|!) $Word( $Word| $word|)",
    "$WORD $WORD( $WORD$WORD|)",
    '(size|count|mode|width|$word)(=| = |: )(##|$word|"$word")',
    "(the|a|your) (password|token|secret|name|phone|street|passport)(.|,|) $word",
    "https://(www.|)$word.(com|org)/$word",
    "$word (at|dot|[#]|[$word]|{$word}|{####}) $word",
    "($word|$Word)$word($word|)",
    "(Version|version|$WORD|$Letter$Letter $Letter$Letter-$Letter$Letter|$Word) (#.#|#.##|v#)",
    "($Word|$WORD|$word)(-|/|_|.)($Word|$word|#.#|##)(-$Word|)(: $WORD|)",
    # Long sequences, as in headings and spam, where a small per-token bias would accumulate.
    " ".join(["$Word"] * 20),
    "$Word*",
    "(at|At|dot|$WORD|##|###|####)*",
]

_SNIPPET_LENGTH = 120
_POSSIBLE_PII_PATTERN = r"[@=]|[0-9]\S*[0-9]\S*[0-9]|[A-Za-z][0-9]"
_HARD_NEGATIVE_FRACTION = 0.5
_REPEATS = 40


def generate_synthetic_examples(
    docs: DataFrame, count: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ``spans`` for ``train_tagger``.

    At most ``count`` snippets are sampled from ``docs`` by hash, and those that may contain real
    PII are dropped. If none remain, for example with an empty table, random words are used instead.
    """
    text_hash = xxhash64("text", lit(seed))
    start = pmod(text_hash, greatest(length("text") - _SNIPPET_LENGTH, lit(1))) + 1
    snippet = substring("text", start.cast("int"), _SNIPPET_LENGTH)
    sample_df = bounded_sample(
        docs.select(text_hash.alias("turn"), snippet), col("turn"), count
    )
    unique_snippets = dict.fromkeys(text for _, text in sample_df.collect())
    snippets = [
        text
        for text in unique_snippets
        if text and not re.search(_POSSIBLE_PII_PATTERN, text)
    ]

    rng = Random(seed)
    examples = [
        _generate_example(rng, rng.choice(snippets or [""])) for _ in range(count)
    ]
    table = pa.Table.from_pylist(examples)
    return docs.sparkSession.createDataFrame(table, f"text string, spans {SPANS_TYPE}")


def _generate_example(rng: Random, snippet: str) -> dict:
    """Insert a rendered template at a random word boundary, including the snippet's start or end."""
    words = snippet.split()[1:-1] or [_random_value(rng, "word") for _ in range(8)]
    kind = rng.choice(list(PII_TEMPLATES))
    templates = (
        HARD_NEGATIVE_TEMPLATES
        if rng.random() < _HARD_NEGATIVE_FRACTION
        else PII_TEMPLATES[kind]
    )
    template_prefix, *parts = re.split(
        "[<>]", _fill_template(rng, rng.choice(templates))
    )
    insert_pos = rng.randint(0, len(words))
    prefix = " ".join([*words[:insert_pos], template_prefix])
    spans = [
        {"kind": kind, "start": len(prefix), "end": len(prefix + value)}
        for value in parts[:1]
    ]
    text = " ".join(
        [prefix + "".join(parts) + rng.choice(["", "", ".", ","]), *words[insert_pos:]]
    )
    return {"text": text, "spans": spans}


def _fill_template(rng: Random, template: str) -> str:
    template = re.sub(
        r"\((.*?)\)", lambda match: rng.choice(match[1].split("|")), template
    )
    template = re.sub(
        r"\$([A-Za-z]+)", lambda match: _random_value(rng, match[1]), template
    )
    template = re.sub("#", lambda _: rng.choice(string.digits), template)
    template = re.sub(
        r"(\w+)\*", lambda match: " ".join([match[1]] * _REPEATS), template
    )
    return template.replace("{", "(").replace("}", ")")


def _random_value(rng: Random, placeholder: str) -> str:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    match placeholder:
        case "hex":
            return random_string("0123456789abcdef", 12, 48)
        case "mixed":
            return random_string(string.ascii_letters + string.digits * 2, 8, 40)
        case "key":
            letters = string.ascii_uppercase
            alphanumeric = string.ascii_uppercase + string.digits
            return (
                random_string(letters, 4, 10)
                + random_string(string.digits, 1, 1)
                + random_string(alphanumeric, 11, 16)
            )
        case "Letter":
            return random_string(string.ascii_uppercase, 1, 1)
    word = random_string(string.ascii_lowercase, 3, 10)
    return {"word": word, "Word": word.title(), "WORD": word.upper()}[placeholder]
