"""Small synthetic test datasets with a high proportion of edge cases.

Values are drawn from short lists, so ties, nulls, exact thresholds and period boundaries are
frequent. The data is skewed: one coin, one author and one duplicated row each make up a large
share of their table.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TIME = pa.timestamp("us", "UTC")
PRICE = pa.decimal128(18, 8)
TYPES = {
    "last_updated": TIME,
    "received_at": TIME,
    **dict.fromkeys(["ts", "o_orderdate"], pa.timestamp("us")),
    "price": PRICE,
    "volume": pa.decimal128(18, 4),
    "market_cap": pa.decimal128(18, 2),
    "is_bad": pa.bool_(),
    **dict.fromkeys(
        ["payload", "symbol", "coin_name", "category", "venue_name"], pa.string()
    ),
    **dict.fromkeys(
        ["area", "file_name", "raw_line", "raw_text", "title", "body"], pa.string()
    ),
}

START = datetime(2024, 1, 24, tzinfo=UTC)
BATCHES = [-3, 0, 2, 9, 10, 11, 40, 41, 2**40]
COINS = [-7, 0, *range(1, 13), 2**33, 2**63 - 1]
PRICES = [
    "100",
    "105",
    "95",
    "120",
    "80",
    "110.25",
    "99.75",
    "120.00000001",
    "0.00000001",
]

# Deliberately corrupted or unusual JSON.
EDGE_CASE_DOCUMENTS = [
    "",
    " \t",
    "[]",
    "{}",
    "null",
    "7",
    '"text"',
    "resumed at 12",
    '{"id": 1, "title": "cut',
    '[{"id": 2}, {"id": 3',
    '[{"id": 901}, 5]',
    '[{"id": 902}, null]',
    "{'id': 903}",
    '{"id": 904, "score": NaN}',
    '{"ID": 905, "Title": "other case"}',
    '{"id": 906, "title": "first"} {"id": 907}',
    '{"id": 908},{"id": 909}',
    '[{"id": 910}]]',
    '[{"id": 911}], []',
    ' [ {"id": 912, "title": 12, "body": true}, {}, {"id": 912, "title": {"a":[1]}} ] ',
    '{"id": "x", "id": 913, "meta": {"id": 5}, "a.b c": 1}',
    '{"id": 916, "note": 1, "note": "twice"}',
    '{"id": 914, "tags": "plain"}',
    '{"id": 915, "tags": [1, {"a": "b"}, ["c"], true, "1", " Ünï ", "ünï"]}',
    '{"id": 917, "body": "c\\x}',
    '{"userId": 1, "id": 918, "title": {"a\\"b", "body": "c\\nd"}',
    '{"id": 919, "reactions": {"up": 1, "up": 2}, "tags": ["y", {"a": 1, "a": 2}]}',
    '{"id": 920, "title": 1e2, "body": {"a": 1.50}, "tags": ["\'", "{", "\\"q\\\\"]}',
]


def write(folder: Path, seed: int = 7, row_slice: slice = slice(None)) -> str:
    """Write each dataset as Parquet, limited to ``row_slice``, and return the folder path."""
    rng = random.Random(seed)
    ticks = _generate_ticks(rng)
    tables = {
        "crypto_ticks": ticks,
        "stored_ticks": _generate_stored_ticks(rng, ticks),
        "tick_reviews": [
            {"seq": seq, "is_bad": rng.choice([True, False, False, None])}
            for seq in range(0, 3000, 9)
        ],
        "tick_messages": _generate_messages(rng),
        "coins": _generate_coins(rng),
        "venues": [
            {"venue_id": n, "venue_name": f"venue {n}", "area": area}
            for n, area in enumerate(
                ["north", "North", None, "all", "unknown", "idle"], 1
            )
        ],
        "posts": _generate_posts(rng),
        "post_lines": _generate_raw_posts(rng, "line_id", "raw_line", indent=None),
        "post_files": _generate_raw_posts(rng, "file_id", "raw_text", indent=2),
        "events": _generate_keyed_rows(rng, "user_id", "ts", "event_id"),
        "orders": _generate_keyed_rows(rng, "o_custkey", "o_orderdate", "o_orderkey"),
    }
    for name, rows in tables.items():
        schema = pa.schema(
            [(column, TYPES.get(column, pa.int64())) for column in rows[0]]
        )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows[row_slice], schema), folder / f"{name}.parquet"
        )
    return str(folder)


def _random_decimal(
    rng: random.Random, common_values: list[str], rare_values: list[str | None]
) -> Decimal | None:
    text = rng.choice(common_values if rng.random() < 0.85 else rare_values)
    return None if text is None else Decimal(text)


def _random_timestamp(rng: random.Random, day: int) -> datetime:
    return START + timedelta(
        days=day,
        hours=rng.choice([0, 0, 1, 2, 3, 22, 23]),
        minutes=rng.choice([0, 0, 5, 30]),
        microseconds=rng.choice([0, 0, 0, 1, -1]),
    )


def _generate_ticks(rng: random.Random) -> list[dict]:
    edge_case_timestamps = [
        None,
        None,
        datetime(1970, 1, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    ]
    rows = []
    for seq in range(0, 2700, 3):
        day = rng.randrange(len(BATCHES))
        updated_at = _random_timestamp(rng, day - rng.choice([0, 0, 0, 1, 3]))
        # The third batch has no valid rows, and some coins appear in only one batch.
        coin_id = (
            None
            if day == 2
            else rng.choice([*[1] * 16, *[2] * 10, *COINS, None, 500 + day])
        )
        has_normal_timestamp = rng.random() < 0.9 and coin_id != 4
        rows.append(
            {
                "seq": seq,
                "id": coin_id,
                "last_updated": (
                    updated_at
                    if has_normal_timestamp
                    else rng.choice(edge_case_timestamps)
                ),
                "price": _random_decimal(
                    rng, PRICES, [None, "0", "-1", "9999999999.99999999"]
                ),
                "volume": _random_decimal(
                    rng, ["1", "2.5"], [None, "0", "-3", "99999999999999.9999"]
                ),
                "market_cap": _random_decimal(
                    rng, ["1000000", "5000000"], [None, "0", "-5", "999999.99"]
                ),
                "venue_id": rng.choice([1, 1, 1, 2, 3, 4, 5, 99, None]),
                "received_at": _random_timestamp(rng, day),
                "batch_id": BATCHES[day],
            }
        )
    duplicate_row = next(row for row in rows if row["id"] == 1 and row["price"] == 100)
    return rows + rng.sample(rows, 60) + [duplicate_row] * 400


def _generate_stored_ticks(rng: random.Random, ticks: list[dict]) -> list[dict]:
    rows = []
    for coin_id in [*COINS[2:], 700, 701]:
        timestamps = [tick["last_updated"] for tick in ticks if tick["id"] == coin_id]
        latest_ts = max(filter(None, timestamps), default=START)
        rows.append(
            {
                "id": coin_id,
                "last_updated": rng.choice(
                    [None, START, latest_ts, latest_ts, latest_ts + timedelta(1)]
                ),
                "price": _random_decimal(rng, PRICES[:2], [None]),
                "volume": _random_decimal(rng, ["7"], [None]),
                # Venue 77 has only one coin, which the source data moves to another venue.
                "venue_id": 77 if coin_id == 1 else rng.choice([1, 2, 98, None]),
            }
        )
    rows[0]["last_updated"] = None
    return rows


def _generate_coins(rng: random.Random) -> list[dict]:
    successor_chain = {100 + step: 101 + step for step in range(37)} | {137: 1}
    successors = {
        2: 1,
        3: 3,
        4: 5,
        5: 6,
        6: 4,
        7: 4,
        8: 700,
        9: 8,
        10: 120,
        **successor_chain,
    }
    return [
        {
            "id": coin_id,
            "symbol": rng.choice(
                ["AAA", "aaa", " Bb ", "C", "\tD", "\u212a", "", None]
            ),
            "coin_name": "made-up coin",
            "category": rng.choice(
                ["game", "game", "Game", "unknown", "all", "", None]
            ),
            "quote_id": (
                1 if coin_id in (1, 2) else rng.choice([1, 2, coin_id, 503, 999, None])
            ),
            "successor_id": successors.get(coin_id),
        }
        for coin_id in [*COINS[1:], *successor_chain]
    ]


def _generate_keyed_rows(
    rng: random.Random, key_col: str, time_col: str, tiebreak_col: str
) -> list[dict]:
    # The 02:30 timestamp falls in a DST gap in the test session's time zone.
    timestamps = [None, datetime(2024, 1, 24), datetime(2024, 3, 10, 2, 30, 0, 5)]
    return [
        {
            key_col: rng.choice([*range(20), None]),
            time_col: rng.choice(timestamps),
            tiebreak_col: row_id,
        }
        for row_id in range(60)
    ]


def _generate_posts(rng: random.Random) -> list[dict]:
    bodies = [
        None,
        "",
        "$aaa $AAA,$bb x$C 1$C $$c $Cs $K",
        "é$Bb$C $D",
        "e\u0301 🙂",
        "\uffee\n",
    ]
    return [
        {
            "id": rng.choice([*[1] * 20, *range(40), 2**40, None]),
            "userid": rng.choice([1, 1, 2, 3, None]),
            "title": rng.choice([None, "", "a", "A", "🙂", "\uffee"]),
            "body": rng.choice(bodies),
            "batch_id": rng.choice(BATCHES[::2]),
        }
        for _ in range(200)
    ]


def _generate_raw_posts(
    rng: random.Random, id_col: str, text_col: str, indent: int | None
) -> list[dict]:
    field_values = {
        "userId": [1, 2, 3, None, "4", 2**31, 1.0],
        "id": [*range(25), None, "12", 12.0, -(2**31), 2**31, 2**63, True, {"id": 3}],
        "title": [None, "", "a", 'quoted "b" \\', "🙂", "\uffee"],
        "body": [None, "two\nlines", " padded "],
        "tags": [[], ["A", "a ", None, "", " ", "b"], ["b", "\tc"], None],
        "score": [1, 2.5],
        "ref": [1, "r"],
        "editor": [None],
        "pinned": [True],
        "reactions": [{"up": 1}, {"down": 2}],
    }

    def generate_post() -> dict:
        return {
            name: rng.choice(values)
            for name, values in field_values.items()
            if rng.random() < 0.9
        }

    payloads = [
        rng.choice([generate_post(), [generate_post() for _ in range(4)]])
        for _ in range(50)
    ]
    documents = [json.dumps(payload, indent=indent) for payload in payloads]
    if indent:
        documents[0] = documents[0].replace("\n", "\r\n")
    return [
        {
            id_col: 3 * n - 20,
            "file_name": "same.json",
            text_col: raw,
            "batch_id": rng.choice(BATCHES),
        }
        for n, raw in enumerate(documents + EDGE_CASE_DOCUMENTS)
    ]


def _generate_messages(rng: random.Random) -> list[dict]:
    # Valid and invalid values for each field, as JSON text.
    field_values = {
        "id": (
            ["1", "1", "2", "-3", str(2**63 - 1)],
            ['"1"', "1.0", "1e1", "null", "9" * 19],
        ),
        "last_updated": (
            [
                f'"2024-01-24T{time}"'
                for time in ("10:00:00Z", "12:00:00+02:00", "06:30:00.5-03:30")
            ],
            [
                '"2024-02-30T10:00:00Z"',
                '"2024-01-24T10:00:00"',
                '"2024-01-24T10:00Z"',
                "17060904",
            ]
            + ['"25/01/2024 23:59"', "1706090400000"],
        ),
        "price": (
            ["1.5", "2", "1e-5"],
            ["0", "-1", '"1.5"', '"NaN"', "1e999", "null", "[1]"],
        ),
        "volume": (["3", "0.5"], ['"3"', "null"]),
        "venue_id": (["1", "2"], ["1.5", '"1"']),
        "book": (['{"id": 9}'], ["[]", "true"]),
    }

    def generate_payload() -> str:
        pairs = [
            f'"{name}" : {rng.choice(valid if rng.random() < 0.8 else invalid)}'
            for name, (valid, invalid) in field_values.items()
            if rng.random() < 0.95
        ]
        rng.shuffle(pairs)
        template = rng.choice([*["{%s}"] * 12, " {%s}\n", "{%s}}", "{%s} x", "[{%s}]"])
        return template % ",".join(pairs)

    rows = [
        {
            "message_id": n,
            "payload": text,
            "received_at": START,
            "batch_id": rng.choice(BATCHES),
        }
        for n, text in enumerate(
            [None, *EDGE_CASE_DOCUMENTS, *(generate_payload() for _ in range(250))]
        )
    ]
    return rows + rng.sample(rows, 40)
