"""Shard assignment using Maglev consistent hashing (Eisenbud et al., 2016).

Each shard ranks the slots of a prime-sized lookup table in an order that depends only on its id.
The table is filled round-robin, with each shard taking its most preferred free slot. Slot counts
differ by at most one, and adding or removing a shard reassigns few of the other shards' slots.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from quayhouse.functions.text import identifier
from quayhouse.storage import new_folder

TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 5_000_011
"""Size limit for the broadcast table. 100 slots per shard keep shards balanced to within 1%."""


def build_lookup_table(
    shards: Sequence[int], table_size: int = TABLE_SIZE
) -> list[int]:
    """Return the shard id for each slot, ignoring order and duplicates in ``shards``."""
    shard_ids = sorted(set(shards))
    if not 2 <= table_size <= MAX_TABLE_SIZE or not _is_prime(table_size):
        raise ValueError(f"The table size must be a prime of at most {MAX_TABLE_SIZE}")
    if not 0 < len(shard_ids) <= table_size:
        raise ValueError(
            "There must be at least one shard, and no more shards than slots"
        )
    table: list[int | None] = [None] * table_size
    round_robin = cycle(
        [
            (shard_id, _iter_slot_preferences(shard_id, table_size))
            for shard_id in shard_ids
        ]
    )
    for shard_id, preferences in islice(round_robin, table_size):
        table[next(slot for slot in preferences if table[slot] is None)] = shard_id
    return table


def assign_shards(
    df: DataFrame, key: str, shards: Sequence[int], table_size: int = TABLE_SIZE
) -> DataFrame:
    """Add the ``slot`` that ``key`` hashes to and its ``shard``, without a shuffle.

    Rows with equal keys, including null, go to the same shard, and duplicate rows are kept. Only
    ``key`` is read. Existing ``slot`` and ``shard`` columns are overwritten.
    """
    table = pa.table(
        {"slot": range(table_size), "shard": build_lookup_table(shards, table_size)}
    )
    lookup_df = df.sparkSession.createDataFrame(table, "slot int, shard int")
    hashed_df = df.withColumn("slot", pmod(xxhash64(key), lit(table_size)).cast("int"))
    columns = [
        identifier(name) for name in hashed_df.columns if name.lower() != "shard"
    ]
    return (
        hashed_df.drop("shard")
        .join(broadcast(lookup_df), "slot")
        .select(*columns, "shard")
    )


def write_shards(
    df: DataFrame,
    key: str,
    shards: Sequence[int],
    parent_dir: str,
    table_size: int = TABLE_SIZE,
) -> str:
    """Assign shards and write Parquet, partitioned by shard, to a new directory in ``parent_dir``.

    Spark splits a shard that is too large for one task into several files. Returns the output path.
    """
    output_dir = new_folder(df.sparkSession, parent_dir, "shards")
    sharded_df = assign_shards(df, key, shards, table_size).hint("rebalance", "shard")
    sharded_df.write.partitionBy("shard").parquet(output_dir, mode="append")
    return output_dir


def _is_prime(number: int) -> bool:
    return all(number % divisor for divisor in range(2, math.isqrt(number) + 1))


def _iter_slot_preferences(shard_id: int, table_size: int) -> Iterator[int]:
    """Yield slots in preference order. The size is prime, so any step visits each slot once."""
    digest = hashlib.sha256(str(shard_id).encode()).digest()
    offset = int.from_bytes(digest[:16]) % table_size
    step = int.from_bytes(digest[16:]) % (table_size - 1) + 1
    return ((offset + i * step) % table_size for i in range(table_size))
