"""Tests that the shard lookup table is balanced and stable, and that shard assignment uses it."""

from collections import Counter

import pytest

from quayhouse.llm import queries, sharding
from tests.llm.corpus import make_df
from tests.support import read_input_rows, get_executed_plan, tuples


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    table = sharding.build_lookup_table(range(37), 5003)
    assert set(Counter(table).values()) == {135, 136}
    assert sharding.build_lookup_table([0, *reversed(range(37))], 5003) == table


def test_removing_a_shard_reassigns_few_other_slots():
    before = sharding.build_lookup_table(range(50))
    after = sharding.build_lookup_table([shard for shard in range(50) if shard != 17])
    num_reassigned = sum(
        old not in (new, 17) for old, new in zip(before, after, strict=True)
    )
    assert num_reassigned < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "size"), [([1], 9), ([1], 1), ([], 7), (range(8), 7)]
)
def test_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        sharding.build_lookup_table(shards, size)


def test_equal_and_null_keys_share_a_shard_without_a_shuffle(spark):
    keys = [None, None, "", "a", "a", "long " * 100_000]
    df = make_df(
        spark, [(key, -1, -1) for key in keys], "key string, slot int, shard int"
    )
    sharded_df = sharding.assign_shards(df, "key", [3, 5, 8], 101)
    table = sharding.build_lookup_table([3, 5, 8], 101)
    actual = tuples(sharded_df)
    assert len(actual) == len(keys) and len(set(actual)) == len(set(keys))
    assert all(table[slot] == shard for _, slot, shard in actual)
    assert "Exchange hashpartitioning" not in get_executed_plan(sharded_df)


def test_empty_input_writes_no_shards(spark, target):
    folder = sharding.write_shards(
        make_df(spark, [], "key long"), "key", [1, 2], target.folder
    )
    assert spark.read.schema("key long").parquet(folder).isEmpty()


def test_every_sample_document_is_stored_once_in_its_shard(spark, sample_dir):
    actual = tuples(queries.shard_documents(spark, sample_dir))
    docs = read_input_rows(sample_dir, "documents")
    table = sharding.build_lookup_table(queries.SHARDS)
    assert [row[0] for row in actual] == sorted(doc["doc_id"] for doc in docs)
    assert all(table[slot] == shard for _, slot, shard in actual)
