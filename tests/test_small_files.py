"""Test that per-file overhead stays low when writing and reading many small files."""

from pathlib import Path

from quayhouse.domain.posts import DECLARED_SCHEMA
from quayhouse.sources.json_files import read_json_files
from quayhouse.sources.replay import replay_files
from tests.support import tuples


def test_replay_writes_exactly_one_file_per_row(spark):
    texts = [None, "", "{}", "{}", '[\r\n{"title": "é"}]']
    archive_df = spark.createDataFrame([(text,) for text in texts], "text string")
    output_dir = Path(replay_files(archive_df, "text").removeprefix("file:"))
    file_contents = [
        path.read_bytes() for path in output_dir.rglob("*") if path.is_file()
    ]
    assert sorted(file_contents) == sorted(f"{text or ''}\n".encode() for text in texts)


def test_task_count_does_not_grow_with_file_count(spark, tmp_path):
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    expected_tasks = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    post_ids = range(40 * expected_tasks)
    for post_id in post_ids:
        (tmp_path / f"{post_id}.json").write_text(f'{{"id": {post_id}}}')

    posts_df = read_json_files(spark, str(tmp_path), DECLARED_SCHEMA)
    assert posts_df.rdd.getNumPartitions() == expected_tasks
    assert tuples(posts_df, "id") == [(post_id,) for post_id in post_ids]
