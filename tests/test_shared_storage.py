"""Test jobs on a shared file system that is only accessible through the Hadoop client."""

from unittest import mock

import pytest

from quayhouse import storage
from quayhouse.registry import all_queries
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def mount(spark, tmp_path_factory):
    """Mount a local directory through ViewFS so that its URI scheme is not ``file``."""
    local_dir = tmp_path_factory.mktemp("mount")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.shared.link./data", local_dir.as_uri()
    )
    return "viewfs://shared/data"


def patch_checkpoint_dir(spark, checkpoint_dir):
    """Mock lookups of ``spark.checkpoint.dir``, which cannot be changed after Spark starts."""
    original_get = spark.conf.get

    def patched_get(key, *default):
        return (
            checkpoint_dir
            if key == "spark.checkpoint.dir"
            else original_get(key, *default)
        )

    return mock.patch.object(spark.conf, "get", patched_get)


@pytest.mark.parametrize("name", ["retain_latest_batches", "stream_post_files"])
def test_query_uses_configured_checkpoint_dir(spark, sample_dir, mount, name):
    query = all_queries()[name]
    with patch_checkpoint_dir(spark, mount):
        assert storage.scratch_folder(spark, "probe").startswith(mount)
        result_df = query(spark, sample_dir)
    assert_same_rows(result_df, collect_rows(query(spark, sample_dir)))


def patch_cluster_context(spark, checkpoint_dir):
    sc = spark.sparkContext
    return mock.patch.multiple(
        sc, master="yarn", getCheckpointDir=lambda: checkpoint_dir
    )


def test_cluster_requires_checkpoint_dir(spark):
    with patch_checkpoint_dir(spark, None), patch_cluster_context(spark, None):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            storage.scratch_folder(spark, "probe")


def test_cluster_uses_spark_context_checkpoint_dir(spark, mount):
    with patch_checkpoint_dir(spark, None), patch_cluster_context(spark, mount):
        assert storage.scratch_folder(spark, "probe").startswith(mount)
