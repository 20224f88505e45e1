"""End-to-end CLI tests covering arguments, published tables and exit codes."""

import shlex
import shutil

import pytest

from quayhouse.cli import main
from quayhouse.jobs import queries
from quayhouse.streaming.queries import stream_land_ticks
from quayhouse.tables import catalog
from tests.support import assert_same_rows, run_equivalent_sql, tuples


@pytest.fixture
def run(spark, target):
    target_args = f"--table {target.name} --folder {target.folder}"
    return lambda command: main(
        shlex.split(command.replace("TARGET", target_args)), spark
    )


def test_preview_prints_untruncated_rows(run, database_url, capsys):
    assert (
        run(f"preview --source CRYPTO_TICKS --jdbc-url {database_url} --order-by seq")
        == 0
    )
    lines = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    ]
    assert (
        len(lines) == 11 and "LAST_UPDATED" in lines[0] and "..." not in "".join(lines)
    )


def test_refresh_builds_models_from_jdbc_source(
    spark, run, database_url, awkward_dir, target
):
    spark.sql(f"CREATE DATABASE {target.name}")
    database_args = f"--database {target.name}"
    assert (
        run(
            f"register --table coins --folder {awkward_dir}/coins.parquet {database_args}"
        )
        == 0
    )
    source_args = (
        f"--source CRYPTO_TICKS --jdbc-url {database_url} --split-by id seq --ranges 3"
    )
    model_args = f"--select category_summary --input-table coins={target.name}.coins"
    assert run(f"refresh TARGET {source_args} {model_args} {database_args}") == 0
    expected = run_equivalent_sql(awkward_dir, queries.refresh_warehouse)
    assert_same_rows(spark.table(f"{target.name}.category_summary"), expected)


def test_refresh_requires_only_key_and_ordering_columns(
    spark, run, database_url, target
):
    source = "'(SELECT ID, LAST_UPDATED FROM CRYPTO_TICKS) bare'"
    command = f"refresh TARGET --source {source} --jdbc-url {database_url} --order-by last_updated"
    assert run(command) == 0
    published_rows = tuples(spark.table(f"{target.table}_ro"), "ID", "LAST_UPDATED")
    assert run(f"{command} --tie-break absent") == 1
    assert published_rows and tuples(spark.table(target.table)) == published_rows


def test_delete_rows_then_recover_table_from_folder(
    spark, run, sample_dir, target, tmp_path
):
    assert run("reopen TARGET") == 1
    assert run(f"ingest-ticks TARGET --source {sample_dir}/crypto_ticks.parquet") == 0
    initial_count = spark.table(target.table).count()
    assert (
        run(f"delete TARGET --source {sample_dir}/coins.parquet --as-of 2024-01-31")
        == 0
    )
    remaining_rows = tuples(spark.table(target.table))
    assert 0 < len(remaining_rows) < initial_count

    catalog.drop_tables(
        spark, catalog.list_tables_with_prefix(spark, "default", target.name)
    )
    assert (
        run(f"read-folder TARGET --output {tmp_path}/out") == run("reopen TARGET") == 0
    )
    assert tuples(spark.read.parquet(f"{tmp_path}/out")) == remaining_rows
    assert tuples(spark.table(target.table)) == remaining_rows


def test_compacting_streamed_history_preserves_rows(
    spark, run, sample_dir, target, tmp_path
):
    shutil.copy(f"{sample_dir}/crypto_ticks.parquet", tmp_path)
    stream_args = (
        f"--input {tmp_path} --checkpoint {target.folder}/checkpoint --batch-bytes 1000"
    )
    assert run(f"stream-history TARGET {stream_args}") == 0
    assert run("merge-files TARGET") == run("unused TARGET") == 0
    assert_same_rows(
        spark.table(target.table), run_equivalent_sql(sample_dir, stream_land_ticks)
    )


def test_ingestion_and_maintenance_commands(spark, run, sample_dir, tmp_path):
    assert (
        run(f"ingest-new-ticks TARGET --source {sample_dir}/crypto_ticks.parquet") == 0
    )
    assert run("withdraw TARGET --batch 7") == 0
    assert run("compact TARGET --through 2") == 0
    assert run("retain TARGET --keep 3") == 0
    assert run("unused TARGET") == 0
    assert run("snapshot TARGET --batch 4") == 1
    assert run(f"snapshot TARGET --after 5 --batch 8 --output {tmp_path}/out") == 0
    assert set(tuples(spark.read.parquet(f"{tmp_path}/out"), "batch_id")) == {
        (6,),
        (8,),
    }


@pytest.mark.parametrize(
    "command",
    [
        "ingest-posts",
        "ingest-posts-typed --parallelism 2",
        "stream-posts --checkpoint CHECKPOINT",
    ],
)
def test_post_ingestion_commands(spark, run, tmp_path, target, command):
    (tmp_path / "1.json").write_text('{"id": 4, "title": "hello"}')
    command = command.replace("CHECKPOINT", f"{target.folder}/checkpoint")
    assert run(f"{command} TARGET --input {tmp_path}") == 0
    assert tuples(spark.table(target.table), "id", "title") == [(4, "hello")]


def test_ad_hoc_sql_and_registered_queries(run, sample_dir, capsys):
    assert run("sql 'SELECT upper(:word)' --parameter word=quay") == 0
    assert run(f"query source_freshness --data {sample_dir}") == 0
    stdout = capsys.readouterr().out
    assert "QUAY" in stdout and "last_received" in stdout
