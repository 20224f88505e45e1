"""Test helpers for reading inputs and comparing results outside Spark."""

import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from quayhouse.registry import Query, equivalent_sql


def read_input_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as tuples, sorted with nulls first."""
    rows = df.select(*columns or ["*"]).collect()
    return sorted(map(tuple, rows), key=lambda row: nulls_first_key(*row))


def nulls_first_key(*values: object) -> list[tuple]:
    """Return a sort key that orders None before any other value."""
    return [(value is not None, value) for value in values]


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table().to_pylist()


def run_equivalent_sql(data_dir: str, query: Query) -> list[dict]:
    """Run the SQL equivalent of ``query`` in DuckDB and return the rows."""
    return run_sql(data_dir, equivalent_sql(query))


def assert_same_rows(df: DataFrame, expected: list[dict]) -> None:
    """Assert that rows are equal as multisets. Only doubles are compared with a tolerance."""
    actual = collect_rows(df)
    assert len(actual) == len(expected)
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    exact_cols = [name for name in df.columns if name not in double_cols]

    def sort_rows(rows: list[dict]) -> list[dict]:
        return sorted(
            rows,
            key=lambda row: nulls_first_key(
                *(row[c] for c in exact_cols + double_cols)
            ),
        )

    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        approx_matches = {
            name: expected_row[name]
            for name in double_cols
            if None not in (actual_row[name], expected_row[name])
            and math.isclose(
                actual_row[name], expected_row[name], rel_tol=1e-9, abs_tol=1e-14
            )
        }
        assert {
            **actual_row,
            **approx_matches,
        } == expected_row, f"{actual_row} != {expected_row}"


@contextmanager
def running_ahead(request, check):
    """Run ``check`` in a thread pool for the module's selected tests that use the calling fixture.

    Yields futures keyed by test ID. Query planning dominates on small data, so the tests
    parallelize well.
    """
    with ThreadPoolExecutor(4) as pool:
        yield {
            item.nodeid: pool.submit(check, **item.callspec.params)
            for item in request.session.items
            if item.module is request.module
            and request.fixturename in item.fixturenames
        }
        pool.shutdown(cancel_futures=True)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffle_records(spark: SparkSession, job) -> int:
    """Run ``job`` and return the number of shuffle records written across all its stages."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        job()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_infos = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    num_records = 0
    for stage_id in {stage_id for info in job_infos for stage_id in info.stageIds}:
        # In long sessions the status store evicts skipped stages first; they wrote no shuffle data.
        with suppress(Py4JJavaError):
            num_records += (
                jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
            )
    return num_records


def list_data_files(folder: str) -> set[Path]:
    return set(Path(folder.removeprefix("file:")).rglob("*.parquet"))


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_after(spark: SparkSession, changes: int):
    """Allow ``changes`` DDL statements, then raise ``Stopped`` on the next one."""
    original_sql = spark.sql
    remaining = iter(range(changes))

    def patched_sql(statement, *args, **kwargs):
        if (
            statement.startswith(("CREATE", "ALTER", "DROP"))
            and next(remaining, None) is None
        ):
            raise Stopped
        return original_sql(statement, *args, **kwargs)

    with mock.patch.object(spark, "sql", patched_sql):
        yield


def inject_catalog_failures(spark: SparkSession, job):
    """Fail ``job`` at its first DDL statement, then its second and so on, until it succeeds.

    Yields after each failure so the caller can check the state visible to readers.
    """
    for allowed_changes in range(100):
        try:
            with stopping_after(spark, allowed_changes):
                job()
            return
        except Stopped:
            yield allowed_changes
    raise AssertionError("The job never finished")
