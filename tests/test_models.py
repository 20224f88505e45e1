"""Tests for SQL statements, models and projects."""

import json
from graphlib import CycleError
from pathlib import Path

import pytest

from quayhouse.plans.models import Model, SchemaTest, materialize_model
from quayhouse.plans.project import ModelTestError, Project, run_project
from quayhouse.plans.queries import run_model_project
from quayhouse.plans.statements import query_tables
from tests.support import run_sql, tuples


def test_parameter_binding_prevents_sql_injection(spark):
    # A synthetic SQL injection attempt.
    payload = "x' OR 1 = 1 --"
    assert tuples(query_tables(spark, "SELECT :text", {"text": payload})) == [
        (payload,)
    ]


def test_rebuild_can_change_materialization_and_keeps_previous_on_failure(
    spark, target
):
    for version, kind in enumerate(["view", "table", "table", "view", "view"]):
        materialize_model(spark, Model("m", f"SELECT {version} AS n", kind), target)
        for failing_kind in ("view", "table"):
            with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
                materialize_model(
                    spark, Model("m", "SELECT missing", failing_kind), target
                )
        assert tuples(spark.table(target.table)) == [(version,)]


@pytest.mark.parametrize(
    ("test", "violations"),
    [
        (SchemaTest("not_null", ("n",)), 2),
        (SchemaTest("unique", ("n",)), 2),
        (SchemaTest("accepted_values", ("n",), values=(1, 7)), 3),
        (SchemaTest("relationship", ("n",), parent="parents", parent_column="id"), 1),
        (SchemaTest("expression", expression="n > 1"), 1),
    ],
    ids=lambda value: getattr(value, "check", value),
)
def test_each_check_counts_its_violations(spark, test, violations):
    df = spark.createDataFrame(
        [(1,), (2,), (2,), (2,), (7,), (None,), (None,)], "n int"
    )
    spark.range(3).createOrReplaceTempView("first_three")
    assert tuples(test.violations(df, {"parents": "first_three"})) == [(violations,)]


def test_project_runs_in_dependency_order_until_schema_test_fails(
    spark, tmp_path, target
):
    (tmp_path / "a_last.sql").write_text("SELECT * FROM {{ ref('b_middle') }}")
    (tmp_path / "b_middle.sql").write_text(
        'SELECT id % 2 AS parity FROM {{ref("c_first")}}'
    )
    (tmp_path / "c_first.sql").write_text("SELECT * FROM range(5)")
    (tmp_path / "project.toml").write_text(
        '[models.b_middle]\nkind = "table"\ntests = [{ check = "unique", columns = ["parity"] }]'
    )
    with pytest.raises(ModelTestError, match="unique.parity. in 3 rows"):
        run_project(
            spark, Project.load(tmp_path), target.folder, prefix=f"{target.name}_"
        )

    assert not spark.catalog.tableExists(f"{target.table}_a_last")
    (log_file,) = Path(target.folder.removeprefix("file:")).glob("logs/models-*.jsonl")
    entries = [json.loads(line) for line in log_file.read_text().splitlines()]
    assert [entry["status"] for entry in entries] == ["ok", "ok", "error", "failed"]
    assert entries[0]["model"] == "c_first" and all(
        entry["logged_at"] for entry in entries
    )


def test_rejects_invalid_projects():
    cyclic_models = (
        Model("a", "TABLE {{ ref('b') }}"),
        Model("b", "TABLE {{ ref('a') }}"),
    )
    with pytest.raises(CycleError):
        Project(cyclic_models).in_build_order()
    with pytest.raises(ValueError, match="More than one"):
        Project(cyclic_models * 2)
    with pytest.raises(ValueError, match="kind"):
        Model("a", "SELECT 1", "snapshot")
    with pytest.raises(ValueError, match="parent"):
        SchemaTest("relationship", ("id",))


def test_bundled_project_builds_and_warns_on_orphan_coin_ids(spark, data_dir):
    run_log = run_model_project(spark, data_dir)
    built_models = tuples(
        run_log.filter("step LIKE 'build%' AND status = 'ok'"), "model"
    )
    assert built_models == sorted((model.name,) for model in Project.bundled().models)
    orphans_sql = (
        "SELECT count(DISTINCT id) AS n FROM crypto_ticks ANTI JOIN coins USING (id)"
    )
    (orphans,) = run_sql(data_dir, orphans_sql)
    assert tuples(run_log.filter("step = 'relationship(id)'"), "violations") == [
        (orphans["n"],)
    ]
