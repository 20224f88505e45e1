"""A project is a folder of SQL models that are built and tested in dependency order."""

import functools
import json
import logging
import tomllib
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from graphlib import TopologicalSorter
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quayhouse import storage
from quayhouse.plans.models import Model, SchemaTest, materialize_model
from quayhouse.tables import Target

log = logging.getLogger(__name__)

_LOG_SCHEMA = (
    "logged_at timestamp, model string, step string, status string, violations bigint, "
    "detail string"
)


class ModelTestError(RuntimeError):
    """Raised when a model fails a test with severity ``error``."""


@dataclass(frozen=True)
class Project:
    """A collection of models that may depend on each other."""

    models: tuple[Model, ...]

    def __post_init__(self) -> None:
        names = [model.name for model in self.models]
        if duplicates := {name for name in names if names.count(name) > 1}:
            raise ValueError(f"More than one model is called {sorted(duplicates)}")

    @classmethod
    def load(cls, folder: str | Path) -> "Project":
        """Load every ``<name>.sql`` under ``folder`` as a model.

        Models default to views with no tests. Set ``kind``, ``partition_by`` or ``tests``
        under ``[models.<name>]`` in ``project.toml`` to override the defaults.
        """
        files = sorted(Path(folder).rglob("*.sql"))
        if not files:
            raise FileNotFoundError(f"{folder} holds no .sql files")
        manifest = Path(folder, "project.toml")
        config = tomllib.loads(manifest.read_text("utf-8") if manifest.exists() else "")
        model_configs = config.get("models", {})
        if unknown := set(model_configs) - {file.stem for file in files}:
            raise ValueError(
                f"{manifest} describes models that have no file: {sorted(unknown)}"
            )
        return cls(
            tuple(_read_model(file, model_configs.get(file.stem, {})) for file in files)
        )

    @classmethod
    def bundled(cls, name: str = "warehouse") -> "Project":
        """Load a bundled project. The default one reads ticks, posts, coins and venues."""
        with resources.as_file(resources.files(__package__) / name) as folder:
            return cls.load(folder)

    def in_build_order(self) -> list[Model]:
        """Return the models in topological order. A cycle raises ``graphlib.CycleError``."""
        by_name = {model.name: model for model in self.models}
        graph = {
            name: sorted(model.inputs & set(by_name)) for name, model in by_name.items()
        }
        return [by_name[name] for name in TopologicalSorter(graph).static_order()]

    def needed_for(self, *names: str) -> "Project":
        """Return a project with only the named models and their upstream dependencies."""
        if unknown := set(names) - {model.name for model in self.models}:
            raise ValueError(f"The project has no models called {sorted(unknown)}")
        selected = set(names)
        for model in reversed(self.in_build_order()):
            if model.name in selected:
                selected |= model.inputs
        return Project(tuple(model for model in self.models if model.name in selected))


@dataclass(frozen=True)
class ProjectRun:
    """The result of a run: the catalog name of each model and input, and the log file path."""

    tables: Mapping[str, str]
    log_file: str

    def read_log(self, spark: SparkSession) -> DataFrame:
        """Read the run log: one row per build or test step, with its timestamp and status."""
        return spark.read.json(self.log_file, schema=_LOG_SCHEMA)


def run_project(
    spark: SparkSession,
    project: Project,
    folder: str,
    inputs: Mapping[str, str] | None = None,
    database: str = "default",
    prefix: str = "",
) -> ProjectRun:
    """Build and test each model as ``<database>.<prefix><name>``, stopping at the first failure.

    ``inputs`` maps source tables to their catalog names. Materialized models are written
    under ``folder``, and each run writes a timestamped log to ``<folder>/logs``.
    """
    models = project.in_build_order()
    targets = {
        model.name: Target(prefix + model.name, folder, database) for model in models
    }
    tables = {
        **(inputs or {}),
        **{name: target.table for name, target in targets.items()},
    }
    started_at = f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}"
    log_file = f"{folder}/logs/models-{started_at}-{storage.unique_suffix()}.jsonl"

    with storage.line_writer(spark, log_file) as write:
        for model in models:
            log_step = functools.partial(_log_step, write, model.name)
            step = f"build {model.kind}"
            try:
                name = materialize_model(spark, model, targets[model.name], tables)
                log_step(step, "ok", detail=name)
                step = "test"
                _run_model_tests(spark.table(name), model, tables, log_step)
            except Exception as error:
                log_step(step, "failed", detail=str(error))
                raise
    return ProjectRun(tables, log_file)


def _run_model_tests(
    df: DataFrame, model: Model, tables: Mapping[str, str], log_step: Callable
) -> None:
    """Run all of a model's tests in a single query and log each result."""
    if not model.tests:
        return
    count_dfs = [
        test.violations(df, tables).select(lit(index), "violations")
        for index, test in enumerate(model.tests)
    ]
    errors = []
    for index, violations in sorted(
        functools.reduce(lambda a, b: a.union(b), count_dfs).collect()
    ):
        test = model.tests[index]
        log_step(
            test.label, test.severity if violations else "ok", violations=violations
        )
        if violations and test.severity == "error":
            errors.append(f"{test.label} in {violations} rows")
    if errors:
        raise ModelTestError(f"Model {model.name} violates {'; '.join(errors)}")


def _log_step(
    write: Callable[[str], None], model: str, step: str, status: str, **more
) -> None:
    log.info("%s: %s: %s", model, step, status)
    now = datetime.now(UTC).isoformat()
    write(
        json.dumps(
            {"logged_at": now, "model": model, "step": step, "status": status, **more}
        )
    )


def _read_model(file: Path, config: Mapping[str, object]) -> Model:
    tests = tuple(
        SchemaTest(**_lists_to_tuples(test)) for test in config.get("tests", ())
    )
    return Model(
        file.stem,
        file.read_text("utf-8"),
        **{**_lists_to_tuples(config), "tests": tests},
    )


def _lists_to_tuples(config: Mapping[str, object]) -> dict[str, object]:
    return {key: tuple(v) if isinstance(v, list) else v for key, v in config.items()}
