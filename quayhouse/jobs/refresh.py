"""Scheduled refresh: load the keyed tables, validate them, then rebuild the SQL models."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from quayhouse.domain.ticks import BY_EVENT_TIME, REQUIRED_SCHEMA
from quayhouse.jobs.ticks import ingest_ticks
from quayhouse.operators.keyed import MergeRule
from quayhouse.plans.project import Project, ProjectRun, run_project
from quayhouse.quality.validation import require_valid
from quayhouse.sources.jdbc import Source, source_schema
from quayhouse.tables import Target

log = logging.getLogger(__name__)


class StageFailedError(RuntimeError):
    """Raised when a refresh stage fails. Downstream stages are not run."""

    def __init__(self, stage: str, cause: Exception) -> None:
        super().__init__(f"Stage {stage} failed: {cause}")
        self.stage = stage


@dataclass(frozen=True)
class TableLoad:
    """Load configuration for one table: a source with any schema, a target and a merge rule.

    The published table must have the ``required`` columns, which default to the source schema.
    """

    source: Source
    target: Target
    rule: MergeRule
    buckets: int | None = None
    required: StructType | None = None


def refresh_tables(
    spark: SparkSession,
    loads: Sequence[TableLoad],
    project: Project | None = None,
    tables: Mapping[str, str] | None = None,
    model_prefix: str = "",
) -> ProjectRun | None:
    """Run ``load`` and ``validate`` for each table, then ``models``; stop at the first failure.

    Models reference each loaded table by its target name, and ``tables`` maps their other inputs
    to catalog names. Models are published to the first target's database, with their data and
    logs in its directory. All tables remain readable during the refresh.
    """
    for load in loads:
        with _stage_context("load"):
            table = ingest_ticks(
                spark,
                load.source,
                load.target,
                load.rule,
                buckets=load.buckets,
                drop_first=False,
            )
        with _stage_context("validate"):
            expected_schema = load.required or source_schema(spark, load.source)
            require_valid(table.read(), expected_schema, load.rule.key)
    if project is None:
        return None
    with _stage_context("models"):
        base_target = loads[0].target
        inputs = {
            **(tables or {}),
            **{load.target.name: load.target.table for load in loads},
        }
        return run_project(
            spark,
            project,
            base_target.folder,
            inputs,
            base_target.database,
            model_prefix,
        )


def refresh_warehouse(
    spark: SparkSession,
    source: Source,
    target: Target,
    project: Project,
    tables: Mapping[str, str] | None = None,
    *,
    rule: MergeRule = BY_EVENT_TIME,
    buckets: int | None = None,
    required: StructType = REQUIRED_SCHEMA,
    model_prefix: str = "",
) -> ProjectRun:
    """Run ``refresh_tables`` for a single tick table, exposed to the models as ``ticks``."""
    load = TableLoad(source, target, rule, buckets, required)
    inputs = {**(tables or {}), "ticks": target.table}
    return refresh_tables(spark, [load], project, inputs, model_prefix)


@contextmanager
def _stage_context(name: str) -> Iterator[None]:
    log.info("Stage %s started", name)
    try:
        yield
    except Exception as error:
        raise StageFailedError(name, error) from error
    log.info("Stage %s finished", name)
