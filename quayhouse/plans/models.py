"""SQL models: named SELECT statements materialized as views or tables, with data quality tests."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from quayhouse.operators.columns import all_not_null
from quayhouse.plans.statements import resolve_table_refs, extract_table_refs
from quayhouse.quality.validation import find_orphan_keys
from quayhouse.tables import CopyOnWriteTable, Target, catalog

MATERIALIZATIONS = ("view", "table")
SEVERITIES = ("error", "warn")

# Required settings for each check type.
_CHECKS = {
    "not_null": ("columns",),
    "unique": ("columns",),
    "accepted_values": ("columns", "values"),
    "relationship": ("columns", "parent"),
    "expression": ("expression",),
}


@dataclass(frozen=True)
class SchemaTest:
    """A data quality test on a model. With severity ``error``, a violation stops the run.

    ``not_null`` and ``unique`` apply to ``columns`` together. ``accepted_values`` restricts one
    column to ``values``. ``relationship`` checks that each value of one column exists in
    ``parent_column`` of the model or table ``parent``. ``expression`` is a SQL predicate that
    must not be false for any row. Nulls violate only ``not_null``.
    """

    check: str
    columns: tuple[str, ...] = ()
    values: tuple[object, ...] = ()
    parent: str | None = None
    parent_column: str | None = None
    expression: str | None = None
    severity: str = "error"

    def __post_init__(self) -> None:
        if self.check not in _CHECKS:
            raise ValueError(
                f"Unknown check {self.check!r}; use one of {list(_CHECKS)}"
            )
        if self.severity not in SEVERITIES:
            raise ValueError(
                f"Unknown severity {self.severity!r}; use one of {SEVERITIES}"
            )
        if missing := [
            setting for setting in _CHECKS[self.check] if not getattr(self, setting)
        ]:
            raise ValueError(f"A test of kind {self.check} needs {missing}")
        if self.check in ("accepted_values", "relationship") and len(self.columns) != 1:
            raise ValueError(
                f"A test of kind {self.check} applies to exactly one column"
            )

    @property
    def label(self) -> str:
        """The test name used in logs."""
        return f"{self.check}({self.expression or ', '.join(self.columns)})"

    def violations(self, df: DataFrame, tables: Mapping[str, str]) -> DataFrame:
        """Return a single-row DataFrame with the number of ``violations`` in ``df``."""
        match self.check:
            case "not_null":
                failures_df = df.filter(~all_not_null(self.columns)).select(lit(1))
            case "unique":
                grouped = df.filter(all_not_null(self.columns)).groupBy(*self.columns)
                failures_df = grouped.agg((count("*") - 1).alias("_surplus")).select(
                    "_surplus"
                )
            case "accepted_values":
                failures_df = df.filter(
                    ~col(self.columns[0]).isin(*self.values)
                ).select(lit(1))
            case "relationship":
                (column,) = self.columns
                parent_df = df.sparkSession.table(tables.get(self.parent, self.parent))
                orphans_df = find_orphan_keys(
                    df, column, parent_df, self.parent_column or column
                )
                failures_df = orphans_df.select("row_count")
            case _:
                failures_df = df.filter(~expr(self.expression)).select(lit(1))
        return failures_df.toDF("rows").agg(
            coalesce(F.sum("rows"), lit(0)).alias("violations")
        )


@dataclass(frozen=True)
class Model:
    """A SELECT that references inputs as ``{{ ref('name') }}``, with materialization settings."""

    name: str
    sql: str
    kind: str = "view"
    partition_by: tuple[str, ...] = ()
    tests: tuple[SchemaTest, ...] = ()

    def __post_init__(self) -> None:
        if self.kind not in MATERIALIZATIONS:
            raise ValueError(
                f"Model {self.name} has kind {self.kind!r}; use one of {MATERIALIZATIONS}"
            )

    @property
    def inputs(self) -> set[str]:
        """The upstream models and tables referenced by this model's SQL and tests."""
        parents = {test.parent for test in self.tests if test.parent} - {self.name}
        return extract_table_refs(self.sql) | parents


def materialize_model(
    spark: SparkSession,
    model: Model,
    target: Target,
    tables: Mapping[str, str] | None = None,
) -> str:
    """Publish ``model`` to ``target``, replacing any previous build, and return its catalog name.

    A table is fully written before its catalog entry is updated, so a failed build leaves the
    previous one in place.
    """
    query = resolve_table_refs(model.sql, tables or {})
    if model.kind == "view":
        catalog.publish_view(spark, target.table, query)
    else:
        CopyOnWriteTable(spark, target, model.partition_by).overwrite(spark.sql(query))
    return target.table
