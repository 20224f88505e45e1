"""Key-based deduplication and upserts.

Deduplication uses regular aggregates, so partial aggregation reduces each task's input to
one row per key before the shuffle. Skewed keys therefore add no extra cost.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from quayhouse.functions.text import identifier
from quayhouse.operators.columns import require_non_null_keys
from quayhouse.operators.schema import align_to_schema, evolve_schema

# Supported column aggregates, mapped to the equivalent SQL for merging two values.
_PAIRWISE_MERGE_SQL = {
    "min": "least({a}, {b})",
    "max": "greatest({a}, {b})",
    "sum": "coalesce({a} + {b}, {a}, {b})",
}


@dataclass(frozen=True)
class MergeRule:
    """Defines how rows with the same key are merged into one row.

    The greatest row by ``order_by`` is selected as a whole, with nulls ranking lowest. The
    remaining columns break ties, so the result is deterministic across task retries.
    Columns in ``combine`` are instead aggregated over all versions with ``min``, ``max`` or
    ``sum``. Merging incrementally gives the same result as merging all rows at once.
    """

    key: tuple[str, ...]
    order_by: tuple[str, ...] = ()
    combine: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.key or isinstance(self.key, str) or isinstance(self.order_by, str):
            raise ValueError(
                "key and order_by must be tuples of names, and key cannot be empty"
            )
        if unsupported := set(self.combine.values()) - set(_PAIRWISE_MERGE_SQL):
            raise ValueError(
                f"Cannot combine by {sorted(unsupported)}; use one of {list(_PAIRWISE_MERGE_SQL)}"
            )

    def within(self, *columns: str) -> "MergeRule":
        """Return a copy of this rule with ``columns`` added to the key."""
        return replace(self, key=tuple(dict.fromkeys([*self.key, *columns])))

    def then_by(self, column: str) -> "MergeRule":
        """Return a copy of this rule with ``column`` appended to ``order_by`` as a tiebreaker."""
        return replace(self, order_by=tuple(dict.fromkeys([*self.order_by, column])))

    def expressions(self, schema: StructType) -> tuple[list[str], list[str]]:
        """Return the SQL aggregates and final projection for merging rows of ``schema``.

        DataFrames and catalog views share these expressions to keep their results consistent.
        """
        row_sql, rank_sql, projection = self._contest(schema)
        aggregates = [
            _cast_and_alias(f"{agg_func}({identifier(name)})", name, agg_func, schema)
            for name, agg_func in self.combine.items()
        ]
        if row_sql is not None:
            latest_sql = (
                f"max({row_sql})"
                if row_sql == rank_sql
                else f"max_by({row_sql}, {rank_sql})"
            )
            aggregates.append(f"{latest_sql} AS _winner")
        return aggregates, projection

    def select_from(self, source_sql: str, schema: StructType) -> str:
        """Build a SELECT that merges the rows of the query ``source_sql``."""
        aggregates, projection = self.expressions(schema)
        key = [identifier(name) for name in self.key]
        return (
            f"SELECT {', '.join(projection)} FROM ("
            f"SELECT {', '.join(key + aggregates)} FROM ({source_sql}) GROUP BY {', '.join(key)})"
        )

    def select_from_join(
        self, left_sql: str, right_sql: str, schema: StructType
    ) -> str:
        """Build a SELECT that merges two SQL queries, each with one row per key.

        Unlike an aggregate over their union, the join does not shuffle a side that is bucketed.
        """
        row_sql, rank_sql, projection = self._contest(schema)
        key = [identifier(name) for name in self.key]
        input_exprs, merged_exprs = [*key, *map(identifier, self.combine)], list(key)
        for name, agg_func in self.combine.items():
            pairwise_sql = _PAIRWISE_MERGE_SQL[agg_func].format(
                a=f"a.{identifier(name)}", b=f"b.{identifier(name)}"
            )
            merged_exprs.append(_cast_and_alias(pairwise_sql, name, agg_func, schema))
        if row_sql is not None:
            input_exprs += [f"{row_sql} AS _row", f"{rank_sql} AS _rank"]
            merged_exprs.append(
                "if(a._rank IS NULL OR b._rank > a._rank, b._row, a._row) AS _winner"
            )
        a, b = (
            f"(SELECT {', '.join(input_exprs)} FROM ({query}))"
            for query in (left_sql, right_sql)
        )
        return (
            f"SELECT {', '.join(projection)} FROM ("
            f"SELECT {', '.join(merged_exprs)} FROM {a} a FULL JOIN {b} b USING ({', '.join(key)}))"
        )

    def _contest(self, schema: StructType) -> tuple[str | None, str | None, list[str]]:
        """Return SQL for the payload struct, its sort key, and the projection that unpacks it."""
        fields = {column.name.lower(): column for column in schema}
        required_columns = [*self.key, *self.order_by, *self.combine]
        if missing := [name for name in required_columns if name.lower() not in fields]:
            raise ValueError(
                f"The merge rule needs columns that the rows lack: {missing}"
            )

        non_payload_columns = {name.lower() for name in (*self.key, *self.combine)}
        projection = [
            (
                identifier(column.name)
                if name in non_payload_columns
                else f"_winner.{identifier(column.name)}"
            )
            for name, column in fields.items()
        ]
        sort_columns = dict.fromkeys([*map(str.lower, self.order_by), *fields])
        payload_types = {
            identifier(fields[name].name): fields[name].dataType
            for name in sort_columns
            if name not in non_payload_columns
        }
        if not payload_types:
            return None, None, projection
        sort_exprs = [
            c if _is_orderable(dtype) else f"to_json({c})"
            for c, dtype in payload_types.items()
        ]
        return (
            f"struct({', '.join(payload_types)})",
            f"struct({', '.join(sort_exprs)})",
            projection,
        )


def merge_versions(df: DataFrame, rule: MergeRule) -> DataFrame:
    """Merge to one row per key using ``rule``, treating null as a regular key value."""
    aggregates, projection = rule.expressions(df.schema)
    if not aggregates:
        return df.distinct()
    return df.groupBy(*rule.key).agg(*map(F.expr, aggregates)).selectExpr(*projection)


def latest_per_key(df: DataFrame, rule: MergeRule) -> DataFrame:
    """Deduplicate to one row per record key using ``rule``. A null key fails the job."""
    return require_non_null_keys(merge_versions(df, rule), rule.key)


def insert(current_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Append ``batch_df`` without deduplicating. Columns missing on either side become null."""
    evolve_schema(current_df.schema, batch_df.schema)
    return current_df.unionByName(batch_df, allowMissingColumns=True)


def upsert(
    current_df: DataFrame,
    batch_df: DataFrame,
    rule: MergeRule,
    within: Sequence[str] = (),
) -> DataFrame:
    """Insert new keys, update matched keys using ``rule`` and keep all other rows.

    Incoming rows take precedence on ties. The rule's ordering resolves conflicts: order by
    event time first to ignore stale rows, or by batch ID first for last-write-wins. With
    ``within``, keys are unique only within each group of those columns.
    """
    versions_df = insert(
        current_df.withColumn("_incoming", lit(False)),
        require_non_null_keys(batch_df, rule.key).withColumn("_incoming", lit(True)),
    )
    return merge_versions(versions_df, rule.within(*within).then_by("_incoming")).drop(
        "_incoming"
    )


def upsert_matched(
    current_df: DataFrame,
    batch_df: DataFrame,
    rule: MergeRule,
    within: Sequence[str] = (),
) -> DataFrame:
    """Upsert into a large table, merging only the rows whose key appears in ``batch_df``.

    Unmatched rows pass through an anti join, which avoids shuffling them if the batch is small
    enough for Spark to broadcast its keys.
    """
    keys_df = batch_df.select(*rule.key)
    matched_df, unmatched_df = (
        current_df.join(keys_df, list(rule.key), how).select(
            *map(identifier, current_df.columns)
        )
        for how in ("left_semi", "left_anti")
    )
    return insert(unmatched_df, upsert(matched_df, batch_df, rule, within))


def classify_changes(
    current_df: DataFrame, batch_df: DataFrame, rule: MergeRule
) -> DataFrame:
    """Dry-run ``upsert``, returning the latest incoming row per key with its ``change_kind``.

    ``change_kind`` is ``insert``, ``update`` or ``stale``. ``stored`` holds the ordering columns
    of the matching stored row. Only the key and ordering columns of ``current_df`` are read.
    """
    stored_df = align_to_schema(
        current_df, evolve_schema(current_df.schema, batch_df.schema)
    ).select(*rule.key, struct(*rule.order_by).alias("stored"))
    change_kind = (
        when(col("stored").isNull(), "insert")
        .when(struct(*rule.order_by) < col("stored"), "stale")
        .otherwise("update")
    )
    joined_df = latest_per_key(batch_df, rule).join(stored_df, list(rule.key), "left")
    return joined_df.withColumn("change_kind", change_kind)


def last_known_values(
    df: DataFrame,
    rule: MergeRule,
    columns: Sequence[str],
    previous_df: DataFrame | None = None,
) -> DataFrame:
    """Upsert each column independently, so that nulls never overwrite existing values.

    Each of ``columns`` becomes a struct of its last non-null ``value`` and the ordering
    columns of the source row. Pass an earlier result as ``previous_df`` to update it
    incrementally; batches may arrive in any order.
    """
    incoming_df = require_non_null_keys(df, rule.key).select(
        *rule.key,
        *[
            when(
                col(name).isNotNull(), struct(*rule.order_by, col(name).alias("value"))
            ).alias(name)
            for name in columns
        ],
    )
    versions_df = (
        incoming_df if previous_df is None else previous_df.unionByName(incoming_df)
    )
    return merge_versions(
        versions_df, MergeRule(rule.key, combine=dict.fromkeys(columns, "max"))
    )


def _cast_and_alias(expr: str, name: str, agg_func: str, schema: StructType) -> str:
    """Alias ``expr`` as ``name``, casting sums back so repeated merges do not widen the type."""
    if agg_func == "sum":
        (column,) = [column for column in schema if column.name.lower() == name.lower()]
        expr = f"CAST({expr} AS {column.dataType.simpleString()})"
    return f"{expr} AS {identifier(name)}"


def _is_orderable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_orderable(struct_field.dataType) for struct_field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_orderable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)
