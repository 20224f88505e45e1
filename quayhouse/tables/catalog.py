"""Catalog helpers for publishing external tables and views. Data files are never modified."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif
from pyspark.sql.types import StructField, StructType

from quayhouse import storage
from quayhouse.functions.text import identifier, to_sql_literal
from quayhouse.operators.schema import added_fields
from quayhouse.tables.entry import CatalogEntry, Partition

log = logging.getLogger(__name__)

# Spark's placeholder for a null or empty partition value in a folder name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PROPERTY_PREFIX = "quayhouse."
_SUPERSEDED = "_SUPERSEDED"


class ManagedTableError(RuntimeError):
    """The name refers to a managed table, so dropping it would also delete its data files."""


class SupersededFolderError(ValueError):
    """The folder contains only stale or partial data for its table."""


def list_tables_with_prefix(
    spark: SparkSession, database: str, prefix: str
) -> list[str]:
    """Return the lowercase table and view names in ``database`` that start with ``prefix``."""
    rows = spark.sql(
        f"SHOW TABLES IN {database} LIKE {to_sql_literal(f'{prefix}*')}"
    ).collect()
    return sorted(row.tableName.lower() for row in rows)


def get_table_type(spark: SparkSession, name: str) -> str | None:
    """Return ``EXTERNAL``, ``MANAGED`` or ``VIEW``, or None if the table does not exist."""
    return (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )


def describe_table(spark: SparkSession, name: str) -> dict[str, str]:
    """Return ``DESCRIBE EXTENDED`` metadata, such as ``Location`` and ``Provider``."""
    return {
        label: value
        for label, value, _ in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
    }


def create_table(
    spark: SparkSession,
    name: str,
    folder: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    bucket_by: Sequence[str] = (),
    buckets: int | None = None,
) -> None:
    """Create an external Parquet table without registering any partitions."""
    partition_cols, bucket_cols = (
        ", ".join(map(identifier, cols)) for cols in (partition_by, bucket_by)
    )
    spark.sql(
        f"CREATE TABLE {name} ({_columns_ddl(schema)}) USING parquet "
        + (f"PARTITIONED BY ({partition_cols}) " if partition_by else "")
        + (f"CLUSTERED BY ({bucket_cols}) INTO {buckets:d} BUCKETS " if buckets else "")
        + f"LOCATION {to_sql_literal(folder)}"
    )


def register_table(
    spark: SparkSession,
    name: str,
    folder: str,
    schema: StructType | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Register a Parquet folder and its partitions as ``name``, replacing any existing entry.

    Superseded folders are rejected because registering them would restore stale rows.
    """
    folder = storage.qualify_path(spark, folder)
    if _is_superseded(spark, folder):
        raise SupersededFolderError(
            f"{folder} does not hold its table's current rows; reopen the table's target folder"
        )
    schema = schema or spark.read.parquet(folder).schema
    entry = build_entry_from_folder(spark, folder, schema, partition_by)
    if partition_by:
        _replace_entry(spark, name, entry)
    else:
        publish_entry(spark, name, entry)


def publish_entry(spark: SparkSession, name: str, entry: CatalogEntry) -> None:
    """Create or update ``name`` as an unbucketed external table matching ``entry``.

    If the schema is unchanged or only gains columns, the switch takes one atomic statement, or
    one per changed partition. Otherwise the table is replaced and is briefly unavailable.
    """
    current = _read_unbucketed_entry(spark, name)
    if current is None or not _is_schema_extension(entry, current):
        _replace_entry(spark, name, entry)
        return
    add_columns(spark, name, added_fields(current.schema, entry.schema))
    if entry.location != current.location:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {to_sql_literal(entry.location)}")
    changed_partitions = dict(entry.partitions.items() - current.partitions.items())
    set_partition_locations(spark, name, entry.partition_by, changed_partitions)
    drop_partitions(
        spark, name, entry.partition_by, current.partitions.keys() - entry.partitions
    )


def create_from_entry(
    spark: SparkSession,
    name: str,
    entry: CatalogEntry,
    bucket_by: Sequence[str] = (),
    buckets: int | None = None,
) -> None:
    """Create an external table from ``entry`` and register all its partitions."""
    create_table(
        spark,
        name,
        entry.location,
        entry.schema,
        entry.partition_by,
        bucket_by,
        buckets,
    )
    set_partition_locations(spark, name, entry.partition_by, entry.partitions)


def read_entry(spark: SparkSession, name: str) -> CatalogEntry:
    """Read an external table's metadata from the catalog without listing files."""
    # SQL returns only one partition location per statement, so query the JVM catalog directly.
    state = spark._jsparkSession.sessionState()
    schema = spark.table(name).schema
    table_id = state.sqlParser().parseTableIdentifier(name)
    metadata = state.catalog().getTableMetadata(table_id)
    location = storage.qualify_path(spark, metadata.location())
    if not (depth := metadata.partitionColumnNames().size()):
        return CatalogEntry(location, schema)
    partition_iter = (
        state.catalog()
        .listPartitions(table_id, spark._jvm.scala.Option.empty())
        .iterator()
    )
    folders = {}
    while partition_iter.hasNext():
        folder = storage.qualify_path(spark, partition_iter.next().location())
        folders[_parse_partition("/".join(folder.split("/")[-depth:]))] = folder
    return CatalogEntry(location, schema, tuple(schema.names[-depth:]), folders)


def build_entry_from_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> CatalogEntry:
    """Build a catalog entry from the output folder of a single write."""
    folders = (
        discover_partitions(spark, folder, len(partition_by)) if partition_by else {}
    )
    return CatalogEntry(folder, schema, tuple(partition_by), folders)


def sync_partitions(spark: SparkSession, name: str) -> None:
    """Discover and register new partitions in the table's folder.

    Existing partitions keep their locations, and partitions removed by a write are not restored.
    """
    entry = read_entry(spark, name)
    if entry.partition_by and storage.exists(spark, entry.location):
        discovered = discover_partitions(spark, entry.location, len(entry.partition_by))
        new_partitions = {
            partition: folder
            for partition, folder in discovered.items()
            if partition not in entry.partitions and not _is_superseded(spark, folder)
        }
        set_partition_locations(spark, name, entry.partition_by, new_partitions)


def mark_superseded(spark: SparkSession, folder: str) -> None:
    """Write a marker file flagging a table or partition folder as stale or incomplete."""
    storage.touch(spark, f"{folder}/{_SUPERSEDED}")


def publish_view(spark: SparkSession, name: str, select: str) -> None:
    """Create a view, or alter an existing one in place so it stays available to readers."""
    table_type = get_table_type(spark, name)
    if table_type not in (None, "VIEW"):
        # Analyze the query first so an invalid one fails before the existing table is dropped.
        spark.sql(select)
        drop(spark, name)
    spark.sql(
        f"{'ALTER' if table_type == 'VIEW' else 'CREATE'} VIEW {name} AS {select}"
    )


def drop(spark: SparkSession, name: str) -> bool:
    """Drop a view or external table from the catalog and return whether it existed."""
    table_type = get_table_type(spark, name)
    _raise_if_managed(name, table_type)
    if table_type is not None:
        spark.sql(
            f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} IF EXISTS {name}"
        )
    return table_type is not None


def drop_tables(spark: SparkSession, names: Iterable[str]) -> dict[str, str]:
    """Drop tables, continuing on failure. Return ``dropped``, ``absent`` or ``failed`` for each."""
    statuses = {}
    for name in names:
        try:
            statuses[name] = "dropped" if drop(spark, name) else "absent"
        except (AnalysisException, ManagedTableError) as error:
            log.warning("Dropping %s failed: %s", name, error)
            statuses[name] = "failed"
    return statuses


def add_columns(spark: SparkSession, name: str, fields: Sequence[StructField]) -> None:
    """Add nullable columns to a table. They read as null for existing files."""
    if fields:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({_columns_ddl(fields)})")


def properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Return the properties stored by ``set_properties``, or ``{}`` if the table does not exist."""
    if not spark.catalog.tableExists(name):
        return {}
    return {
        key.removeprefix(_PROPERTY_PREFIX): value
        for key, value in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
        if key.startswith(_PROPERTY_PREFIX)
    }


def set_properties(spark: SparkSession, name: str, **values: object) -> None:
    """Set ``values`` as table or view properties in a single statement."""
    assignments = ", ".join(
        f"{to_sql_literal(_PROPERTY_PREFIX + key)} = {to_sql_literal(str(value))}"
        for key, value in values.items()
    )
    statement = "ALTER VIEW" if get_table_type(spark, name) == "VIEW" else "ALTER TABLE"
    spark.sql(f"{statement} {name} SET TBLPROPERTIES ({assignments})")


def partitions(
    spark: SparkSession, name: str, having: Mapping[str, str] | None = None
) -> set[Partition]:
    """Return the registered partitions, optionally filtered by the partition spec ``having``."""
    clause = _partition_clause(list(having), tuple(having.values())) if having else ""
    rows = spark.sql(f"SHOW PARTITIONS {name} {clause}").collect()
    return {_parse_partition(row.partition) for row in rows}


def collect_partitions(rows: DataFrame, partition_by: Sequence[str]) -> set[Partition]:
    """Collect the distinct partition values in ``rows``."""
    string_cols = [nullif(col(name).cast("string"), lit("")) for name in partition_by]
    return {
        tuple(row)
        for row in rows.select(*partition_by).distinct().select(*string_cols).collect()
    }


def partition_filter(
    schema: StructType,
    partition_by: Sequence[str],
    selected_partitions: Iterable[Partition],
) -> str:
    """Build a SQL predicate that matches ``selected_partitions`` and prunes all others."""
    types = {field.name.lower(): field.dataType.simpleString() for field in schema}

    def build_equality_predicate(name: str, value: str | None) -> str:
        # Spark pushes "=" down to the Hive metastore, whose filters cannot quote every value.
        operator = "<=>" if value is None or set(value) & set("'\"\\") else "="
        return f"{identifier(name)} {operator} CAST({to_sql_literal(value)} AS {types[name.lower()]})"

    predicates = [
        " AND ".join(map(build_equality_predicate, partition_by, values))
        for values in selected_partitions
    ]
    return " OR ".join(sorted(predicates)) or "false"


def discover_partitions(
    spark: SparkSession, folder: str, depth: int
) -> dict[Partition, str]:
    """Find the partitions under ``folder`` and their paths, given ``depth`` partition columns."""
    leaves = [folder]
    for _ in range(depth):
        children = [
            child
            for parent in leaves
            for child in storage.list_subfolders(spark, parent)
        ]
        leaves = [child for child in children if "=" in child.rpartition("/")[2]]
    return {_parse_partition(leaf.removeprefix(f"{folder}/")): leaf for leaf in leaves}


def set_partition_locations(
    spark: SparkSession,
    name: str,
    partition_by: Sequence[str],
    folders: Mapping[Partition, str],
) -> None:
    """Set each partition's location, adding any partitions missing from the table."""
    if not folders:
        return
    # Streams add partitions indefinitely, so restrict the listing to the numeric partition
    # values that are constant across this write.
    partial_spec = {
        column: values[0]
        for column, values in zip(partition_by, zip(*folders, strict=True), strict=True)
        if len(set(values)) == 1 and str(values[0]).isdigit()
    }
    existing = partitions(spark, name, partial_spec)
    add_clauses = [
        f"{_partition_clause(partition_by, partition)} LOCATION {to_sql_literal(folder)}"
        for partition, folder in folders.items()
        if partition not in existing
    ]
    if add_clauses:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(add_clauses)}")
    for partition in existing.intersection(folders):
        clause = _partition_clause(partition_by, partition)
        spark.sql(
            f"ALTER TABLE {name} {clause} SET LOCATION {to_sql_literal(folders[partition])}"
        )


def drop_partitions(
    spark: SparkSession,
    name: str,
    partition_by: Sequence[str],
    doomed: Iterable[Partition],
) -> None:
    """Drop the given partitions from an external table's catalog entry."""
    if clauses := [_partition_clause(partition_by, partition) for partition in doomed]:
        _raise_if_managed(name, get_table_type(spark, name))
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(clauses)}")


def _raise_if_managed(name: str, kind: str | None) -> None:
    if kind == "MANAGED":
        raise ManagedTableError(
            f"{name} is a managed table; drop it yourself or use another name"
        )


def _is_superseded(spark: SparkSession, folder: str) -> bool:
    return storage.exists(spark, f"{folder}/{_SUPERSEDED}")


def _replace_entry(spark: SparkSession, name: str, entry: CatalogEntry) -> None:
    """Replace a table via a staging table, so readers never see a partial replacement."""
    table_type = get_table_type(spark, name)
    _raise_if_managed(name, table_type)
    staging_table = name if table_type is None else f"{name}_{storage.unique_suffix()}"
    create_from_entry(spark, staging_table, entry)
    if table_type is not None:
        drop(spark, name)
        spark.sql(f"ALTER TABLE {staging_table} RENAME TO {name}")


def _read_unbucketed_entry(spark: SparkSession, name: str) -> CatalogEntry | None:
    """Return the entry for ``name`` if it is an unbucketed external Parquet table, else None."""
    metadata = describe_table(spark, name) if spark.catalog.tableExists(name) else {}
    is_parquet = metadata.get("Provider", "").lower() == "parquet"
    is_supported = (
        is_parquet and metadata["Type"] == "EXTERNAL" and "Num Buckets" not in metadata
    )
    return read_entry(spark, name) if is_supported else None


def _is_schema_extension(entry: CatalogEntry, current: CatalogEntry) -> bool:
    """Return whether ``entry`` has the same columns as ``current``, allowing appended data columns."""

    def get_columns(table: CatalogEntry, is_partition: bool) -> list[str]:
        fields = [
            f for f in table.schema if (f.name in table.partition_by) == is_partition
        ]
        return [field.simpleString() for field in fields]

    old_cols = get_columns(current, False)
    new_cols = get_columns(entry, False)
    return (
        get_columns(entry, True) == get_columns(current, True)
        and new_cols[: len(old_cols)] == old_cols
    )


def _columns_ddl(fields: Iterable[StructField]) -> str:
    schema = StructType([StructField(field.name, field.dataType) for field in fields])
    return schema.toNullable().toDDL()


def _partition_clause(partition_by: Sequence[str], partition: Partition) -> str:
    pairs = zip(partition_by, partition, strict=True)
    return f"PARTITION ({', '.join(f'{identifier(c)} = {to_sql_literal(v)}' for c, v in pairs)})"


def _parse_partition(path: str) -> Partition:
    values = [unquote(segment.partition("=")[2]) for segment in path.split("/")]
    return tuple(None if value == _NULL_PARTITION else value for value in values)
