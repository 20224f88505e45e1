"""Catalog metadata for external tables, with backups stored alongside the data.

A target folder contains the output of many writes, and the catalog tracks which are current. This
metadata is backed up to the folder after each change, so a table can be read or re-registered
without the catalog. Only the latest backup is used; it is not a transaction log.
"""

import functools
import json
from collections import defaultdict
from collections.abc import Mapping
from contextlib import suppress
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayhouse import storage
from quayhouse.tables.target import Target

Partition = tuple[str | None, ...]
"""The values of a table's partition columns, as strings."""

_ENTRY_FILE_NAME = "entry.json"


@dataclass(frozen=True)
class CatalogEntry:
    """The schema, table location and partition locations of an external Parquet table."""

    location: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    partitions: Mapping[Partition, str] = field(default_factory=dict)

    @property
    def folders(self) -> list[str]:
        """The folders containing the table's data files."""
        return list(self.partitions.values()) if self.partition_by else [self.location]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table directly from its Parquet files."""
        folders_by_base_path = defaultdict(list)
        for folder in self.folders:
            folders_by_base_path[folder.rsplit("/", len(self.partition_by))[0]].append(
                folder
            )
        dfs = [
            spark.read.schema(self.schema)
            .option("basePath", base_path)
            .parquet(*folders)
            for base_path, folders in folders_by_base_path.items()
        ]
        if not dfs:
            return spark.createDataFrame([], self.schema)
        return functools.reduce(lambda acc, df: acc.unionByName(df), dfs)


@dataclass(frozen=True)
class SavedTable:
    """A backup of a table's properties and its components' catalog entries, keyed by name suffix."""

    properties: Mapping[str, str]
    parts: Mapping[str, CatalogEntry]

    def save(self, spark: SparkSession, target: Target) -> None:
        """Write a new backup and delete older backups written by this process."""
        backups = _list_backups(spark, target)
        version = (
            int(backups[0].rpartition("/")[2].partition("-")[0]) + 1 if backups else 0
        )
        folder = storage.new_folder(spark, _backup_root(target), f"{version:012d}")
        entries = {suffix: _to_json(entry) for suffix, entry in self.parts.items()}
        with storage.line_writer(spark, f"{folder}/{_ENTRY_FILE_NAME}") as write_line:
            write_line(json.dumps({"properties": self.properties, "parts": entries}))
        for backup_folder in backups:
            storage.delete_owned_folder(spark, backup_folder)

    @classmethod
    def load(cls, spark: SparkSession, target: Target) -> "SavedTable":
        """Load the latest complete backup."""
        for backup_folder in _list_backups(spark, target):
            if storage.exists(spark, path := f"{backup_folder}/{_ENTRY_FILE_NAME}"):
                with suppress(json.JSONDecodeError):
                    backup = json.loads(storage.read_text(spark, path))
                    entries = {
                        suffix: _from_json(**entry)
                        for suffix, entry in backup["parts"].items()
                    }
                    return cls(backup["properties"], entries)
        raise LookupError(f"{target.folder} holds no complete table {target.table}")


def _to_json(entry: CatalogEntry) -> dict[str, object]:
    json_fields = {
        "schema": entry.schema.jsonValue(),
        "partitions": list(entry.partitions.items()),
    }
    return vars(entry) | json_fields


def _from_json(
    location: str, schema: dict, partition_by: list[str], partitions: list
) -> CatalogEntry:
    folders = {tuple(values): folder for values, folder in partitions}
    return CatalogEntry(
        location, StructType.fromJson(schema), tuple(partition_by), folders
    )


def _backup_root(target: Target) -> str:
    return f"{target.folder}/_entries/{target.table.lower()}"


def _list_backups(spark: SparkSession, target: Target) -> list[str]:
    """List the backup folders, newest first."""
    root = _backup_root(target)
    return (
        storage.list_subfolders(spark, root)[::-1]
        if storage.exists(spark, root)
        else []
    )
