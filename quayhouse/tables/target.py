"""Catalog name and storage location of a table."""

import logging
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from pathlib import PurePosixPath

from pyspark.sql import SparkSession

from quayhouse import storage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Target:
    """A table's catalog name and base folder. Each write goes to its own subfolder."""

    name: str
    folder: str
    database: str = "default"

    def __post_init__(self) -> None:
        for identifier in (self.database, self.name):
            if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", identifier):
                raise ValueError(
                    f"{identifier!r} must be a letter followed by letters, digits or _"
                )

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "Target":
        """Return a scratch target with a unique name and folder on shared storage."""
        return cls(
            f"{prefix}_{storage.unique_suffix()}", storage.scratch_folder(spark, prefix)
        )

    @property
    def table(self) -> str:
        """The database-qualified table name, for use in SQL."""
        return f"{self.database}.{self.name}"

    def sibling(self, suffix: str) -> "Target":
        """Return the target for a companion table, ``<name>_<suffix>``, in the same folder."""
        return replace(self, name=f"{self.name}_{suffix}")

    def new_folder(self, spark: SparkSession) -> str:
        """Return an empty subfolder for the next write."""
        return storage.new_folder(spark, self.folder, self.table)

    def free_storage(
        self, spark: SparkSession, live_folders: Iterable[str]
    ) -> list[str]:
        """Delete this table's data folders that contain none of ``live_folders``.

        Only folders written by this process are deleted. Unused folders from earlier processes
        are logged and returned so that the storage owner can remove them.
        """
        # Compare paths from the write folder's name onward, since their prefixes may differ.
        path_pattern = re.compile(
            rf"/({re.escape(self.table)}-{storage.SUFFIX_PATTERN}(/.*)?)$", re.DOTALL
        )
        live_paths = {
            match[1]
            for folder in live_folders
            if (match := path_pattern.search(folder))
        }
        live_ancestors = {
            str(parent) for path in live_paths for parent in PurePosixPath(path).parents
        }

        def find_unused_folders(folder: str) -> Iterator[str]:
            if (path := path_pattern.search(folder)[1]) in live_ancestors:
                for partition in storage.list_subfolders(spark, folder):
                    yield from find_unused_folders(partition)
            elif path not in live_paths:
                yield folder

        orphaned_folders = []
        for write_folder in storage.list_subfolders(spark, self.folder):
            if not path_pattern.fullmatch(f"/{PurePosixPath(write_folder).name}"):
                continue
            for folder in find_unused_folders(write_folder):
                if not storage.delete_owned_folder(
                    spark, write_folder, folder.removeprefix(write_folder)
                ):
                    log.warning(
                        "%s no longer uses %s; it can be removed", self.table, folder
                    )
                    orphaned_folders.append(folder)
        return orphaned_folders
