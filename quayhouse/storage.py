"""Utilities for the cluster's shared file system.

Nothing is overwritten in place: every write gets a new folder from ``new_folder``. All deletes
go through ``delete_owned_folder``, which is restricted to folders created by this process.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

SUFFIX_PATTERN = "[0-9a-f]{16}"

_owned_folders: set[str] = set()
_local_scratch: list[str] = []
_intermediates: ContextVar[list[str] | None] = ContextVar("intermediates", default=None)


def unique_suffix() -> str:
    """Return a random suffix matching ``SUFFIX_PATTERN``, valid in folder and table names."""
    return uuid.uuid4().hex[-16:]


def new_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create an empty folder ``<label>-<suffix>`` under ``parent`` and return its full path."""
    fs, path = _resolve_hadoop_path(spark, f"{parent}/{label}-{unique_suffix()}")
    fs.mkdirs(path)
    folder = path.toString()
    _owned_folders.add(folder)
    return folder


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch folder accessible to all executors.

    The root is ``spark.checkpoint.dir``, falling back to the ``setCheckpointDir`` folder and then
    to the warehouse, which must not be on local disk when running on a cluster.
    """
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    root = (
        checkpoint_dir or spark.sparkContext.getCheckpointDir() or _fallback_root(spark)
    )
    return new_folder(spark, root, label)


def use_local_scratch(folder: str) -> None:
    """Set the scratch root for local-mode sessions that have no checkpoint directory."""
    _local_scratch[:] = [f"file:{folder}"]


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing them to a shared scratch folder.

    The result can be read repeatedly and survives executor loss.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, label)
    if (tracked_folders := _intermediates.get()) is not None:
        tracked_folders.append(folder)
    rows.write.parquet(folder, mode="append")
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything that ``materialize`` wrote within this context."""
    folders: list[str] = []
    token = _intermediates.set(folders)
    try:
        yield
    finally:
        _intermediates.reset(token)
        for folder in folders:
            delete_owned_folder(spark, folder)


def delete_owned_folder(spark: SparkSession, folder: str, subfolder: str = "") -> bool:
    """Delete ``folder`` or its ``subfolder`` if this process owns it. Return False if skipped."""
    if folder not in _owned_folders or ".." in subfolder.split("/"):
        return False
    fs, path = _resolve_hadoop_path(spark, f"{folder}/{subfolder}")
    fs.delete(path, True)
    if not subfolder:
        _owned_folders.remove(folder)
    return True


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path, including the file system scheme."""
    return _resolve_hadoop_path(spark, location)[1].toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def folder_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def touch(spark: SparkSession, file: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, path = _resolve_hadoop_path(spark, file)
    fs.createNewFile(path)


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the full paths of the immediate subfolders of ``folder``, sorted by name."""
    fs, path = _resolve_hadoop_path(spark, folder)
    entries = fs.listStatus(path)
    return sorted(
        entry.getPath().toString() for entry in entries if entry.isDirectory()
    )


def move_into(spark: SparkSession, folder: str, parent: str) -> None:
    """Move ``folder`` into ``parent`` with a single rename, so its files appear atomically."""
    fs, source = _resolve_hadoop_path(spark, folder)
    _, destination = _resolve_hadoop_path(spark, f"{parent}/{source.getName()}")
    if not fs.rename(source, destination):
        raise OSError(f"Could not move {folder} into {parent}")


def change_extensions(
    spark: SparkSession, folder: str, old_ext: str, new_ext: str
) -> None:
    """Rename files in ``folder`` that end in ``old_ext`` to end in ``new_ext``."""
    fs, path = _resolve_hadoop_path(spark, folder)
    for file in [entry.getPath() for entry in fs.listStatus(path)]:
        if file.getName().endswith(old_ext):
            _, new_path = _resolve_hadoop_path(
                spark, file.toString().removesuffix(old_ext) + new_ext
            )
            if not fs.rename(file, new_path):
                raise OSError(f"Could not rename {file.toString()}")


def read_text(spark: SparkSession, file: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = _resolve_hadoop_path(spark, file)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


@contextmanager
def line_writer(spark: SparkSession, file: str) -> Iterator[Callable[[str], None]]:
    """Create a new text file and yield a function that appends one line to it."""
    fs, path = _resolve_hadoop_path(spark, file)
    stream = fs.create(path, False)

    def write_line(line: str) -> None:
        stream.write(f"{line}\n".encode())
        stream.hflush()

    try:
        yield write_line
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop file system and fully qualified path for ``location``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(path)


def _fallback_root(spark: SparkSession) -> str:
    """Return the default scratch root. Local disk is only allowed in local mode."""
    master = spark.sparkContext.master
    warehouse_scratch = qualify_path(
        spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
    )
    if master == "local" or master.startswith("local["):
        return _local_scratch[0] if _local_scratch else warehouse_scratch
    if warehouse_scratch.startswith("file:"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return warehouse_scratch
