"""Replay archived batches as files in their original format.

Ingestion jobs read from folders. These helpers rerun them from an archive table, for example
to rebuild a table or test a modified job. All files are written on the executors.
"""

import math
import uuid
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import col, concat, concat_ws, lit

from quayhouse import storage
from quayhouse.sources.datasets import stream_parquet

# URI scheme for locally mounted file systems, including network shares.
_LOCAL_FS_PREFIX = "file:"


def replay_lines(archive: DataFrame, line_column: str) -> str:
    """Write ``line_column`` as line-delimited files and return the output folder."""
    folder = storage.scratch_folder(archive.sparkSession, "lines")
    archive.select(line_column).write.mode("append").text(folder)
    return folder


def replay_files(archive: DataFrame, text_column: str) -> str:
    """Write ``text_column`` as one file per row and return the output folder."""
    folder = storage.scratch_folder(archive.sparkSession, "files")
    if folder.startswith(_LOCAL_FS_PREFIX):
        _write_to_mount(archive, lit(".txt"), text_column, folder)
    else:
        _file_writer(archive.select(text_column)).option("maxRecordsPerFile", 1).text(
            folder
        )
    return folder


def land_files(
    archive: DataFrame, id_column: str, text_column: str, folder: str
) -> None:
    """Write one file per row to ``folder``, with the row's ``id_column`` value in its path.

    On a mounted file system, file names end in ``=<id>.json``. Other file systems require Spark's
    writers, which only control folder names, so each file goes in a ``name=<id>.json`` partition.
    With that many folders, every listing of ``folder`` runs a Spark job that collects all paths.
    """
    folder = storage.qualify_path(archive.sparkSession, folder)
    file_name = concat(col(id_column).cast("bigint"), lit(".json"))
    if folder.startswith(_LOCAL_FS_PREFIX):
        _write_to_mount(
            archive, concat_ws("", lit("="), file_name), text_column, folder
        )
    else:
        _file_writer(archive.select(file_name.alias("name"), text_column)).partitionBy(
            "name"
        ).text(folder)


def _write_to_mount(
    archive: DataFrame, suffix: Column, text_column: str, folder: str
) -> None:
    """Write one file per row in a folder per task, byte-identical to Spark's text writer output.

    Bypasses the Hadoop client, which adds a checksum file per file and, without its native library,
    spawns a process to set permissions on both. Only output from successful tasks is committed, so
    retries create no duplicates. Tasks fail if they cannot access ``folder``.
    """
    spark = archive.sparkSession
    staging_uri = storage.new_folder(spark, folder, "_staging")
    staging_path = staging_uri.removeprefix(_LOCAL_FS_PREFIX)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_folder = Path(staging_path, uuid.uuid4().hex[-16:])
        task_folder.mkdir()
        for index, row in enumerate(
            row for batch in batches for row in batch.to_pylist()
        ):
            (task_folder / f"{index}{row['ending']}").write_bytes(
                (row["content"] or b"") + b"\n"
            )
        yield pa.record_batch({"part": [task_folder.name]})

    files_df = archive.select(
        suffix.alias("ending"), col(text_column).cast("binary").alias("content")
    )
    repartitioned_df = files_df.repartition(spark.sparkContext.defaultParallelism)
    completed_folders = repartitioned_df.mapInArrow(
        write_partition, "part string"
    ).collect()
    output_folder = storage.new_folder(spark, folder, "load")
    for (folder_name,) in completed_folders:
        storage.move_into(spark, f"{staging_uri}/{folder_name}", output_folder)
    storage.delete_owned_folder(spark, staging_uri)


def _file_writer(df: DataFrame) -> DataFrameWriter:
    """Return an append writer that uses all cores, since file creation dominates the write time."""
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_partitions).write.mode("append")


class LoadReplay:
    """Replays an archive into a landing folder in order, one complete load at a time."""

    def __init__(self, archive: DataFrame, batch_column: str = "batch_id") -> None:
        self._spark = archive.sparkSession
        self._schema = archive.schema
        self.folder = storage.scratch_folder(self._spark, "landing")
        staging_folder = storage.scratch_folder(self._spark, "undelivered")
        archive.withColumn("load", col(batch_column)).write.parquet(
            staging_folder, "append", "load"
        )
        load_paths = storage.list_subfolders(self._spark, staging_folder)
        self._waiting = sorted(
            load_paths, key=lambda path: int(path.rpartition("=")[2])
        )

    def deliver(self, fraction: float = 1.0) -> None:
        """Move the next ``fraction`` of the pending loads to the landing folder."""
        num_loads = math.ceil(len(self._waiting) * fraction)
        for load_path in self._waiting[:num_loads]:
            storage.move_into(self._spark, load_path, self.folder)
        self._waiting = self._waiting[num_loads:]

    def stream(self) -> DataFrame:
        """Read the landing folder as a stream with the archive's schema."""
        return stream_parquet(self._spark, self.folder, self._schema)
