"""Stream Zstandard files of any size, still compressed, from any Hadoop file system into tasks.

Spark's binary reader loads each file into memory and rejects files over 2 GB. Its text reader
streams and accepts any bytes as the line separator, so splitting on the Zstandard magic number
yields roughly one frame per row. The task reassembles the rows, so it is safe for the same byte
sequence to occur inside a frame.
"""

import io
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayhouse.llm.tasks import slice_batches

EXTENSION = ".zst"

# PassthroughCodec prevents Hadoop from decompressing or splitting a file. The shaded Hadoop build
# that ships with Spark uses a different config key for the extension, so both keys are set.
_READER_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": EXTENSION,
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": EXTENSION,
    "encoding": "ISO-8859-1",
    "lineSep": zstandard.FRAME_HEADER.decode("ISO-8859-1"),
}
_ARROW_BATCH_ROWS = 256


def read_file_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read ``path`` as binary chunks, keeping each ``.zst`` file in order in one partition."""
    chunks_df = spark.read.options(**_READER_OPTIONS).text(path)
    chunk_col = col("value").cast("binary")
    return chunks_df.select("_metadata.file_path", "_metadata.file_size", chunk_col)


def open_files(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, BinaryIO]]:
    """Yield ``(path, stream)`` for each file in a partition of ``read_file_chunks``.

    Each stream must be read before advancing to the next file.
    """
    sliced_batches = slice_batches(batches, _ARROW_BATCH_ROWS)
    rows = (row for batch in sliced_batches for row in zip(*batch.to_pydict().values()))
    for (path, size), file_rows in groupby(rows, key=lambda row: row[:2]):
        yield path, io.BufferedReader(
            _ChunkStream(_restore_magic_numbers((row[2] for row in file_rows), size))
        )


def _restore_magic_numbers(chunks: Iterable[bytes], size: int) -> Iterator[bytes]:
    """Reinsert the magic number between chunks, and at the end if the file ended with one."""
    for index, chunk in enumerate(chunks):
        restored_chunk = zstandard.FRAME_HEADER + chunk if index else chunk
        size -= len(restored_chunk)
        yield restored_chunk
    yield zstandard.FRAME_HEADER[:size]


class _ChunkStream(io.RawIOBase):
    """A readable binary stream over an iterable of byte chunks."""

    def __init__(self, chunks: Iterable[bytes]) -> None:
        self._chunks = iter(chunks)
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not (bytes_read := self._current.readinto(buffer)):
            if (chunk := next(self._chunks, None)) is None:
                break
            self._current = io.BytesIO(chunk)
        return bytes_read
