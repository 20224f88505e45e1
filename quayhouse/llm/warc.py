"""Read and write web pages as ``.warc.zst`` archives.

Tasks only serialize and parse records. File I/O goes through Spark's own reader and writer, so
any Hadoop file system is supported and task retries do not produce duplicate output.
"""

import base64
import hashlib
import string
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, sha2, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from quayhouse.llm.archive_files import EXTENSION, open_files, read_file_chunks
from quayhouse.llm.tasks import slice_batches
from quayhouse.llm.warc_format import (
    EMPTY_FRAME,
    serialize_archive,
    parse_archive,
    serialize_record,
)
from quayhouse.operators.skew import join_aggregate
from quayhouse.storage import change_extensions, materialize, new_folder

PAGE_ID_FIELD = "WARC-Page-ID"
"""The WARC extension field that stores the page id."""

# The profile that WARC 1.1 defines for a revisit with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 8 * 2**20
_HEADER_OVERHEAD_BYTES = 1024
_ARROW_BATCH_ROWS = 256
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    parent_dir: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 1000,
    archive_size: int = 16 * 2**20,
    level: int = 3,
) -> str:
    """Write one WARC record per page to a new folder under ``parent_dir`` and return its path.

    The payload is ``html`` encoded as UTF-8, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` is written as a
    response and the others as revisits of it. Duplicate rows produce duplicate records, and a
    page with a null id is always a response that no revisit refers to. A null or empty ``url``
    becomes ``about:blank``, and characters not allowed in a header are percent-encoded. Other
    columns are ignored. An archive rolls over once its records reach ``archive_size``
    uncompressed bytes; a larger page is still written in full.
    """
    spark = pages.sparkSession
    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.select(
        col("page_id").cast("long"),
        unhex(sha2(payload, 256)).alias("content"),
        "url",
        payload.alias("payload"),
    )
    revisits = _find_revisits(captures.where(length("payload") >= min_revisit_bytes))
    with_revisits = captures.join(
        materialize(revisits, "revisits"), ["page_id", "content"], "left"
    )
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches, _ARROW_BATCH_ROWS)
        records = (
            _serialize_record(warc_date, **page)
            for batch in slices
            for page in batch.to_pylist()
        )
        for group in _batch_by_size(records, len, archive_size):
            yield pa.record_batch({"archive": [serialize_archive(group, level)]})

    # The text writer copies a string's bytes unchanged. It requires a line separator, so use
    # an empty skippable frame, which every Zstandard reader ignores.
    output_dir = new_folder(spark, parent_dir, "warc")
    archives = with_revisits.mapInArrow(build_archives, "archive binary").select(
        col("archive").cast("string")
    )
    writer = archives.write.mode("append").option("maxRecordsPerFile", 1)
    writer.text(output_dir, compression="none", lineSep=EMPTY_FRAME.decode())
    change_extensions(spark, output_dir, ".txt", f".warc{EXTENSION}")
    return output_dir


def read_archives(
    spark: SparkSession, path: str, *, strict: bool = True, with_payload: bool = True
) -> DataFrame:
    """Read the ``.zst`` archives at ``path`` into one row per record.

    The columns are ``archive``, ``offset`` of the record's frame, ``record_type``, ``headers``
    keyed by lowercase name, ``payload_bytes``, ``payload_digest`` (SHA-1), ``error`` and, if
    ``with_payload`` is set, ``payload``: the block without its HTTP headers. Of the payload
    columns, a revisit has only the digest.

    File names, frame checksums, mandatory fields, lengths and SHA-1 digests are validated. An
    error fails the job if ``strict``, and otherwise produces a row with only ``archive``,
    ``offset`` and ``error``. An empty folder or file produces no rows. Each archive is streamed
    by one task, so memory usage depends on the largest record, not the archive size.
    """
    schema = (
        _RECORD_SCHEMA.append(pa.field("payload", pa.binary()))
        if with_payload
        else _RECORD_SCHEMA
    )

    def parse_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        extension_errors = [
            {"offset": 0, "error": f"the file's name does not end in {EXTENSION}"}
        ]
        for name, stream in open_files(batches):
            for record in (
                parse_archive(stream) if name.endswith(EXTENSION) else extension_errors
            ):
                if strict and "error" in record:
                    raise ValueError(
                        f"{name} at byte {record['offset']}: {record['error']}"
                    )
                yield {"archive": name, **record}

    def build_record_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for group in _batch_by_size(
            parse_records(batches), _estimate_record_bytes, _BATCH_BYTES
        ):
            yield pa.RecordBatch.from_pylist(group, schema)

    return read_file_chunks(spark, path).mapInArrow(
        build_record_batches, from_arrow_schema(schema)
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Index the response and revisit records, resolving each revisit to its response.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` (the response's page id) and ``url``. If the response is missing from
    ``records`` or its digest differs, the revisit's ``payload_bytes`` and ``refers_to`` are null.
    """
    headers = col("headers")
    is_response = col("record_type") == "response"
    response_id = when(is_response, headers["warc-record-id"]).otherwise(
        headers["warc-refers-to"]
    )
    entries = records.where(col("record_type").isin("response", "revisit")).select(
        headers[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        headers["warc-target-uri"].alias("url"),
        response_id.alias("response"),
    )
    entries = materialize(entries, "warc-index")
    join_keys = ["response", "payload_digest"]
    responses = entries.where(is_response)
    originals = responses.select(
        *join_keys, "payload_bytes", col("page_id").alias("refers_to")
    )
    revisits = entries.where(~is_response).drop("payload_bytes")
    resolved_revisits = join_aggregate(
        revisits, originals.distinct(), join_keys, "left"
    )
    return resolved_revisits.unionByName(responses, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Return ``page_id``, the ``content`` hash and the ``original`` page id for each revisit."""
    content_hashes = materialize(
        captures.select("page_id", "content").dropna(), "payloads"
    )
    originals = (
        content_hashes.groupBy("content")
        .agg(F.max("page_id").alias("original"), F.min("page_id").alias("first"))
        .where(col("first") < col("original"))
    )
    revisits = join_aggregate(content_hashes, originals, ["content"]).where(
        "page_id < original"
    )
    return revisits.select("page_id", "content", "original").distinct()


def _serialize_record(
    warc_date: str,
    page_id: int | None,
    content: bytes,
    url: str | None,
    payload: bytes,
    original: int | None,
) -> bytes:
    is_revisit = original is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(warc_date, page_id, content),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _make_record_id(warc_date, original, content) if is_revisit else None
        ),
        PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return serialize_record(
        fields, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    )


def _make_record_id(warc_date: str, page_id: int | None, content_hash: bytes) -> str:
    """Build a deterministic record id, so a revisit can refer to its response without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_date} {page_id} {content_hash.hex()}').urn}>"


def _estimate_record_bytes(record: dict) -> int:
    return _HEADER_OVERHEAD_BYTES + record.get("payload_bytes", 0)


def _batch_by_size(
    items: Iterable, size_fn: Callable[..., int], target_size: int
) -> Iterator[list]:
    """Batch consecutive items, yielding each batch as soon as it reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        if (batch_size := batch_size + size_fn(item)) >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
