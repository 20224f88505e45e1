"""Tests for lossless WARC round trips and corruption detection, using synthetic data."""

import hashlib
import io
import random
import struct
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from quayhouse.llm import warc
from quayhouse.llm.archive_files import open_files, read_file_chunks
from quayhouse.llm.warc_format import serialize_archive, parse_archive, serialize_record
from quayhouse.session import temporary_setting
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df
from tests.support import tuples

NOW = datetime(2024, 2, 1, tzinfo=UTC)
PAGES_SCHEMA = "page_id long, url string, html string"
FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:example:1>",
    "WARC-Date": "2024-02-01T00:00:00Z",
    "WARC-Target-URI": "http://example.com/",
}
VALID_RECORD = serialize_record(FIELDS, b"hello")


def parse_archive_bytes(archive):
    return list(parse_archive(io.BytesIO(archive)))


def test_round_trip_preserves_payloads_and_revisit_records(spark, target):
    at_threshold = "é" * 500
    below_threshold = "x" * 999
    fake_header = "\r\n\r\nWARC/1.1\r\n\r\n"
    htmls = [
        *EDGE_CASE_TEXTS,
        fake_header,
        below_threshold,
        below_threshold,
        *[at_threshold] * 40,
    ]
    rows = [
        (page_id, f"http://example.com/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    last_id = len(rows) - 1
    rows += [
        rows[-1],
        rows[-2],
        (None, None, at_threshold),
        (-1, "a b\r\nWARC-Type: é", ""),
    ]
    pages = make_df(spark, rows, PAGES_SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS original"
    )
    records = warc.read_archives(spark, warc.write_archives(pages, target.folder, NOW))

    def build_expected_entry(page_id, html):
        payload = (html or "").encode()
        is_revisit = html == at_threshold and page_id not in (None, last_id)
        type_and_ref = ("revisit", last_id) if is_revisit else ("response", None)
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref

    index = warc.build_page_index(records)
    assert sorted(tuples(index.drop("url")), key=str) == sorted(
        (build_expected_entry(page_id, html) for page_id, _, html in rows), key=str
    )
    assert tuples(index, "url")[:2] == [
        ("a%20b%0D%0AWARC-Type:%20%C3%A9",),
        ("about:blank",),
    ]
    payloads = {
        bytes(payload) for (payload,) in tuples(records.select("payload").dropna())
    }
    assert payloads == {(html or "").encode() for html in htmls}


def test_archives_are_standard_zstd_with_leading_dictionary_frame(spark, target):
    rows = [(i, "http://example.com/", f"<p>page {i}</p>" * 20) for i in range(600)]
    pages = make_df(spark, rows, PAGES_SCHEMA).coalesce(1)
    folder = warc.write_archives(pages, target.folder, NOW, archive_size=150_000)
    files = sorted(Path(folder.removeprefix("file:")).glob("*.warc.zst"))
    assert len(files) > 1
    assert warc.read_archives(spark, folder).count() == len(rows)

    archive = files[0].read_bytes()
    magic, length = struct.unpack_from("<II", archive)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + length])
    )
    reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
        io.BytesIO(archive), read_across_frames=True
    )
    assert magic == 0x184D2A5D
    assert (
        reader.read().count(b"WARC/1.1\r\n") == len(parse_archive_bytes(archive)) > 100
    )
    assert all(
        "error" in record for record in parse_archive_bytes(archive[8 + length :])
    )


def test_parses_uncompressed_dictionary_and_folded_headers():
    dictionary = zstandard.ZstdCompressionDict(VALID_RECORD)
    folded_record = VALID_RECORD.replace(b"WARC/1.1", b"WARC/1.0\r\nnote: one\r\n\ttwo")
    frame_bytes = zstandard.ZstdCompressor(dict_data=dictionary).compress(folded_record)
    (record,) = parse_archive_bytes(
        struct.pack("<II", 0x184D2A5D, len(VALID_RECORD)) + VALID_RECORD + frame_bytes
    )
    assert (record["payload"], dict(record["headers"])["note"]) == (b"hello", "one two")


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        (b"WARC/1.1", b"WARC/9", "version"),
        (b"Content-Length: 5", b"Content-Length: 4", "does not match"),
        (b"Content-Length: 5", b"Content-Length: 6", "does not match"),
        (b"Content-Length: 5", b"Content-Length: -4", "not a number"),
        (b"WARC-Record-ID", b"Other", "lacks warc-record-id"),
        (b"WARC-Target-URI: http:", b"nonsense", "not a named field"),
        (b"resource", b"revisit", "lacks warc-profile"),
        (b"2024-02-01T", b"yesterday ", "WARC-Date"),
        (
            b"WARC-Date",
            b"WARC-Payload-Digest: sha1:%b\r\nWARC-Date" % (b"A" * 32),
            "Digest",
        ),
        (
            b"WARC-Date",
            b"WARC-Block-Digest: sha1:%b\r\nWARC-Date" % (b"A" * 32),
            "Block-Digest",
        ),
    ],
)
def test_malformed_record_is_reported_and_parsing_continues(old, new, complaint):
    invalid, valid = parse_archive_bytes(
        serialize_archive([VALID_RECORD.replace(old, new), VALID_RECORD], level=3)
    )
    assert complaint in invalid["error"] and valid["payload"] == b"hello"


def test_truncation_or_byte_corruption_never_yields_wrong_payload():
    archive = serialize_archive([VALID_RECORD], level=3)
    for offset in range(1, len(archive)):
        assert "error" in parse_archive_bytes(archive[:offset])[-1]
        corrupt = (
            archive[:offset] + bytes([archive[offset] ^ 0xFF]) + archive[offset + 1 :]
        )
        assert all(
            "error" in record or record["payload"] == b"hello"
            for record in parse_archive_bytes(corrupt)
        )


def test_corruption_raises_in_strict_mode_and_yields_error_row_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut.warc.zst").write_bytes(
        serialize_archive([VALID_RECORD, VALID_RECORD], level=3)[:-3]
    )
    (tmp_path / "empty.warc.zst").touch()
    with pytest.raises(PythonException, match="ends inside a frame"):
        warc.read_archives(spark, str(tmp_path)).collect()
    permissive_df = warc.read_archives(spark, str(tmp_path), strict=False)
    assert tuples(permissive_df, "payload_bytes") == [(None,), (5,)]


def test_valid_block_digest_is_accepted():
    fields = FIELDS | {
        "WARC-Block-Digest": f"sha1:{hashlib.sha1(b'hello').hexdigest()}"
    }
    (record,) = parse_archive_bytes(
        serialize_archive([serialize_record(fields, b"hello")], level=3)
    )
    assert record["payload"] == b"hello"


def test_chunked_read_preserves_arbitrary_bytes(spark, tmp_path):
    magic = zstandard.FRAME_HEADER
    fragments = [
        magic,
        magic[:1],
        magic[:2],
        magic[:3],
        magic[1:],
        b"\r\n",
        b"\x00\xff",
    ]
    random_bytes = b"".join(random.Random(0).choices(fragments, k=300_000))
    contents = {
        f"{i}.zst": random_bytes[i:] + suffix for i, suffix in enumerate(fragments)
    }
    contents |= {"magic.zst": magic, "twice.zst": magic * 2}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    files = open_files(read_file_chunks(spark, str(tmp_path)).toArrow().to_batches())
    assert {Path(path).name: stream.read() for path, stream in files} == contents


def test_archive_spanning_splits_and_batches_is_streamed_in_order(spark, tmp_path):
    rng = random.Random(0)
    payloads = [
        rng.randbytes(99) + zstandard.FRAME_HEADER + rng.randbytes(99)
        for _ in range(900)
    ]
    archive = serialize_archive(
        [serialize_record(FIELDS, payload) for payload in payloads], level=3
    )
    (tmp_path / "large.warc.zst").write_bytes(archive)
    with (
        temporary_setting(spark, "spark.sql.files.maxPartitionBytes", 10_000),
        temporary_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7),
    ):
        actual = tuples(warc.read_archives(spark, str(tmp_path)), "offset", "payload")
        chunks = tuples(read_file_chunks(spark, str(tmp_path)), "value")
    assert actual == list(
        zip((record["offset"] for record in parse_archive_bytes(archive)), payloads)
    )
    assert len(actual) == len(payloads) < len(chunks)


def test_unsupported_file_type_is_reported(spark, tmp_path):
    (tmp_path / "index.txt").write_text("not an archive")
    ((error,),) = tuples(
        warc.read_archives(spark, str(tmp_path), strict=False), "error"
    )
    assert ".zst" in error


def test_empty_input_produces_no_records(spark, target):
    folder = warc.write_archives(make_df(spark, [], PAGES_SCHEMA), target.folder, NOW)
    assert warc.build_page_index(warc.read_archives(spark, folder)).collect() == []
