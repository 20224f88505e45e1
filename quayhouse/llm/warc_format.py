"""Serialize and parse Zstandard WARC archives: a dictionary frame, then one frame per record."""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

# Zstandard magic numbers (RFC 8878). Any of 16 consecutive values starts a skippable frame,
# and WARC archives reserve one of them for their dictionary.
_FRAME_MAGIC = 0xFD2FB528
_SKIPPABLE_MAGIC = 0x184D2A50
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER_BYTES = 8

EMPTY_FRAME = struct.pack("<II", _SKIPPABLE_MAGIC, 0)

# Record requirements from the WARC 1.0 and 1.1 specifications.
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_TYPES_WITH_TARGET = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII)
_BLANK_LINE = b"\r\n\r\n"

_DICTIONARY_BYTES = 32 * 1024
_TRAINING_RECORDS = 400
_TRAINING_RECORD_BYTES = 16 * 1024


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as its non-None ``fields``, ``Content-Length`` and ``block``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join([_VERSIONS[-1], *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def serialize_archive(records: list[bytes], level: int) -> bytes:
    """Compress records into an archive, training a dictionary on a sample if there are enough."""
    sampled_records = records[:: len(records) // _TRAINING_RECORDS + 1]
    samples = [record[:_TRAINING_RECORD_BYTES] for record in sampled_records]
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=512, d=8)
    except zstandard.ZstdError:
        dictionary, dictionary_frame = None, b""
    else:
        compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        dictionary_frame = (
            struct.pack("<II", _DICTIONARY_MAGIC, len(compressed)) + compressed
        )
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    return b"".join([dictionary_frame, *map(compressor.compress, records)])


def parse_archive(archive: BinaryIO) -> Iterator[dict[str, object]]:
    """Yield each parsed record, or its ``error``, with the ``offset`` of its frame.

    A corrupt record does not affect the next one. Parsing only stops early if the dictionary or
    the framing is corrupt. Only one frame is held in memory at a time.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while frame := _read_frame(archive):
            if _read_magic_number(frame) == _FRAME_MAGIC:
                yield {"offset": offset, **_decode_record(frame, decompressor)}
            elif _read_magic_number(frame) == _DICTIONARY_MAGIC:
                decompressor = _build_decompressor(frame[_SKIPPABLE_HEADER_BYTES:])
            offset += len(frame)
    except (ValueError, zstandard.ZstdError) as error:
        yield {"offset": offset, "error": str(error)}


def _read_magic_number(frame: bytes) -> int:
    return int.from_bytes(frame[:4], "little")


def _read_frame(archive: BinaryIO) -> bytes:
    """Read one frame by following its block headers. Return empty bytes at EOF."""
    parts = [magic := archive.read(4)]

    def read_exact(num_bytes: int) -> bytes:
        parts.append(archive.read(num_bytes))
        if len(parts[-1]) < num_bytes:
            raise ValueError("the archive ends inside a frame")
        return parts[-1]

    if _read_magic_number(magic) & ~0xF == _SKIPPABLE_MAGIC:
        read_exact(int.from_bytes(read_exact(4), "little"))
    elif _read_magic_number(magic) == _FRAME_MAGIC:
        prefix = magic + read_exact(1)
        header = prefix + read_exact(zstandard.frame_header_size(prefix) - len(prefix))
        is_last = False
        while not is_last:
            block_header = int.from_bytes(read_exact(3), "little")
            is_last = block_header & 1
            is_rle_block = block_header >> 1 & 3 == 1
            read_exact(1 if is_rle_block else block_header >> 3)
        read_exact(4 * zstandard.get_frame_parameters(header).has_checksum)
    elif magic:
        raise ValueError("not a Zstandard frame")
    return b"".join(parts)


def _build_decompressor(dict_data: bytes) -> zstandard.ZstdDecompressor:
    if _read_magic_number(dict_data) == _FRAME_MAGIC:
        dict_data = zstandard.ZstdDecompressor().decompressobj().decompress(dict_data)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dict_data))


def _decode_record(frame: bytes, decompressor: zstandard.ZstdDecompressor) -> dict:
    try:
        return _parse_record(decompressor.decompressobj().decompress(frame))
    except (ValueError, zstandard.ZstdError) as error:
        return {"error": str(error)}


def _parse_record(record: bytes) -> dict[str, object]:
    header, _, rest = record.partition(_BLANK_LINE)
    fields = _parse_header(header.decode())
    if rest[int(fields["content-length"]) :] != _BLANK_LINE:
        raise ValueError("Content-Length does not match the record's block")
    block = rest[: -len(_BLANK_LINE)]
    block_digest = _parse_sha1_digest(fields.get("warc-block-digest", ""))
    if block_digest is not None and block_digest != hashlib.sha1(block).hexdigest():
        raise ValueError("WARC-Block-Digest does not match the block")
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block

    parsed = {"record_type": fields["warc-type"], "headers": list(fields.items())}
    declared_digest = _parse_sha1_digest(fields.get("warc-payload-digest", ""))
    if fields["warc-type"] == "revisit":
        return {**parsed, "payload_digest": declared_digest}
    digest = hashlib.sha1(payload).hexdigest()
    is_partial = "warc-truncated" in fields or "warc-segment-number" in fields
    if declared_digest not in (None, digest) and not is_partial:
        raise ValueError("WARC-Payload-Digest does not match the payload")
    return {
        **parsed,
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "payload": payload,
    }


def _parse_header(header: str) -> dict[str, str]:
    """Unfold and validate a header, and return its fields keyed by lowercase name."""
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header).split("\r\n")
    if version not in _VERSIONS:
        raise ValueError("the record does not start with a WARC version")
    parts = [line.partition(":") for line in lines]
    if not all(name and colon for name, colon, _ in parts):
        raise ValueError("a header line is not a named field")
    fields = {name.lower(): value.strip() for name, _, value in parts}

    required_fields = [*_MANDATORY_FIELDS]
    if fields.get("warc-type") in _TYPES_WITH_TARGET:
        required_fields.append("warc-target-uri")
    if fields.get("warc-type") == "revisit":
        required_fields.append("warc-profile")
    if missing := [name for name in required_fields if not fields.get(name)]:
        raise ValueError(f"the header lacks {', '.join(missing)}")
    if not re.fullmatch("[0-9]+", fields["content-length"]):
        raise ValueError("Content-Length is not a number")
    if not _DATE.fullmatch(fields["warc-date"]):
        raise ValueError("WARC-Date is not a UTC time")
    return fields


def _parse_sha1_digest(labelled_digest: str) -> str | None:
    """Return a hex or Base32 SHA-1 digest field as hex, or None for any other algorithm."""
    algorithm, _, digest = labelled_digest.partition(":")
    if algorithm.lower() not in ("sha1", "sha-1"):
        return None
    return (
        digest.lower()
        if len(digest) == 40
        else base64.b32decode(digest, casefold=True).hex()
    )
