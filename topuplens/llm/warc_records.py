"""Encode and parse WARC 1.1 (ISO 28500) records, uncompressed or gzipped per record."""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_CHUNK_BYTES = 8192


@dataclass(frozen=True)
class WarcRecord:
    """A parsed WARC record. ``fields`` maps lowercase header field names to their values."""

    fields: dict[str, str]
    http_header: bytes
    payload: bytes


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_record_id(record_key: str) -> str:
    """Derive a deterministic id from ``record_key``, so a retried task writes the same id."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, record_key)}>"


def encode_record(
    fields: Mapping[str, object], block: bytes, compressed: bool
) -> bytes:
    """Serialize a record, omitting fields set to None and adding the block's digest and length."""
    fields = {**fields, "WARC-Block-Digest": f"sha1:{sha1_base32(block)}"}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    record = header.encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR
    return zlib.compress(record, wbits=_GZIP_WBITS) if compressed else record


def read_records(
    stream: BinaryIO, compressed: bool
) -> Iterator[tuple[int, int, WarcRecord]]:
    """Yield ``(offset, length, record)`` for each record. Corrupt input raises ``ValueError``."""
    offset = 0
    for length, record in (
        _read_compressed_records if compressed else _read_uncompressed_records
    )(stream):
        yield offset, length, record
        offset += length


def _read_uncompressed_records(stream: BinaryIO) -> Iterator[tuple[int, WarcRecord]]:
    start = 0
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("expected the first line of a WARC record")
        fields, name = {}, None
        while (line := stream.readline().decode(errors="replace")).strip():
            if name and line[0] in " \t":
                fields[name] += f" {line.strip()}"
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()
        block = stream.read(int(fields.get("content-length", "")))
        if stream.read(len(_HEADER_TERMINATOR)) != _HEADER_TERMINATOR:
            raise ValueError("a WARC record doesn't end where its length says")
        http_header, payload = b"", block
        if fields.get("content-type", "").startswith("application/http"):
            header, separator, payload = block.partition(_HEADER_TERMINATOR)
            http_header = header + separator
        yield stream.tell() - start, WarcRecord(fields, http_header, payload)
        start = stream.tell()


def _read_compressed_records(stream: BinaryIO) -> Iterator[tuple[int, WarcRecord]]:
    pending = b""
    while pending := pending or stream.read(_READ_CHUNK_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (data := pending or stream.read(_READ_CHUNK_BYTES)):
                raise ValueError("the archive ends inside a record")
            try:
                chunks.append(decompressor.decompress(data))
            except zlib.error as error:
                raise ValueError("a compressed record is damaged") from error
            pending = decompressor.unused_data
            length += len(data) - len(pending)
        records = list(_read_uncompressed_records(io.BytesIO(b"".join(chunks))))
        if len(records) != 1:
            raise ValueError("each record must be compressed on its own")
        yield length, records[0][1]
