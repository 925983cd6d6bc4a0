"""Read, write and deduplicate WARC archives, replacing duplicate payloads with revisit records.

Only headers are shuffled. Payloads stay in their files: a task that rewrites an archive copies
unchanged records byte for byte and writes new records for the revisits.

Archives are the ``*.warc`` and ``*.warc.gz`` files in a folder. The extension field
``WARC-Page-ID`` links a record to its page.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when, zeroifnull

from topuplens.llm.documents import ddl_to_arrow_schema, text_bytes, iter_text_chunks
from topuplens.llm.files import (
    file_name,
    list_files,
    create_output_folder,
    open_file,
    partition_file_name,
    publish_file,
)
from topuplens.llm.warc_records import (
    WarcRecord,
    encode_record,
    read_records,
    make_record_id,
    sha1_base32,
)
from topuplens.operators.scaling import skew_safe_join
from topuplens.workspace import materialize

UNKNOWN_DATE = "1970-01-01T00:00:00Z"
UNKNOWN_URL = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ARCHIVE_GLOB = "*.{warc,warc.gz}"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HEADER_FIELDS = (
    "path string, offset long, length long, record_id string, record_type string, page_id long, "
    "url string, date string, payload_digest string, payload_bytes long, refers_to_id string"
)
_COPY_BUFFER_BYTES = 4 * 1024**2
_HEADER_BATCH_SIZE = 4096
_PAYLOAD_BATCH_SIZE = 16


def write_archives(pages: DataFrame, folder: str, date: str = UNKNOWN_DATE) -> int:
    """Write a response record per row of ``pages`` (page_id, url, html) and return the count.

    Writes one compressed archive per partition to ``folder``, which must be new. Null html becomes
    an empty payload, and a null or empty URL becomes ``about:blank``. Whitespace and control
    characters in URLs are percent-encoded. Duplicate rows are preserved, and pages are never split
    across records. Extra columns are ignored, and empty input writes no responses.
    """
    folder = create_output_folder(pages.sparkSession, folder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = partition_file_name("warc.gz")
        n_records = 0
        with publish_file(folder, name) as stream:
            stream.write(_encode_warcinfo_record(f"{folder}/{name}", date))
            for n_records, page in enumerate(_iter_rows(iter_text_chunks(batches)), 1):
                stream.write(
                    _encode_response_record(f"{folder}/{name}#{n_records}", page, date)
                )
        yield pa.record_batch({"n_records": [n_records]})

    pages = pages.select("page_id", "url", col("html").alias("text"))
    counts = pages.withColumn("text", text_bytes()).mapInArrow(
        write_partition, "n_records long"
    )
    return counts.agg(zeroifnull(F.sum("n_records"))).first()[0]


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the header and file location of each response and revisit in a folder's archives.

    For responses, ``payload_digest`` (base32 SHA-1) and ``payload_bytes`` are computed from the
    payload. Revisits have their declared digest and a null size. Corrupt archives raise an error.
    """
    schema = ddl_to_arrow_schema(_HEADER_FIELDS)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in _iter_rows(batches):
            for headers in batched(_iter_headers(archive["path"]), _HEADER_BATCH_SIZE):
                yield pa.RecordBatch.from_pylist(list(headers), schema)

    return list_files(spark, folder, _ARCHIVE_GLOB).mapInArrow(
        read_partition, _HEADER_FIELDS
    )


def resolve_revisits(headers: DataFrame) -> DataFrame:
    """Add an ``original`` column with the canonical response for each header's payload digest.

    The canonical response has the highest page id (nulls last), with ties broken by latest date,
    then highest path and offset. ``original`` is null if the digest is unique or has no response.
    ``headers`` should be materialized.
    """
    columns = (
        "page_id",
        "date",
        "path",
        "offset",
        "length",
        "record_id",
        "url",
        "payload_bytes",
    )
    response = when(col("record_type") == "response", struct(*columns))
    originals = (
        headers.groupBy("payload_digest")
        .agg(F.max(response).alias("original"), count("*").alias("n"))
        .filter("n > 1")
    )
    return skew_safe_join(
        headers,
        materialize(originals.drop("n")),
        ["payload_digest"],
        ["path", "offset"],
    )


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, min_payload_bytes: int = 0
) -> int:
    """Deduplicate archives by payload into a new folder and return the number of new revisits.

    Responses with payloads below ``min_payload_bytes`` are not deduplicated. Existing revisits are
    updated to refer to the canonical response, or left unchanged if no response has their payload.
    Other record types are copied as is.
    """
    target = create_output_folder(spark, target)
    resolved = resolve_revisits(materialize(read_headers(spark, source)))
    is_duplicate = struct("path", "offset") != struct(
        "original.path", "original.offset"
    )
    has_stale_reference = ~col("refers_to_id").eqNullSafe(col("original.record_id"))
    is_response = col("record_type") == "response"
    changes = resolved.filter("original is not null").filter(
        when(
            is_response, is_duplicate & (col("payload_bytes") >= min_payload_bytes)
        ).otherwise(has_stale_reference)
    )

    def rewrite_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for path, file_changes in groupby(_iter_rows(batches), itemgetter("path")):
            yield pa.record_batch(
                {"n_revisits": [_rewrite_with_revisits(path, file_changes, target)]}
            )

    # An end-of-file sentinel with a null original triggers the copy of each archive's remainder.
    sentinels = list_files(spark, source, _ARCHIVE_GLOB).toDF("path", "offset")
    counts = (
        changes.select("path", "offset", "length", "payload_digest", "original")
        .unionByName(sentinels, allowMissingColumns=True)
        .repartition(max(sentinels.count(), 1), "path")
        .sortWithinPartitions("path", "offset")
        .mapInArrow(rewrite_partition, "n_revisits long")
    )
    return counts.agg(zeroifnull(F.sum("n_revisits"))).first()[0]


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``page_id``, ``url`` and the full ``payload`` of each capture, resolving revisits.

    The payload is null for a revisit whose response is not in the folder.
    """
    schema_ddl = "page_id long, url string, payload binary"
    schema = ddl_to_arrow_schema(schema_ddl)

    def with_payload(capture: dict) -> dict:
        response = (
            capture if capture["record_type"] == "response" else capture["original"]
        )
        if response is None:
            return capture
        with open_file(response["path"]) as archive:
            return capture | {"payload": _read_record_at(archive, response).payload}

    def fetch_payloads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for captures in batched(
            map(with_payload, _iter_rows(batches)), _PAYLOAD_BATCH_SIZE
        ):
            yield pa.RecordBatch.from_pylist(list(captures), schema)

    return resolve_revisits(materialize(read_headers(spark, folder))).mapInArrow(
        fetch_payloads, schema_ddl
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _encode_warcinfo_record(path: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": make_record_id(path),
        "WARC-Date": date,
        "WARC-Filename": file_name(path),
        "Content-Type": "application/warc-fields",
    }
    return encode_record(
        fields, b"software: topuplens\r\nformat: WARC File Format 1.1\r\n", True
    )


def _encode_response_record(record_key: str, page: dict, date: str) -> bytes:
    url = re.sub(
        r"[\s\x00-\x1F\x7F]", lambda match: quote(match[0]), page["url"] or UNKNOWN_URL
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(record_key),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{sha1_base32(page['text'])}",
        "Content-Type": "application/http; msgtype=response",
    }
    return encode_record(fields, _HTTP_HEADER % len(page["text"]) + page["text"], True)


def _encode_revisit_record(
    record_key: str, old_record: WarcRecord, change: dict
) -> bytes:
    """Encode a revisit to replace ``old_record``, keeping its HTTP header but not its payload."""
    fields = {
        "WARC-Type": "revisit",
        "WARC-Record-ID": make_record_id(record_key),
        "WARC-Date": old_record.fields.get("warc-date"),
        "WARC-Target-URI": old_record.fields.get("warc-target-uri"),
        "WARC-IP-Address": old_record.fields.get("warc-ip-address"),
        "WARC-Concurrent-To": old_record.fields.get("warc-concurrent-to"),
        "WARC-Page-ID": old_record.fields.get("warc-page-id"),
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": change["original"]["record_id"],
        "WARC-Refers-To-Target-URI": change["original"]["url"],
        "WARC-Refers-To-Date": change["original"]["date"],
        "WARC-Payload-Digest": f"sha1:{change['payload_digest']}",
        "WARC-Truncated": "length" if old_record.http_header else None,
        "Content-Type": old_record.fields.get("content-type"),
    }
    return encode_record(fields, old_record.http_header, change["path"].endswith(".gz"))


def _iter_headers(path: str) -> Iterator[dict]:
    with io.BufferedReader(open_file(path), _COPY_BUFFER_BYTES) as stream:
        for offset, length, record in read_records(stream, path.endswith(".gz")):
            get_field, record_type = record.fields.get, record.fields.get("warc-type")
            if record_type == "response":
                digest, size = sha1_base32(record.payload), len(record.payload)
            elif record_type == "revisit":
                digest, size = (
                    get_field("warc-payload-digest", "").upper().removeprefix("SHA1:"),
                    None,
                )
            else:
                continue
            yield {
                "path": path,
                "offset": offset,
                "length": length,
                "record_id": get_field("warc-record-id"),
                "record_type": record_type,
                "page_id": (
                    int(get_field("warc-page-id"))
                    if get_field("warc-page-id")
                    else None
                ),
                "url": get_field("warc-target-uri"),
                "date": get_field("warc-date"),
                "payload_digest": digest,
                "payload_bytes": size,
                "refers_to_id": get_field("warc-refers-to"),
            }


def _read_record_at(archive: pa.NativeFile, location: dict) -> WarcRecord:
    buffer = io.BytesIO(archive.read_at(location["length"], location["offset"]))
    return next(read_records(buffer, location["path"].endswith(".gz")))[2]


def _rewrite_with_revisits(path: str, changes: Iterable[dict], target: str) -> int:
    """Copy an archive, replacing the record at each change's ``offset`` with a revisit."""
    name = file_name(path)
    read_offset = 0
    n_revisits = 0
    with open_file(path) as archive, publish_file(target, name) as stream:
        for change in changes:
            for start in range(read_offset, change["offset"], _COPY_BUFFER_BYTES):
                stream.write(
                    archive.read_at(
                        min(_COPY_BUFFER_BYTES, change["offset"] - start), start
                    )
                )
            if change["original"]:
                old_record = _read_record_at(archive, change)
                stream.write(
                    _encode_revisit_record(
                        f"{target}/{name}@{change['offset']}", old_record, change
                    )
                )
                read_offset, n_revisits = (
                    change["offset"] + change["length"],
                    n_revisits + 1,
                )
    return n_revisits
