"""Test WARC format compliance and that every page round-trips through deduplication.

All pages, URLs and corrupt archives in this module are synthetic test data.
"""

import gzip
import io
import random
from collections import Counter

import pytest

from tests.comparing import rows
from tests.llm.samples import table
from topuplens.llm import warc
from topuplens.llm.warc_records import encode_record, read_records, sha1_base32

WARC_LIKE_HTML = "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
PAGES = [
    *((n, f"http://example.org/{n}", WARC_LIKE_HTML) for n in (3, 40, 9, None)),
    *[(5, "http://example.org/long", random.Random(1).randbytes(1_500_000).hex())] * 2,
    (6, None, None),
    (7, "", ""),
    (8, "http://example.org/a b\r\nWARC-Type: revisit", "alone"),
]


def read_warc_records(archive_dir):
    return [
        record
        for path in sorted(archive_dir.glob("*.warc*"))
        for _, _, record in read_records(
            io.BytesIO(path.read_bytes()), path.suffix == ".gz"
        )
    ]


@pytest.fixture(scope="module")
def captured(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("captured")
    pages = table(spark, "page_id long, url string, html string", PAGES)
    assert warc.write_archives(pages, archive_dir) == len(PAGES)
    return archive_dir


def test_deduplication_stores_each_payload_once_and_preserves_all_pages(
    spark, captured, tmp_path
):
    assert warc.deduplicate_archives(spark, captured, tmp_path) == 5
    restored = warc.read_pages(spark, tmp_path).collect()
    assert Counter((row.page_id, row.payload.decode()) for row in restored) == Counter(
        (page_id, html or "") for page_id, _, html in PAGES
    )
    urls = {row.url for row in restored}
    assert urls > {"about:blank", "http://example.org/a%20b%0D%0AWARC-Type:%20revisit"}

    records = read_warc_records(tmp_path)
    records_by_id = {record.fields["warc-record-id"]: record for record in records}
    assert len(records_by_id) == len(records)
    revisit_to_original = {}
    for revisit in (
        record for record in records if record.fields["warc-type"] == "revisit"
    ):
        original = records_by_id[revisit.fields["warc-refers-to"]]
        assert (
            revisit.fields["warc-payload-digest"]
            == f"sha1:{sha1_base32(original.payload)}"
        )
        assert (
            revisit.fields["warc-block-digest"]
            == f"sha1:{sha1_base32(revisit.http_header)}"
        )
        assert (
            revisit.fields["warc-refers-to-target-uri"]
            == original.fields["warc-target-uri"]
        )
        assert (
            revisit.fields["warc-profile"] == warc.REVISIT_PROFILE
            and not revisit.payload
        )
        revisit_to_original[revisit.fields.get("warc-page-id")] = original.fields[
            "warc-page-id"
        ]
    assert revisit_to_original == {"3": "40", "9": "40", None: "40", "5": "5", "6": "7"}
    for path in tmp_path.glob("*.gz"):
        assert gzip.decompress(path.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )


def test_payloads_below_min_size_are_not_deduplicated(
    spark, captured, tmp_path, nothing_is_small
):
    min_bytes = len(WARC_LIKE_HTML.encode())
    assert (
        warc.deduplicate_archives(
            spark, captured, tmp_path, min_payload_bytes=min_bytes
        )
        == 4
    )


def test_existing_revisits_are_repointed_to_retained_response(spark, tmp_path):
    def make_record(record_type, record_id, payload, **extra_fields):
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": f"<{record_id}>",
            "WARC-Date": record_id,
        } | extra_fields
        return encode_record(fields, payload, compressed=False)

    revisit_fields = {
        "WARC-Payload-Digest": f"sha1:{sha1_base32(b'x')}",
        "WARC-Refers-To": "<1>",
    }
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "plain.warc").write_bytes(
        make_record("response", 1, b"x")
        + make_record("request", 2, b"GET", Note="folded\r\n line")
        + make_record("revisit", 3, b"", **revisit_fields)
        + make_record("response", 4, b"x")
        + make_record("revisit", 5, b"", **{"WARC-Refers-To": "<elsewhere>"})
    )
    warc.deduplicate_archives(spark, tmp_path / "old", tmp_path / "new")
    headers = warc.read_headers(spark, tmp_path / "new")
    assert rows(headers.select("date", "record_type", "refers_to_id")) == [
        ("1", "revisit", "<4>"),
        ("3", "revisit", "<4>"),
        ("4", "response", None),
        ("5", "revisit", "<elsewhere>"),
    ]
    assert read_warc_records(tmp_path / "new")[1].fields["note"] == "folded line"


@pytest.mark.parametrize("compressed", [False, True])
def test_rejects_truncated_or_corrupt_archive(compressed):
    encoded = encode_record({"WARC-Type": "resource"}, b"payload", compressed)
    for corrupted in [
        encoded + b"junk",
        *(encoded[:length] for length in range(1, len(encoded))),
    ]:
        with pytest.raises(ValueError):
            list(read_records(io.BytesIO(corrupted), compressed))
