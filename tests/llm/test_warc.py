"""Test that WARC archives round-trip every page and deduplicate payloads. All pages are synthetic test data."""

import base64
import gzip
import hashlib
import re
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from tagtide.llm import queries, warc
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, create_df, rows

PAGES_SCHEMA = "page_id long, url string, html string"
EDGE_CASE_PAYLOAD = "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
EDGE_CASE_PAGES = [
    *[(100 + n, f"https://example.com/{n}", "<p>the same</p>") for n in range(200)],
    (1, "https://example.com/1", None),
    (2, None, ""),
    (3, "https://example.com/a b\r\nWARC-Type: revisit", EDGE_CASE_PAYLOAD),
    (4, "https://example.com/long", "<p>long</p>" * 300_000),
    (5, "https://example.com/twice", "twice"),
    (5, "https://example.com/twice", "twice"),
    (-6, "https://example.com/6", "twice"),
    (None, "https://example.com/none", EDGE_CASE_PAYLOAD),
    (None, None, "alone"),
]


def expected_records(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    for page_id, payload in payloads:
        canonical_id = max(
            (
                other_id
                for other_id, other_payload in payloads
                if other_payload == payload and other_id is not None
            ),
            default=None,
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *(
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )


def gzip_members(content: bytes):
    while content:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(content)
        content = decompressor.unused_data


def test_records_match_reference_on_edge_case_and_sample_pages(
    spark, dataset, medium_rows
):
    pages = EDGE_CASE_PAGES + [
        (1000 + n, url, html)
        for n, url, html in medium_rows("pages", "page_id", "url", "html")
    ]

    assert_same_rows(
        rows(queries.warc_revisits(spark, dataset(pages=(PAGES_SCHEMA, pages)))),
        expected_records(pages),
    )


def test_payloads_round_trip_and_revisits_reference_existing_records(spark, tmp_path):
    pages_df = with_conflicting_columns(create_df(spark, PAGES_SCHEMA, EDGE_CASE_PAGES))
    output_dir = tmp_path / "archives"

    warc.write_archives(
        pages_df,
        str(output_dir),
        6,
        datetime(2025, 3, 10, tzinfo=UTC),
        archive_bytes=5000,
    )

    result_df = warc.read_archives(spark, str(output_dir))
    assert_same_rows(
        rows(result_df["page_id", "payload"]),
        [(n, (html or "").encode()) for n, _, html in EDGE_CASE_PAGES],
    )
    records = [
        record
        for file in output_dir.glob("*.warc.gz")
        for record in gzip_members(file.read_bytes())
    ]
    headers = [
        dict(re.findall(r"(\S+): (.*)\r", record[: record.index(b"\n\r\n")].decode()))
        for record in records
    ]
    for record, header in zip(records, headers):
        assert (
            record.startswith(b"WARC/1.1\r\n")
            and header["WARC-Date"] == "2025-03-10T00:00:00Z"
        )
        assert (
            record.partition(b"\r\n\r\n")[2][int(header["Content-Length"]) :]
            == b"\r\n\r\n"
        )
    response_ids = {
        header["WARC-Record-ID"]
        for header in headers
        if header["WARC-Type"] == "response"
    }
    referenced_ids = [
        header["WARC-Refers-To"]
        for header in headers
        if header["WARC-Type"] == "revisit"
    ]
    assert len(referenced_ids) == 200 and set(referenced_ids) <= response_ids
    assert sum(b"the same" in record for record in records) == 1


def test_orphaned_revisit_is_kept_and_truncated_file_raises(spark, tmp_path):
    record = b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: sha1:ABC\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
    (tmp_path / "whole.warc").write_bytes(record)
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(record[:-5]))

    def read_archive(filename):
        return warc.read_records(
            create_df(spark, "location string", [(f"file:{tmp_path}/{filename}",)])
        )

    assert rows(
        warc.resolve_revisits(read_archive("whole.warc"))["payload_digest", "payload"]
    ) == [("ABC", None)]
    with pytest.raises(PythonException, match="cut short"):
        read_archive("cut.warc.gz").collect()


def test_empty_input_returns_no_rows(spark, dataset):
    assert rows(queries.warc_revisits(spark, dataset(pages=(PAGES_SCHEMA, [])))) == []
