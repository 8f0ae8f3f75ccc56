"""Read and write WARC 1.1 archives with deduplicated payloads.

Only headers are shuffled by payload digest, to select which page is written as the response for each payload.
Duplicates become revisit records that reference that response. Readers resolve revisits with the same join.
"""

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    sha1,
    struct,
    unhex,
    xxhash64,
)

from tagtide.llm import files
from tagtide.llm.relations import join_groups, exclude_keys
from tagtide.llm.tasks import BATCH_BYTES, Batches, map_partitions
from tagtide.session import materialize, repartition_if_small

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# WARC has no standard page id field, but allows extension fields.
PAGE_ID_FIELD = "Page-ID"

_URI_CHARACTERS = "%:/?#[]@!$&'()*+,;="
_COMPRESSION_LEVEL = 3
_ROW_BATCH_SIZE = 256
_RECORD_SCHEMA = """page_id long, url string, record_type string, record_id string, refers_to_record string,
    payload_digest string, stored_bytes long, payload binary"""


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = 2**30,
) -> None:
    """Write one record for each row of ``page_id``, ``url`` and ``html`` into ``.warc.gz`` files in a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the response
    and the others become revisits. Each record is a separate gzip member with newly generated headers, dated
    ``captured_at`` (default: now). A file is closed once it reaches ``archive_bytes``.

    Null html becomes an empty payload, and a null url becomes ``about:blank``. Invalid URI characters are
    percent-encoded. Null ids sort lowest, and ties on id are broken by url. Rows that match on all three columns
    produce identical records. Empty input produces a folder with no archives. Other columns are ignored.
    """
    folder = files.require_unused_folder(pages.sparkSession, folder)
    captures = repartition_if_small(
        pages.select(
            col("page_id").cast("long"),
            coalesce(
                make_valid_utf8(col("url").cast("string")), lit("about:blank")
            ).alias("url"),
            coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
        )
    )
    key = struct("page_id", xxhash64("url", "payload").alias("content_hash"))
    headers = materialize(
        captures.filter(length("payload") >= min_revisit_bytes).select(
            key.alias("key"),
            struct("page_id", "url").alias("page"),
            _payload_digest().alias("digest"),
        )
    )
    originals = materialize(
        headers.groupBy("digest")
        .agg(count("*").alias("n"), F.max("page").alias("original"))
        .filter("n > 1")
    )
    revisits = materialize(
        join_groups(headers, originals, "digest", "n", ["key"]).filter(
            "page != original"
        )
    )
    records = exclude_keys(captures, key, revisits).unionByName(
        revisits.hint("rebalance").select("page.*", "digest", "original"),
        allowMissingColumns=True,
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    writer = partial(_write_partition, folder, date, archive_bytes)
    files.write_manifest(
        map_partitions(records, writer, "file string, n_records long, n_bytes long"),
        folder,
    )


def read_records(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Read response and revisit records from the plain or ``.gz`` WARC file at each fully qualified ``location``.

    Returns ``page_id``, ``url``, ``record_type``, ``record_id``, ``refers_to_record``, ``payload_digest`` (unprefixed
    base32 SHA-1), ``stored_bytes`` (stored payload size) and ``payload``, which is null unless ``payloads`` is set.
    Response digests are recomputed from the payload. A truncated file or a digest mismatch raises an error.
    """
    return map_partitions(
        files.distribute_files(archives.select("location")),
        partial(_read_partition, payloads),
        _RECORD_SCHEMA,
    )


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the pages written by :func:`write_archives` and resolve them with :func:`resolve_revisits`."""
    return resolve_revisits(read_records(files.read_manifest(spark, folder), payloads))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate the full ``payload`` and ``payload_bytes`` for each record from :func:`read_records`.

    Revisits are joined to responses on payload digest, and ``refers_to`` is set to the response's ``page_id``.
    If several responses match, the one with the largest id is used. If none match, all three columns are null.
    """
    records = materialize(records)
    common_columns = ["page_id", "url", "record_type", "record_id", "payload_digest"]
    responses = records.filter("record_type = 'response'").withColumnRenamed(
        "stored_bytes", "payload_bytes"
    )
    revisits = records.filter("record_type = 'revisit'").select(*common_columns)
    revisit_counts = revisits.groupBy("payload_digest").agg(count("*").alias("n"))
    original = struct(col("page_id").alias("refers_to"), "payload_bytes", "payload")
    originals = materialize(
        responses.groupBy("payload_digest")
        .agg(F.max(original).alias("original"))
        .join(revisit_counts, "payload_digest")
    )
    resolved = join_groups(
        revisits, originals, "payload_digest", "n", ["record_id"], "left"
    )
    response_rows = responses.select(*common_columns, "payload_bytes", "payload")
    return resolved.select(*common_columns, "original.*").unionByName(
        response_rows, allowMissingColumns=True
    )


def _payload_digest() -> Column:
    return unhex(sha1("payload"))


def _write_partition(folder: str, date: str, archive_bytes: int, batches: Batches):
    records = (
        _build_page_record(date, **row)
        for batch in batches
        for start in range(0, batch.num_rows, _ROW_BATCH_SIZE)
        for row in batch.slice(start, _ROW_BATCH_SIZE).to_pylist()
    )
    for first_record in records:
        file_name = files.unique_file_name("pages", ".warc.gz")
        n_records = 1
        with files.create(f"{folder}/{file_name}") as archive:
            n_bytes = archive.write(_build_info_record(date, file_name) + first_record)
            while n_bytes < archive_bytes and (record := next(records, None)):
                n_bytes, n_records = n_bytes + archive.write(record), n_records + 1
        yield [file_name], [n_records], [n_bytes]


def _build_info_record(date: str, file_name: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: tagtide\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes | None,
    digest: bytes | None,
    original: dict | None,
) -> bytes:
    labelled_digest = f"sha1:{_base32(digest or hashlib.sha1(payload).digest())}"

    def make_record_id(page_id: int | None, url: str) -> str:
        # Ids are deterministic so that a revisit can reference a response written by another task.
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {page_id} {labelled_digest} {url}').urn}>"

    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, _URI_CHARACTERS),
        "WARC-Payload-Digest": labelled_digest,
        PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if not original:
        return _serialize_record(
            fields,
            b"%sContent-Length: %d\r\n\r\n%s" % (http_headers, len(payload), payload),
        )
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(**original),
        "WARC-Refers-To-Target-URI": quote(original["url"], _URI_CHARACTERS),
        "WARC-Refers-To-Date": date,
    }
    return _serialize_record(fields | revisit_fields, http_headers + b"\r\n")


def _serialize_record(fields: dict, block: bytes) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = b"WARC/1.1\r\n%sContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
        lines.encode(),
        len(block),
        block,
    )
    return gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)


def _read_partition(payloads: bool, batches: Batches):
    rows, n_bytes = [], 0
    for location in (
        location for batch in batches for location in batch["location"].to_pylist()
    ):
        with files.open_file(location) as archive:
            for fields, block in _parsed(io.BufferedReader(archive, 2**20), location):
                if fields.get("warc-type") in ("response", "revisit"):
                    rows.append(_row(fields, block, payloads))
                    n_bytes += len(block) + sum(map(len, fields.values()))
                if n_bytes >= BATCH_BYTES:
                    yield list(zip(*rows))
                    rows, n_bytes = [], 0
    if rows:
        yield list(zip(*rows))


def _parsed(archive: BinaryIO, location: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, with lowercased names, and its content block."""
    for version in filter(bytes.strip, archive):
        lines = iter(lambda: archive.readline().decode(errors="replace").strip(), "")
        fields = {
            name.lower(): value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        }
        if not version.startswith(b"WARC/") or "content-length" not in fields:
            raise ValueError(f"{location} has a record without a WARC header")
        block = archive.read(int(fields["content-length"]))
        if len(block) < int(fields["content-length"]):
            raise ValueError(f"{location} is cut short")
        yield fields, block


def _row(fields: dict[str, str], block: bytes, payloads: bool) -> tuple:
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(b"\r\n\r\n")[2] if is_http else block
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    if fields["warc-type"] == "response":
        expected_digest = digest
        digest = _base32(hashlib.sha1(payload).digest())
        if (
            algorithm == "sha1"
            and len(expected_digest) == len(digest)
            and expected_digest.upper() != digest
        ):
            raise ValueError(
                f"The payload of {fields.get('warc-record-id')} does not have its digest"
            )
    page_id = fields.get(PAGE_ID_FIELD.lower())
    return (
        int(page_id) if page_id else None,
        fields.get("warc-target-uri"),
        fields["warc-type"],
        fields.get("warc-record-id"),
        fields.get("warc-refers-to"),
        digest or None,
        len(payload),
        payload if payloads else None,
    )


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()
