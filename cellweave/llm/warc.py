"""Read and write WARC 1.1 archives, using revisit records to deduplicate payloads.

Each record is a separate gzip member, so it can be read by byte range. Each task attempt writes to
unique file names, and only files listed in the committed `captures` table belong to the collection.
Orphaned files from a lost executor are therefore never read.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    nullif,
    sha2,
    shiftright,
    struct,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from cellweave.bounds import (
    to_arrow_table,
    broadcast_if_small,
    repartition_across_cores,
)
from cellweave.llm.tasks import text_chunk_slices
from cellweave.sources.folders import qualify_path, task_file_system
from cellweave.sources.tables import write_table
from cellweave.workspace import as_table, join_path

ARCHIVES, CAPTURES = "archives", "captures"
MAX_ARCHIVE_BYTES = 1 << 30
GZIP_LEVEL, GZIP_WINDOW = 3, 31

_SHA1 = re.compile("sha1:([A-Z2-7]{32})")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_CHARACTERS = "%:/?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"
_BATCH_BYTES = 4 << 20
# Requested records in the same 2**_READ_BUCKET_BITS-byte range of an archive are read by one task.
_READ_BUCKET_BITS = 20
_WRITE_RESULT_SCHEMA = (
    "page_id long, url string, date string, record_type string, digest string, original_id long, "
    "archive string, offset long, length long"
)
_READ_RESULT_SCHEMA = (
    "page_id long, url string, date string, record_type string, refers_to long, "
    "payload_digest string, payload binary"
)


def gzip_member(data: bytes) -> bytes:
    """Compress `data` to one gzip member."""
    return zlib.compress(data, GZIP_LEVEL, GZIP_WINDOW)


def read_member(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Read and decompress the gzip member in a byte range."""
    return zlib.decompress(file.read_at(length, offset), GZIP_WINDOW)


def payload_digest(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 digest of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def target_uri() -> Column:
    """Return a page's WARC target URI: its `url`, or a fallback URN if that is null or empty."""
    fallback_urn = concat_ws(":", lit("urn:page"), "page_id")
    return coalesce(nullif(col("url").cast("string"), lit("")), fallback_urn)


def escape_uri(url: str) -> str:
    """Percent-encode characters that are not allowed in a URI, such as spaces and line breaks."""
    return quote(url, safe=_URI_CHARACTERS)


def _build_record(
    record_type: str, record_id: str, date: str, headers: dict, block: bytes
) -> bytes:
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        **headers,
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return gzip_member(header_text.encode() + _BLANK_LINE + block + _BLANK_LINE)


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _build_page_record(page: dict, date: str) -> tuple[tuple, bytes]:
    """Return a page's capture metadata and its compressed WARC record."""
    url = escape_uri(page["url"])
    digest = payload_digest(page["payload"])
    original_id = page["original_id"]
    record_type = "response" if original_id in (None, page["page_id"]) else "revisit"
    headers = {
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    block = _HTTP_HEAD % len(page["payload"])
    if record_type == "response":
        block += page["payload"]
    else:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                original_id, page["original_url"], digest, date
            ),
            "WARC-Refers-To-Target-URI": escape_uri(page["original_url"]),
            "WARC-Refers-To-Date": date,
        }
    record = _build_record(
        record_type,
        _record_id(page["page_id"], page["url"], digest, date),
        date,
        headers,
        block,
    )
    return (page["page_id"], url, date, record_type, digest, original_id), record


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse an uncompressed record into its WARC headers and HTTP payload."""
    header_bytes, _, body = record.partition(_BLANK_LINE)
    version, *lines = header_bytes.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    if (
        not version.startswith("WARC/")
        or len(body) != int(headers["Content-Length"]) + 4
    ):
        raise ValueError("not one whole WARC record")
    return headers, body[:-4].partition(_BLANK_LINE)[2]


def parse_payload_digest(headers: dict[str, str]) -> str | None:
    """Return the declared payload digest, or None if it is missing or not a base32 SHA-1."""
    match = _SHA1.fullmatch(headers.get("WARC-Payload-Digest", ""))
    return match and match[1]


def _parse_page_id(headers: dict[str, str]) -> int | None:
    return int(headers["WARC-Page-ID"]) if "WARC-Page-ID" in headers else None


def describe(headers: dict[str, str]) -> tuple[int | None, str, str, str]:
    """Return a capture's page id, URL, date and type, stripping any WARC 1.0 URL brackets."""
    url = headers["WARC-Target-URI"].strip("<>")
    return _parse_page_id(headers), url, headers["WARC-Date"], headers["WARC-Type"]


def to_arrow_batches(
    rows: Iterator[tuple], schema: StructType
) -> Iterator[pa.RecordBatch]:
    """Buffer rows matching a Spark `schema` into Arrow batches of bounded size."""
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += sum(
            len(value) if isinstance(value, str | bytes) else 8 for value in row
        )
        if n_bytes >= _BATCH_BYTES:
            yield from to_arrow_table(buffer, schema).to_batches()
            buffer, n_bytes = [], 0
    yield from to_arrow_table(buffer, schema).to_batches()


def _write_partition(
    pages: Iterator[dict], folder: str, date: str, max_bytes: int
) -> Iterator[tuple]:
    file_system, path = task_file_system(join_path(folder, ARCHIVES))
    file_system.create_dir(path)
    while first_page := next(pages, None):
        filename = f"pages-{uuid.uuid4().hex}.warc.gz"
        info_headers = {
            "WARC-Filename": filename,
            "Content-Type": "application/warc-fields",
        }
        info_block = b"software: cellweave\r\nformat: WARC File Format 1.1\r\n"
        with file_system.open_output_stream(
            join_path(path, filename), None, _BATCH_BYTES
        ) as archive:
            offset = archive.write(
                _build_record(
                    "warcinfo", _record_id(filename), date, info_headers, info_block
                )
            )
            for page in chain([first_page], pages):
                capture, record = _build_page_record(page, date)
                yield *capture, filename, offset, len(record)
                if (offset := offset + archive.write(record)) >= max_bytes:
                    break


def _with_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Annotate each duplicated payload with the id and URL of the page that stores the original."""
    payload = coalesce(col("html").cast("string").cast("binary"), lit(b""))
    rows = pages.select(
        col("page_id").cast("long"), target_uri().alias("url"), payload.alias("payload")
    )
    # Deduplicate payloads by SHA-256, since SHA-1 collisions can be crafted.
    rows = rows.withColumn("content", unhex(sha2("payload", 256)))
    payload_groups = (
        rows.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max(struct("page_id", "url")).alias("last"), count("*").alias("n"))
    )
    duplicate_groups = payload_groups.filter("n > 1").select("content", "last.*")
    originals = as_table(
        duplicate_groups.toDF("content", "original_id", "original_url")
    )
    return rows.join(broadcast_if_small(originals), "content", "left").drop("content")


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    max_archive_bytes: int = MAX_ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per `(page_id, url, html)` row to a shared `folder` and return the captures.

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the largest id
    is written as a response and the rest as revisits. Each capture has `page_id`, `url`, `date`,
    `record_type`, `digest`, and the location (archive, offset, length) of its `record` and, for a
    revisit, of the `original`.

    Null `html` is treated as empty. Duplicate rows are each written with the same record type. Null
    ids sort first and are never referenced by a revisit. Large pages are not split across records,
    and empty input produces no captures. Other columns are ignored.
    """
    folder, schema = qualify_path(pages.sparkSession, folder), StructType.fromDDL(
        _WRITE_RESULT_SCHEMA
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch[row_slice]
            for batch in batches
            for row_slice in text_chunk_slices(batch["payload"])
        )
        rows = (page for sub_batch in sub_batches for page in sub_batch.to_pylist())
        return to_arrow_batches(
            _write_partition(rows, folder, date, max_archive_bytes), schema
        )

    written = as_table(
        _with_revisit_references(pages, min_revisit_bytes).mapInArrow(
            write_batches, schema
        )
    )
    written = written.withColumn("record", struct("archive", "offset", "length"))
    grouped_originals = written.filter("page_id = original_id").groupBy(
        "original_id", "digest"
    )
    original_locations = broadcast_if_small(
        as_table(grouped_originals.agg(F.min("record").alias("original")))
    )
    original = when(col("record_type") == "revisit", col("original")).alias("original")
    captures = written.join(
        original_locations, ["original_id", "digest"], "left"
    ).select("page_id", "url", "date", "record_type", "digest", "record", original)
    return write_table(captures, folder, CAPTURES)


def _read_partition(captures: Iterator[dict], folder: str) -> Iterator[tuple]:
    file_system, path = task_file_system(join_path(folder, ARCHIVES))
    open_archive = lru_cache(maxsize=8)(
        lambda archive: file_system.open_input_file(join_path(path, archive))
    )

    @lru_cache(maxsize=8)
    def fetch_record(
        archive: str, offset: int, length: int
    ) -> tuple[dict[str, str], bytes]:
        return parse_record(read_member(open_archive(archive), offset, length))

    for capture in captures:
        (headers, payload), original_headers = fetch_record(**capture["record"]), {}
        if headers["WARC-Type"] == "revisit":
            if capture["original"] is None:
                yield *describe(headers), None, parse_payload_digest(headers), None
                continue
            original_headers, payload = fetch_record(**capture["original"])
        digest = payload_digest(payload)
        original_id = original_headers.get("WARC-Record-ID")
        expected = parse_payload_digest(headers) or digest, headers.get(
            "WARC-Refers-To", original_id
        )
        if expected != (digest, original_id):
            raise ValueError(
                f"the record at {capture['record']} does not match its payload"
            )
        yield *describe(headers), _parse_page_id(original_headers), digest, payload


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read each capture's record by byte range, failing if a declared SHA-1 does not match.

    Returns `page_id`, `url`, `date`, `record_type`, `refers_to` (the page a revisit references),
    `payload_digest` and the full `payload`, all read from the archives. A revisit returns the
    payload of its `original`, or a null payload if it has no `original`.
    """
    folder, schema = qualify_path(captures.sparkSession, folder), StructType.fromDDL(
        _READ_RESULT_SCHEMA
    )

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_arrow_batches(
            _read_partition(
                (row for batch in batches for row in batch.to_pylist()), folder
            ),
            schema,
        )

    offset_bucket = shiftright("record.offset", _READ_BUCKET_BITS)
    locations = repartition_across_cores(
        captures.select("record", "original"), "record.archive", offset_bucket
    )
    return locations.sortWithinPartitions("record.archive", "record.offset").mapInArrow(
        read_batches, schema
    )
