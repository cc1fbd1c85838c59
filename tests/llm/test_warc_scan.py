"""Test scanning archives written by this library and archives that mimic other WARC writers."""

import gzip
import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from cellweave.llm import queries
from cellweave.llm.capture_index import build_index, look_up_captures
from cellweave.llm.warc import (
    ARCHIVES,
    GZIP_WINDOW,
    payload_digest,
    read_records,
    write_archives,
)
from cellweave.llm.warc_scan import iter_gzip_members, scan_archives
from tests.llm.corpora import sort_rows
from tests.llm.test_warc import PAGES, pages


def record(record_type, record_id, payload=b"", *extra_headers):
    """Build a synthetic gzip-compressed WARC record."""
    block = b"HTTP/1.1 200 OK\r\n\r\n" + payload
    lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: <urn:record:{record_id}>",
        f"WARC-Target-URI: <http://example.org/{record_id}>",
        "WARC-Date: 2020-01-02T03:04:05Z",
        f"Content-Length: {len(block)}",
        *extra_headers,
    ]
    return gzip.compress(
        "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    )


def stored(spark, collection_dir, archives):
    (collection_dir / ARCHIVES).mkdir()
    for name, content in archives.items():
        (collection_dir / ARCHIVES / name).write_bytes(content)
    names = pa.array([*archives, *archives, None], pa.string())
    return spark.createDataFrame(pa.table({"archive": names, "key": names}))


def test_gzip_members_of_any_size_have_correct_offsets():
    contents = [
        random.Random(size).randbytes(size) for size in (0, 5, 100_000, 16_361, 1)
    ]
    data = b"".join(map(gzip.compress, contents))
    members = list(iter_gzip_members(pa.BufferReader(data)))
    assert [content for *_, content in members] == contents
    assert [
        gzip.decompress(data[offset : offset + length]) for offset, length, _ in members
    ] == contents


def test_scan_recovers_written_captures(spark, tmp_path):
    written = write_archives(
        pages(spark, PAGES), str(tmp_path), max_archive_bytes=30_000
    ).collect()
    archives_df = spark.createDataFrame(
        pa.table({"archive": [row.record.archive for row in written]})
    )
    assert sort_rows(scan_archives(archives_df, str(tmp_path)).collect()) == sort_rows(
        written
    )


@pytest.mark.parametrize("rows", [PAGES, []], ids=["odd pages", "no pages"])
def test_rescan_accounts_for_all_pages_and_stored_bytes(spark, tmp_path, rows):
    pages(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    actual = queries.rescan_archives(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect()
    expected = [
        (page_id, payload_digest((html or "").encode())) for page_id, _, html in rows
    ]
    assert Counter((row.page_id, row.digest) for row in actual) == Counter(expected)
    assert all(row.has_payload for row in actual)
    n_bytes = 0
    for file in (tmp_path / "out" / ARCHIVES).glob("*.warc.gz"):
        decompressor = zlib.decompressobj(GZIP_WINDOW)
        assert b"WARC-Type: warcinfo" in decompressor.decompress(file.read_bytes())
        n_bytes += len(decompressor.unused_data)
    assert sum(row.stored_bytes for row in actual) == n_bytes


def test_external_crawl_is_indexed_and_revisits_are_resolved(spark, tmp_path):
    original_records = [
        record("request", 0),
        record("response", 1, b"one"),
        record(
            "response",
            2,
            b"two",
            "WARC-Payload-Digest: md5:b8a9f715dbb64fd5c56e7783c6820a61",
        ),
    ]
    revisit_records = [
        record(
            "revisit", 3, b"", f"WARC-Payload-Digest: sha1:{payload_digest(b'one')}"
        ),
        record("revisit", 4, b"", "WARC-Refers-To: <urn:record:2>"),
        record("revisit", 5, b"", "WARC-Refers-To: <urn:record:elsewhere>"),
    ]
    archives = {
        "a.warc.gz": b"".join(original_records),
        "b.warc.gz": b"".join(revisit_records),
        "c.warc.gz": b"",
    }
    collection_dir = str(tmp_path)
    build_index(
        scan_archives(stored(spark, tmp_path, archives), collection_dir), collection_dir
    )
    site_df = spark.createDataFrame(pa.table({"url": ["https://www.example.org"]}))
    records_df = read_records(
        look_up_captures(site_df, collection_dir, prefix=True), collection_dir
    ).select("url", "payload")
    payloads = enumerate([b"one", b"two", b"one", b"two", None], 1)
    assert dict(records_df.collect()) == {
        f"http://example.org/{i}": payload for i, payload in payloads
    }


def test_corrupt_archive_error_includes_file_name(spark, tmp_path):
    # The record is intentionally truncated.
    archives_df = stored(
        spark, tmp_path, {"cut.warc.gz": record("response", 1, b"one")[:-9]}
    )
    with pytest.raises(PythonException, match="cut.warc.gz is damaged"):
        scan_archives(archives_df, str(tmp_path))


def test_no_archives(spark, tmp_path):
    assert scan_archives(stored(spark, tmp_path, {}), str(tmp_path)).collect() == []
