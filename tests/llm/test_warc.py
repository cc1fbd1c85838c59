"""Test WARC files by round trip and with a sequential reader, and the index against a full scan."""

import base64
import gzip
import hashlib
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from cellweave.llm import queries
from cellweave.llm.capture_index import (
    IndexPart,
    build_index,
    look_up_captures,
    url_key,
)
from cellweave.llm.warc import ARCHIVES, read_records, target_uri, write_archives
from tests.llm.corpora import sort_rows, make_random_text, load_sample_rows

HOT_URL = "https://hot.example.org/"
# One URL and one payload contain fake header lines to test for WARC header injection.
PAGES = [
    *(
        (i, f"http://www.site{i % 7}.example.com/{i}", make_random_text(i % 90, 20))
        for i in range(100)
    ),
    *((i, HOT_URL, "the same page") for i in range(100, 160)),
    (200, None, None),
    (201, "", ""),
    (
        202,
        "http://example.net/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\n\r\n\0é🙂",
    ),
    (203, "not a url", make_random_text("long", 300_000)),
    (203, "not a url", make_random_text("long", 300_000)),
    (None, "http://[::1]:8080/é", "the same page"),
    (None, None, "no id and no address"),
]


def pages(spark, rows):
    types = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    columns = {
        name: pa.array([row[i] for row in rows], types[name])
        for i, name in enumerate(types)
    }
    conflicting_columns = dict.fromkeys(
        ("payload", "content", "offset", "original_id"), columns["url"]
    )
    return spark.createDataFrame(pa.table(columns | conflicting_columns))


def expected_records(rows, min_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    max_id_by_payload = {
        payload: page_id
        for page_id, payload in sorted(p for p in payloads if p[0] is not None)
    }
    for page_id, payload in payloads:
        original_id = (
            max_id_by_payload.get(payload) if len(payload) >= min_bytes else None
        )
        type_and_ref = (
            ("response", None)
            if original_id in (None, page_id)
            else ("revisit", original_id)
        )
        yield page_id, payload, base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref


def read_back(captures, collection_dir):
    rows = read_records(captures, collection_dir).collect()
    return [
        (r.page_id, bytes(r.payload), r.payload_digest, r.record_type, r.refers_to)
        for r in rows
    ]


def read_records_sequentially(path):
    with gzip.open(path) as archive:
        while version := archive.readline():
            lines = [
                line.decode().removesuffix("\r\n")
                for line in iter(archive.readline, b"\r\n")
            ]
            headers = dict(line.split(": ", 1) for line in lines)
            block = archive.read(int(headers["Content-Length"]))
            assert (version, archive.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
            yield headers, block


@pytest.fixture(scope="module")
def collection(spark, tmp_path_factory):
    """Write `PAGES` to many small archives; return the directory, captures and small index parts."""
    collection_dir = str(tmp_path_factory.mktemp("a collection"))
    captures = write_archives(
        pages(spark, PAGES), collection_dir, max_archive_bytes=3000
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("cellweave.llm.capture_index._LINES_PER_PART", (40, 40))
        return (
            collection_dir,
            captures,
            build_index(captures, collection_dir, block_lines=4).collect(),
        )


def test_url_key_canonicalizes_urls():
    assert (
        url_key("http://user@WWW.Example.org:80/A?y=2&x=1#top")
        == "org,example)/a?x=1&y=2"
    )
    assert url_key("https://blog.example.org:8443") == "org,example,blog:8443)/"
    assert url_key("http://192.0.2.1/a b") == "192.0.2.1)/a%20b"
    assert url_key("Not\na URL") == "not%0aa%20url"


def test_all_pages_round_trip_through_index(spark, collection):
    captures = look_up_captures(
        pages(spark, PAGES).select(target_uri().alias("url")), collection[0]
    )
    assert sort_rows(read_back(captures, collection[0])) == sort_rows(
        expected_records(PAGES)
    )


def test_archives_are_valid_warc(collection):
    files = [
        list(read_records_sequentially(path))
        for path in Path(collection[0], ARCHIVES).iterdir()
    ]
    assert len(files) > 10 and {records[0][0]["WARC-Type"] for records in files} == {
        "warcinfo"
    }
    records = [record for file_records in files for record in file_records[1:]]
    headers_by_id = {headers["WARC-Record-ID"]: headers for headers, _ in records}
    assert len(records) == len(PAGES)
    for headers, block in records:
        if headers["WARC-Type"] == "revisit":
            original = headers_by_id[headers["WARC-Refers-To"]]
            assert original["WARC-Type"] == "response" and block.endswith(b"\r\n\r\n")
            assert original["WARC-Payload-Digest"] == headers["WARC-Payload-Digest"]


def test_lookup_reads_only_blocks_for_its_key(collection):
    key = url_key(PAGES[17][1])
    [part_info] = [
        part for part in collection[2] if part.first_key <= key <= part.last_key
    ]
    part = IndexPart(f"file:{collection[0]}", part_info.name)
    assert len(list(part.lines(key, key))) == 1
    assert part.block.cache_info().misses <= 2 < len(part.directory)


def test_lookup_handles_hot_url_prefixes_and_missing_urls(spark, collection):
    def look_up_ids(*urls, prefix=False):
        urls_df = spark.createDataFrame(pa.table({"url": pa.array(urls, pa.string())}))
        return sorted(
            row.page_id
            for row in look_up_captures(urls_df, collection[0], prefix).collect()
        )

    assert look_up_ids(
        HOT_URL, "HTTP://hot.example.org#x", None, "http://a.a/", "zz"
    ) == [*range(100, 160)]
    site = "http://site3.example.com/"
    assert look_up_ids(site, f"{site}1", prefix=True) == [*range(3, 100, 7)]


def test_revisit_pointing_to_wrong_payload_raises(collection):
    mismatched_df = (
        collection[1]
        .filter("record_type = 'revisit'")
        .selectExpr("record", "record AS original")
    )
    with pytest.raises(PythonException, match="does not match its payload"):
        read_records(mismatched_df, collection[0]).collect()


def test_small_payloads_can_skip_dedup_and_tables_can_be_empty(spark, tmp_path):
    captures = write_archives(
        pages(spark, PAGES[:162]), f"{tmp_path}/a", min_revisit_bytes=20
    )
    assert sort_rows(read_back(captures, f"{tmp_path}/a")) == sort_rows(
        expected_records(PAGES[:162], 20)
    )
    pages(spark, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.warc_round_trip(spark, str(tmp_path)).collect() == []


def test_query_round_trips_sample_data(spark, sample_dir):
    records = expected_records(
        load_sample_rows(sample_dir, "pages", "page_id", "url", "html")
    )
    expected = [(page_id, len(payload), *rest) for page_id, payload, *rest in records]
    assert sort_rows(queries.warc_round_trip(spark, sample_dir).collect()) == sort_rows(
        expected
    )
