"""A two-level index from URLs to the captures in a collection of WARC archives.

Captures are sorted by a key that starts with the reversed host, so each site is a contiguous range,
and written as CDXJ lines in gzip blocks. A sparse directory stores each block's first key and byte
range. A lookup binary-searches the directory, then reads and binary-searches only the blocks that
may contain its keys. Blocks and directory are partitioned into parts of bounded size, each written
and searched by its own tasks. A URL with very many captures can span several parts.
"""

import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    concat_ws,
    from_json,
    inline,
    split,
    struct,
    to_json,
    translate,
)

from cellweave.bounds import collect_small, task_count
from cellweave.llm.tasks import broadcast_model
from cellweave.llm.warc import escape_uri, gzip_member, read_member
from cellweave.sources.folders import qualify_path, task_file_system
from cellweave.sources.tables import read_table, write_table
from cellweave.workspace import as_table, join_path

INDEX, PARTS = "index", "index_parts"
BLOCK_LINES = 256

_LINES_PER_PART = (4096, 4_000_000)
_LINES_PER_BATCH = 4096
_URL = re.compile(
    r"([a-z][a-z0-9+.-]*)://(?:[^/?]*@)?([^/?]*?)(?::(\d*))?(/[^?]*)?(?:\?(.*))?"
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}
_PARTS_SCHEMA = "name string, first_key string, last_key string"
_LOCATION_TYPE = "struct<archive string, offset long, length long>"
_CAPTURE_SCHEMA = (
    "page_id long, url string, date string, record_type string, digest string, "
    f"record {_LOCATION_TYPE}, original {_LOCATION_TYPE}"
)


def url_key(url: str) -> str:
    """A URL's sort key: `org,example)/a?x=1&y=2` for `http://www.Example.org/a?y=2&x=1#z`.

    Case, scheme, user, default port, a leading `www.`, the order of arguments and the fragment do
    not count. Text that is no URL with a host is its own key.
    """
    normalized = escape_uri(url).lower()
    if not (match := _URL.fullmatch(normalized.partition("#")[0])):
        return normalized
    scheme, host, port, path, query = match.groups()
    labels = host.strip(".").removeprefix("www.").split(".")
    host_key = (
        host if labels[-1].isdigit() or ":" in host else ",".join(reversed(labels))
    )
    if port and port != _DEFAULT_PORTS.get(scheme):
        host_key += f":{port}"
    sorted_query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{host_key}){path or '/'}{sorted_query}"


def _parse_key(line: str) -> str:
    return line[: line.index(" ")]


def _url_keys(urls: pa.Array) -> pa.Array:
    return pa.array(map(url_key, urls.to_pylist()), pa.string())


def build_index(
    captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Build an index of the materialized `captures` table in `folder`; return its parts table."""
    spark = captures.sparkSession
    folder = qualify_path(spark, folder)

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for batch in batches for line in batch["line"].to_pylist())
        if not (block := list(islice(lines, block_lines))):
            return
        file_system, path = task_file_system(join_path(folder, INDEX))
        file_system.create_dir(path)
        part = {"name": uuid.uuid4().hex, "first_key": _parse_key(block[0])}
        offset = 0
        with (
            file_system.open_output_stream(
                join_path(path, f"{part['name']}.cdxj.gz"), None
            ) as cdxj_file,
            file_system.open_output_stream(
                join_path(path, f"{part['name']}.idx")
            ) as idx_file,
        ):
            while block:
                length = cdxj_file.write(gzip_member("\n".join([*block, ""]).encode()))
                idx_file.write(f"{_parse_key(block[0])} {offset} {length}\n".encode())
                part["last_key"], offset = _parse_key(block[-1]), offset + length
                block = list(islice(lines, block_lines))
        yield pa.RecordBatch.from_pylist([part])

    keyed = captures.withColumn("key", arrow_udf(_url_keys, "string")("url"))
    timestamp = translate("date", "-T:Z", "")
    fields = to_json(struct(*captures.columns))
    # A space sorts before every character of a key, so sorting the lines also sorts them by key.
    lines = as_table(
        keyed.select(concat_ws(" ", "key", timestamp, fields).alias("line"))
    )
    partitioned = lines.repartitionByRange(
        task_count(spark, lines.count(), *_LINES_PER_PART), "line"
    )
    parts = partitioned.sortWithinPartitions("line").mapInArrow(
        write_part, _PARTS_SCHEMA
    )
    return write_table(parts, folder, PARTS)


class IndexPart:
    """A reader for one index part that loads its directory and fetches blocks by byte range."""

    def __init__(self, folder: str, name: str):
        file_system, path = task_file_system(join_path(folder, INDEX, name))
        with file_system.open_input_stream(f"{path}.idx") as idx_file:
            self.directory = idx_file.read().decode().splitlines()
        self.blocks = file_system.open_input_file(f"{path}.cdxj.gz")
        self.block = lru_cache(maxsize=2)(self._read_block)

    def _read_block(self, block_idx: int) -> list[str]:
        _, offset, length = self.directory[block_idx].split(" ")
        return read_member(self.blocks, int(offset), int(length)).decode().splitlines()

    def lines(self, min_key: str, max_key: str) -> Iterator[str]:
        """Yield the lines whose keys are between `min_key` and `max_key`, inclusive."""
        first_block = max(bisect_left(self.directory, min_key, key=_parse_key) - 1, 0)
        for block_idx in range(
            first_block, bisect_right(self.directory, max_key, key=_parse_key)
        ):
            block = self.block(block_idx)
            start = bisect_left(block, min_key, key=_parse_key)
            yield from block[
                start : bisect_right(block, max_key, start, key=_parse_key)
            ]


def look_up_captures(urls: DataFrame, folder: str, prefix: bool = False) -> DataFrame:
    """Return the distinct captures matching a `url` by exact key, or by key prefix with `prefix`.

    Null or unknown URLs produce no rows.
    """
    spark = urls.sparkSession
    folder = qualify_path(spark, folder)
    part_rows = collect_small(
        read_table(spark, folder, PARTS, _PARTS_SCHEMA), "index parts"
    )
    sorted_parts = sorted(
        (part["first_key"], part["last_key"], part["name"]) for part in part_rows
    )
    load_parts = broadcast_model(spark, sorted_parts, "index parts")
    max_suffix = "\x7f" if prefix else ""

    def route_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = load_parts()
        first_keys, last_keys = ([part[i] for part in parts] for i in (0, 1))
        for batch in batches:
            requests = [
                {"part": name, "key": key}
                for key in set(map(url_key, batch["url"].unique().to_pylist()))
                for *_, name in parts[
                    bisect_left(last_keys, key) : bisect_right(
                        first_keys, key + max_suffix
                    )
                ]
            ]
            if requests:
                yield pa.RecordBatch.from_pylist(requests)

    def search_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        requests = (request for batch in batches for request in batch.to_pylist())
        for name, part_requests in groupby(requests, lambda request: request["part"]):
            part = IndexPart(folder, name)
            lines = (
                line
                for request in part_requests
                for line in part.lines(request["key"], request["key"] + max_suffix)
            )
            while matches := list(islice(lines, _LINES_PER_BATCH)):
                yield pa.record_batch({"line": matches})

    routed = (
        urls.select("url")
        .dropna()
        .mapInArrow(route_requests, "part string, key string")
    )
    requests = as_table(routed.distinct())
    n_tasks = max(
        len(sorted_parts), task_count(spark, requests.count(), *_LINES_PER_PART)
    )
    partitioned = requests.repartitionByRange(
        n_tasks, "part", "key"
    ).sortWithinPartitions("part", "key")
    lines = partitioned.mapInArrow(search_parts, "line string")
    lines = lines.distinct() if prefix else lines
    return lines.select(
        inline(array(from_json(split("line", " ", 3)[2], _CAPTURE_SCHEMA)))
    )
