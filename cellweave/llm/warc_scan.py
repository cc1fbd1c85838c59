"""Index WARC archives that have no captures table, such as those produced by a crawler."""

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, struct, when
from pyspark.sql.types import StructType

from cellweave.bounds import broadcast_if_small
from cellweave.llm import warc
from cellweave.sources.folders import qualify_path, task_file_system
from cellweave.sources.tables import write_table
from cellweave.workspace import as_table, join_path

_BUFFER_BYTES, _STEP_BYTES = 4 << 20, 16 << 10
_SCAN_RESULT_SCHEMA = (
    "page_id long, url string, date string, record_type string, digest string, record_id string, "
    "refers_to string, archive string, offset long, length long"
)


def iter_gzip_members(stream: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, pending = 0, b""
    while pending := pending or stream.read(_STEP_BYTES):
        decompressor = zlib.decompressobj(warc.GZIP_WINDOW)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (pending := pending or stream.read(_STEP_BYTES)):
                raise ValueError(f"it ends inside the record at byte {offset}")
            chunks.append(decompressor.decompress(pending))
            length = length + len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length


def _iter_captures(stream: pa.NativeFile, archive: str) -> Iterator[tuple]:
    for offset, length, record in iter_gzip_members(stream):
        headers, payload = warc.parse_record(record)
        if (record_type := headers["WARC-Type"]) in ("response", "revisit"):
            is_response = record_type == "response"
            digest = (
                warc.payload_digest(payload)
                if is_response
                else warc.parse_payload_digest(headers)
            )
            record_ids = headers["WARC-Record-ID"], headers.get("WARC-Refers-To")
            yield *warc.describe(headers), digest, *record_ids, archive, offset, length


def _scan_partition(archives: Iterator[str], folder: str) -> Iterator[tuple]:
    file_system, path = task_file_system(join_path(folder, warc.ARCHIVES))
    for archive in archives:
        with file_system.open_input_stream(
            join_path(path, archive), None, _BUFFER_BYTES
        ) as stream:
            try:
                yield from _iter_captures(stream, archive)
            except (KeyError, ValueError, zlib.error) as error:
                raise ValueError(
                    f"the archive {archive} is damaged: {error}"
                ) from error


def scan_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Write and return the captures table for existing archives, as `warc.write_archives` does.

    The `archive` column lists files under `<folder>/archives` with one gzip member per record. Each
    file is streamed by a single task. Null and duplicate file names are dropped. Only response and
    revisit records are indexed. A revisit's `original` is the record it references or, if it has no
    reference, the first response with the same digest; it is null if no archive contains that
    record. A corrupt archive fails the job with an error that names the file.
    """
    folder, schema = qualify_path(archives.sparkSession, folder), StructType.fromDDL(
        _SCAN_RESULT_SCHEMA
    )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filenames = (name for batch in batches for name in batch["archive"].to_pylist())
        return warc.to_arrow_batches(_scan_partition(filenames, folder), schema)

    archive_names = archives.select(col("archive").cast("string")).dropna().distinct()
    scanned = as_table(
        archive_names.repartition(max(archive_names.count(), 1)).mapInArrow(
            scan_batches, schema
        )
    )
    join_key = when(col("record_type") == "revisit", coalesce("refers_to", "digest"))
    records = scanned.withColumns(
        {"record": struct("archive", "offset", "length"), "key": join_key}
    )
    originals = (
        records.filter(col("record_type") == "response")
        .select("record", explode(array("record_id", "digest")).alias("key"))
        .groupBy("key")
        .agg(F.min("record").alias("original"))
        .join(records.select("key").distinct(), "key", "left_semi")
    )
    captures = records.join(broadcast_if_small(as_table(originals)), "key", "left")
    columns = "page_id", "url", "date", "record_type", "digest", "record", "original"
    return write_table(captures.select(*columns), folder, warc.CAPTURES)
