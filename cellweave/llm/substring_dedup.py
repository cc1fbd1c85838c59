"""Exact substring deduplication across documents, using a suffix array over the corpus.

The array is partitioned by content rather than by document: each suffix is shuffled, as part of a
short text segment (a stretch), to the block holding all suffixes that start with the same window.
Each block is sorted in two stages, and adjacent suffixes whose common prefix covers the window form
a duplicate group. Only the occurrences in a group's earliest document are kept. The result is
exact; hashes only determine which block a suffix is sorted in.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from cellweave.llm.ragged import (
    SPANS_TYPE,
    flat_spans,
    merge_spans,
    merge_spans_by_row,
    lengths_to_offsets,
    row_indices_at,
    element_row_indices,
    concat_ranges,
    run_offsets,
    span_lists,
)
from cellweave.llm.stretches import WindowPartitioner
from cellweave.llm.suffix_array import compute_lcp_array, sort_suffixes
from cellweave.llm.tasks import (
    select_id_and_text,
    broadcast_model,
    shuffle_partition_count,
    make_text_udf,
    text_chunk_slices,
    unique_column_name,
    use_small_batches,
)
from cellweave.llm.texts import Texts, mix64
from cellweave.workspace import as_table, enable_shuffle_cleanup

MIN_REPEAT_BYTES = 50

# A bucket holds the suffixes of this much text, and is sorted in blocks that fit in the CPU cache.
_BUCKET_BYTES = 8 << 20
_BLOCKS_PER_BUCKET = 64
_MAX_BUCKETS_PER_TASK = 64
# Segment bytes a task buffers before emitting them and before pre-aggregating them, respectively.
_SEND_BYTES = 16 << 20
_THIN_BYTES = 64 << 20
# Hot keys are estimated from a sample. They only affect partitioning, never the result.
_CROWDED_STRETCHES = 1 << 15
_MAX_HOT_KEYS = 1 << 20
_SAMPLE_EVERY_DOCUMENT = 64
_SAMPLE_EVERY_STRETCH = 8

# `variant` distinguishes different texts that share a `doc_id`.
_LOCATION_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("variant", "<i4"),
        ("offset", "<i4"),
        ("size", "<i4"),
        ("block", "u1"),
    ]
)
_SPAN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("variant", "<i4"), ("start", "<i4"), ("end", "<i4")]
)


def _pack(records: np.ndarray) -> bytes:
    """Byte-shuffle and compress records, since adjacent ids and offsets share most bytes."""
    return zstandard.compress(
        records.view(np.uint8).reshape(-1, records.itemsize).T.tobytes(), 1
    )


def _unpack(packed: bytes, dtype: np.dtype) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        dtype.itemsize, -1
    )
    return byte_planes.T.ravel().view(dtype)


def _group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(keys, kind="stable")
    runs = run_offsets(keys[order])
    return (
        (int(keys[order[a]]), order[a:b])
        for a, b in zip(runs[:-1], runs[1:], strict=True)
    )


def _spans(
    places: np.ndarray, starts: np.ndarray | int, ends: np.ndarray
) -> np.ndarray:
    spans = np.empty(len(places), _SPAN_DTYPE)
    spans["doc_id"], spans["variant"] = places["doc_id"], places["variant"]
    spans["start"], spans["end"] = places["offset"] + starts, places["offset"] + ends
    return spans


@dataclass(frozen=True)
class _Stretches:
    """Text segments and their source locations."""

    places: np.ndarray
    contents: Texts

    @classmethod
    def view(cls, places: bytearray, contents: bytearray) -> "_Stretches":
        """Wrap two append buffers in a zero-copy view, which avoids concatenating chunks."""
        records = np.frombuffer(places, _LOCATION_DTYPE)
        return cls(
            records,
            Texts(
                np.frombuffer(contents, np.uint8), lengths_to_offsets(records["size"])
            ),
        )

    def take(self, rows: np.ndarray) -> "_Stretches":
        return _Stretches(self.places.take(rows), self.contents.take(rows))

    def distinct(self) -> tuple[Texts, np.ndarray, np.ndarray]:
        """Return the distinct contents, each segment's code, and the minimum `doc_id` per code."""
        contents, codes = self.contents.distinct()
        min_doc_ids = np.full(len(contents), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, codes, self.places["doc_id"].copy())
        return contents, codes, min_doc_ids

    def thinned(self) -> tuple[np.ndarray, np.ndarray]:
        """Pre-aggregate identical segments, returning the rows to sort and the duplicate spans."""
        _, codes, min_doc_ids = self.distinct()
        is_dup = self.places["doc_id"] > min_doc_ids[codes]
        return np.flatnonzero(~is_dup), _spans(
            self.places[is_dup], 0, self.places["size"][is_dup]
        )

    def repeats(self, length: int) -> np.ndarray:
        """Use the block's suffix array to find spans whose windows occur in earlier documents."""
        contents, codes, first_doc_ids = self.distinct()
        sizes = contents.lengths
        run_lengths = np.stack([sizes - length + 1, np.full(len(sizes), length - 1)], 1)
        is_window_start = np.repeat(
            np.tile([True, False], len(sizes)), run_lengths.ravel()
        )
        suffix_array = sort_suffixes(contents.data, length, is_window_start)
        is_boundary = np.r_[
            True, compute_lcp_array(contents.data, suffix_array, length) < length, True
        ]
        dup_ranks = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        positions = suffix_array[dup_ranks]
        group_starts = np.flatnonzero(is_boundary[dup_ranks])

        min_doc_ids = np.repeat(first_doc_ids, sizes)
        group_mins = np.minimum.reduceat(min_doc_ids[positions], group_starts)
        min_doc_ids[positions] = np.repeat(
            group_mins, np.diff(group_starts, append=len(positions))
        )

        has_dup = (
            np.minimum.reduceat(min_doc_ids, contents.offsets[:-1])[codes]
            < self.places["doc_id"]
        )
        locations = self.places[has_dup]
        codes = codes[has_dup]
        n_windows = sizes[codes] - length + 1
        rows = element_row_indices(n_windows)
        shifts = concat_ranges(0, n_windows)
        is_dup = (
            min_doc_ids[contents.offsets[codes][rows] + shifts]
            < locations["doc_id"][rows]
        )
        rows, starts, ends = merge_spans_by_row(
            rows[is_dup], shifts[is_dup], shifts[is_dup] + length
        )
        return _spans(locations[rows], starts, ends)


def _fit_partitioner(docs: DataFrame, length: int, n_bytes: int) -> WindowPartitioner:
    """Build a skew-aware partitioner by estimating the hot keys at each anchor size."""
    sample_df = docs.filter(
        pmod(xxhash64("doc_id"), _SAMPLE_EVERY_DOCUMENT) == 0
    ).select("text")
    threshold = _CROWDED_STRETCHES / _SAMPLE_EVERY_DOCUMENT / _SAMPLE_EVERY_STRETCH
    partitioner = WindowPartitioner(length)

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, keys, contents in partitioner.cut(
                Texts.from_arrow(batch["text"])
            ):
                first_rows = np.unique(contents.distinct()[1], return_index=True)[1]
                yield pa.record_batch(
                    {"key": keys[first_rows[::_SAMPLE_EVERY_STRETCH]].astype("i8")}
                )

    while n_bytes > _CROWDED_STRETCHES and len(partitioner.crowded) + 1 < len(
        partitioner.anchors
    ):
        counts_df = sample_df.mapInArrow(sample_keys, "key long").groupBy("key").count()
        hot_keys_df = counts_df.filter(col("count") >= threshold).orderBy(
            desc("count"), "key"
        )
        hot_keys = hot_keys_df.limit(_MAX_HOT_KEYS).toArrow()["key"].to_numpy()
        if not len(hot_keys):
            break
        partitioner = WindowPartitioner(
            length, (*partitioner.crowded, np.sort(hot_keys).astype(np.uint32))
        )
    return partitioner


def _assign_buckets(
    batches: Iterator[pa.RecordBatch], partitioner: WindowPartitioner, n_buckets: int
) -> Iterator[tuple[_Stretches, np.ndarray]]:
    """Yield a partition's segments and their bucket ids in chunks."""
    for chunk in (
        batch[rows] for batch in batches for rows in text_chunk_slices(batch["text"])
    ):
        doc_ids = chunk["doc_id"].to_numpy()
        variants = chunk["variant"].to_numpy()
        for rows, offsets, keys, contents in partitioner.cut(
            Texts.from_arrow(chunk["text"])
        ):
            hashes = mix64(keys.astype(np.uint64))
            locations = np.empty(len(rows), _LOCATION_DTYPE)
            locations["doc_id"], locations["variant"] = doc_ids[rows], variants[rows]
            locations["offset"], locations["size"] = offsets, contents.lengths
            locations["block"] = (hashes >> 56) % _BLOCKS_PER_BUCKET
            buckets = ((hashes >> 16) % n_buckets).astype(np.min_scalar_type(n_buckets))
            yield _Stretches(locations, contents), buckets


def _next_packets(
    bucketed: Iterator[tuple[_Stretches, np.ndarray]], n_buckets: int
) -> list[tuple]:
    """Pack the next batch of segments by bucket. Packets without contents hold resolved spans."""
    locations = bytearray()
    contents = bytearray()
    buckets = []
    for chunk, chunk_buckets in bucketed:
        locations += chunk.places.tobytes()
        contents += chunk.contents.data.data
        buckets.append(chunk_buckets)
        if len(contents) >= _SEND_BYTES:
            break
    if not contents:
        return []
    segments = _Stretches.view(locations, contents)
    pending_rows, spans = segments.thinned()
    span_buckets = (mix64(spans["doc_id"].astype(np.uint64)) >> 16) % n_buckets
    packets = [
        (bucket, _pack(spans[rows]), None)
        for bucket, rows in _group_indices_by_key(span_buckets)
    ]
    for bucket, rows in _group_indices_by_key(np.concatenate(buckets)[pending_rows]):
        group = segments.take(pending_rows[rows])
        packets.append(
            (bucket, _pack(group.places), zstandard.compress(group.contents.data, 1))
        )
    return packets


def _build_packets(
    docs: DataFrame, partitioner: WindowPartitioner, n_buckets: int
) -> DataFrame:
    load_partitioner = broadcast_model(docs.sparkSession, partitioner, "crowded keys")
    schema = pa.schema(
        {"bucket": pa.int32(), "places": pa.binary(), "contents": pa.binary()}
    )

    def emit_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucketed = _assign_buckets(batches, load_partitioner(), n_buckets)
        while packets := _next_packets(bucketed, n_buckets):
            yield pa.record_batch(list(zip(*packets, strict=True)), schema)

    return docs.mapInArrow(emit_packets, "bucket int, places binary, contents binary")


def _find_bucket_duplicates(
    packets: Iterator[dict], length: int
) -> Iterator[np.ndarray]:
    """Yield the duplicate spans found in one bucket's packets."""
    locations = bytearray()
    contents = bytearray()
    buffer_limit = _THIN_BYTES
    for packet in packets:
        if packet["contents"] is None:
            yield _unpack(packet["places"], _SPAN_DTYPE)
            continue
        locations += _unpack(packet["places"], _LOCATION_DTYPE).tobytes()
        contents += zstandard.decompress(packet["contents"])
        if len(contents) > buffer_limit:
            # Pre-aggregate again, since a very common substring arrives once from every map task.
            segments = _Stretches.view(locations, contents)
            pending_rows, spans = segments.thinned()
            segments = segments.take(pending_rows)
            locations = bytearray(segments.places)
            contents = bytearray(segments.contents.data)
            buffer_limit = max(buffer_limit, 2 * len(contents))
            yield spans
    segments = _Stretches.view(locations, contents)
    for _, rows in _group_indices_by_key(segments.places["block"].copy()):
        yield segments.take(rows).repeats(length)


def _find_duplicate_spans(docs: DataFrame, length: int) -> DataFrame:
    """Return `doc_id`, `variant` and merged `spans` for each document with text to remove."""
    if length < 8:
        raise ValueError("a repeat must be at least 8 bytes long")
    spark = docs.sparkSession
    use_small_batches(spark)
    docs = select_id_and_text(docs).dropna().withColumn("variant", F.hash("text"))
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    min_buckets = math.ceil(n_bytes / _BUCKET_BYTES)
    n_tasks = max(
        min(shuffle_partition_count(spark), 8 * min_buckets),
        math.ceil(min_buckets / _MAX_BUCKETS_PER_TASK),
        1,
    )
    n_buckets = n_tasks * max(1, math.ceil(min_buckets / n_tasks))

    def find_partition_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        packets = (
            batch[i : i + 1].to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for _, bucket_packets in groupby(packets, lambda packet: packet["bucket"]):
            for spans in filter(len, _find_bucket_duplicates(bucket_packets, length)):
                yield pa.record_batch(
                    {name: spans[name].copy() for name in _SPAN_DTYPE.names}
                )

    @arrow_udf(SPANS_TYPE)
    def merge_spans_udf(spans: pa.Array) -> pa.Array:
        return span_lists(*merge_spans_by_row(*flat_spans(spans)), len(spans))

    spans_df = (
        _build_packets(docs, _fit_partitioner(docs, length, n_bytes), n_buckets)
        .repartitionById(n_tasks, col("bucket") % n_tasks)
        .sortWithinPartitions("bucket")
        .mapInArrow(
            find_partition_duplicates, "doc_id long, variant int, start int, end int"
        )
    )
    by_document = spans_df.repartition("doc_id", "variant").groupBy("doc_id", "variant")
    with enable_shuffle_cleanup(spark):
        spans = merge_spans_udf(collect_list(struct("start", "end"))).alias("spans")
        return as_table(by_document.agg(spans))


def _remove_spans(
    column: pa.Array, spans: pa.ListArray, whole_characters: bool
) -> pa.Array:
    texts = Texts.from_arrow(column)
    rows, starts, ends = flat_spans(spans)
    starts = starts + texts.offsets[rows]
    ends = ends + texts.offsets[rows]
    if whole_characters:
        is_continuation_byte = np.append(texts.data & 0xC0 == 0x80, False)
        for _ in range(3):
            starts = np.maximum(
                starts - is_continuation_byte[starts], texts.offsets[rows]
            )
            ends = np.minimum(
                ends + is_continuation_byte[ends], texts.offsets[rows + 1]
            )
    boundaries = np.r_[
        0, np.stack(merge_spans(starts, ends), 1).ravel(), len(texts.data)
    ]
    is_kept = np.arange(len(boundaries) - 1) % 2 == 0
    kept_offsets = lengths_to_offsets(np.diff(boundaries) * is_kept)
    run_ids = np.minimum(row_indices_at(boundaries, texts.offsets), len(is_kept) - 1)
    offsets = (
        kept_offsets[run_ids] + (texts.offsets - boundaries[run_ids]) * is_kept[run_ids]
    )
    return Texts(
        texts.data[np.repeat(is_kept, np.diff(boundaries))], offsets
    ).to_arrow()


def _with_spans(docs: DataFrame, length: int) -> tuple[DataFrame, str]:
    """Left-join duplicate spans (null if none) to `docs`. Return the result and the column name."""
    spans_col = unique_column_name(docs, "_spans")
    join_keys = [unique_column_name(docs, key) for key in ("_doc_id", "_variant")]
    spans_df = _find_duplicate_spans(docs, length).toDF(*join_keys, spans_col)
    join_condition = [
        col("doc_id") == spans_df[join_keys[0]],
        F.hash(col("text").cast("string")) == spans_df[join_keys[1]],
    ]
    return docs.join(spans_df, join_condition, "left").drop(*join_keys), spans_col


def _remaining_text(spark: SparkSession, spans: str, whole_characters: bool) -> Column:
    remove_spans_udf = make_text_udf(
        spark, partial(_remove_spans, whole_characters=whole_characters), "binary"
    )
    text = col("text").cast("string")
    has_spans = col(spans).isNotNull()
    # Texts with no spans to remove stay in the JVM.
    return when(has_spans, remove_spans_udf(when(has_spans, text), spans)).otherwise(
        text.cast("binary")
    )


def deduplicate_substrings(
    docs: DataFrame, length: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Remove every `length`-byte window that also occurs in a document with a smaller `doc_id`.

    Returns one row per row of `docs`: `doc_id`, `n_bytes`, `spans` (the maximal removed ranges, as
    half-open byte offsets) and `kept`, the remaining UTF-8 bytes, which may end mid-character.
    Matches never cross document boundaries and are evaluated against the original input.

    Null text is treated as empty. Duplicates within a text, or between rows with the same id, are
    not removed. Rows with a null id are excluded from matching. Very long texts are matched in
    full, and empty input returns no rows. Other columns are ignored.
    """
    joined_df, spans_col = _with_spans(select_id_and_text(docs), length)
    deduped_text = _remaining_text(docs.sparkSession, spans_col, whole_characters=False)
    return joined_df.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        coalesce(spans_col, array().cast(SPANS_TYPE)).alias("spans"),
        coalesce(deduped_text, lit(b"")).alias("kept"),
    )


def drop_duplicate_substrings(
    docs: DataFrame, length: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Remove the spans found by `deduplicate_substrings` from `text`, preserving other columns.

    Spans are expanded to UTF-8 character boundaries. Rows whose text is removed entirely are
    dropped, but rows whose text was already empty or null are kept.
    """
    joined_df, spans_col = _with_spans(docs, length)
    deduped_text = _remaining_text(docs.sparkSession, spans_col, whole_characters=True)
    deduped_df = joined_df.withColumn("text", deduped_text.cast("string"))
    return deduped_df.filter(col(spans_col).isNull() | (col("text") != "")).drop(
        spans_col
    )
