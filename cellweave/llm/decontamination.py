"""Detect benchmark contamination by searching documents for every word window of each item."""

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from cellweave.llm.ragged import (
    SPANS_TYPE,
    as_lists,
    flat_spans,
    merge_spans_by_row,
    row_indices_at,
    element_row_indices,
    pairs_in_ranges,
    concat_ranges,
    span_lists,
)
from cellweave.llm.tasks import select_id_and_text, make_text_udf, unique_column_name
from cellweave.llm.texts import (
    ASCII_NON_ALPHANUMERICS,
    Texts,
    Words,
    build_case_fold_table,
)
from cellweave.llm.wu_manber import PatternSet
from cellweave.workspace import as_table

WINDOW_WORDS = 10
# Bytes of benchmark text to broadcast per pass. Larger benchmarks take multiple passes.
MAX_PASS_BYTES = 16 << 20

_NORMALIZATION_TABLE = build_case_fold_table(ASCII_NON_ALPHANUMERICS)
_HITS_TYPE = (
    f"struct<n_words long, n_hit long, spans {SPANS_TYPE}, item_ids array<string>>"
)


def _tokenize(texts: pa.Array) -> Words:
    return Words.split(Texts.from_arrow(texts), _NORMALIZATION_TABLE).single_spaced()


class _WindowIndex:
    """Inverted index from distinct, space-padded word windows to the items that contain them."""

    def __init__(self, items: pa.Table, window_words: int):
        words = _tokenize(items["text"].combine_chunks())
        widths = np.minimum(words.counts, window_words)
        n_windows = np.where(widths > 0, words.counts - widths + 1, 0)
        first_words = concat_ranges(words.offsets[:-1], n_windows)
        item_indices = element_row_indices(n_windows)
        starts = words.starts[first_words] - 1
        lengths = words.ends[first_words + widths[item_indices] - 1] + 1 - starts
        window_ids = (
            Texts.cut_from(words.data, starts, lengths).distinct()[1].astype(np.int64)
        )
        unique_indices = np.unique(window_ids, return_index=True)[1]
        self.patterns = PatternSet(
            words.data, starts[unique_indices], lengths[unique_indices]
        )
        postings = np.unique(window_ids << 32 | item_indices)
        self.holders = postings.astype(np.int32)
        self.holder_offsets = np.searchsorted(
            postings >> 32, np.arange(len(unique_indices) + 1)
        )
        self.item_ids = items["item_id"].combine_chunks()

    def _items(
        self, rows: np.ndarray, pattern_ids: np.ndarray, n_rows: int
    ) -> pa.ListArray:
        rows, pattern_ids = np.divmod(np.unique(rows << 32 | pattern_ids), 1 << 32)
        starts = self.holder_offsets[pattern_ids]
        ends = self.holder_offsets[pattern_ids + 1]
        row_item_keys = rows[:0]
        for matches, entries in pairs_in_ranges(starts, ends - starts):
            row_item_keys = np.union1d(
                row_item_keys, rows[matches] << 32 | self.holders[entries]
            )
        return as_lists(
            row_item_keys >> 32, self.item_ids.take(row_item_keys & 0xFFFFFFFF), n_rows
        )

    def __call__(self, texts: pa.Array, prior_spans: pa.ListArray) -> pa.StructArray:
        words = _tokenize(texts)
        positions, pattern_ids = self.patterns.find(words.data)
        starts = np.searchsorted(words.starts, positions)
        ends = np.searchsorted(
            words.starts, positions + self.patterns.lengths[pattern_ids]
        )
        rows = row_indices_at(words.offsets, starts)
        in_bounds = ends <= words.offsets[rows + 1]
        matches = np.stack(
            [rows, starts - words.offsets[rows], ends - words.offsets[rows]]
        )
        spans = merge_spans_by_row(
            *np.hstack([matches[:, in_bounds], flat_spans(prior_spans)])
        )
        fields = {
            "n_words": words.counts,
            "n_hit": np.bincount(spans[0], spans[2] - spans[1], len(texts)).astype(
                np.int64
            ),
            "spans": span_lists(*spans, len(texts)),
            "item_ids": self._items(
                rows[in_bounds], pattern_ids[in_bounds], len(texts)
            ),
        }
        return pa.record_batch(fields).to_struct_array()


def _with_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int, max_pass_bytes: int
) -> tuple[DataFrame, str]:
    """Add a `_HITS_TYPE` column to `docs`, and return the DataFrame and the column name."""
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    items = items.filter(col("text") != "").distinct()
    n_bytes = items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[
        0
    ]
    n_passes = math.ceil((n_bytes or 1) / max_pass_bytes)

    def make_search_udf(pass_index: int) -> Callable[..., Column]:
        shard = items.filter(
            pmod(xxhash64("item_id", "text"), n_passes) == pass_index
        ).toArrow()
        return make_text_udf(
            docs.sparkSession, _WindowIndex(shard, window_words), _HITS_TYPE
        )

    hits_col = unique_column_name(docs, "_found")
    text = col("text").cast("string")
    spans, item_ids = lit(None).cast(SPANS_TYPE), array().cast("array<string>")
    if n_passes > 1:
        # Earlier passes materialize only their hits, which the final pass merges with its own.
        join_key = unique_column_name(docs, "_digest")
        digest = sha2(text, 256)
        passes = (
            docs.select(
                digest.alias(join_key),
                make_search_udf(pass_index)(text, spans).alias("found"),
            )
            for pass_index in range(1, n_passes)
        )
        hits = reduce(
            DataFrame.union, [as_table(df.filter("found.n_hit > 0")) for df in passes]
        )
        aggs = [
            flatten(collect_list(f"found.{f}")).alias(f) for f in ("spans", "item_ids")
        ]
        prior_hits = as_table(
            hits.distinct().groupBy(join_key).agg(struct(*aggs).alias(hits_col))
        )
        docs = docs.join(prior_hits, digest == prior_hits[join_key], "left").drop(
            join_key
        )
        spans, item_ids = col(hits_col)["spans"], coalesce(
            col(hits_col)["item_ids"], item_ids
        )
    latest_col = unique_column_name(docs, "_latest")
    merged_ids = array_sort(
        array_compact(array_union(col(latest_col)["item_ids"], item_ids))
    )
    annotated = docs.withColumn(latest_col, make_search_udf(0)(text, spans))
    return (
        annotated.withColumn(
            hits_col, col(latest_col).withField("item_ids", merged_ids)
        ).drop(latest_col),
        hits_col,
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_pass_bytes: int = MAX_PASS_BYTES,
) -> DataFrame:
    """Find all runs of `window_words` words that each document shares with a `benchmark` item.

    Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters. An item
    shorter than `window_words` forms a single window. Returns one row per row of `docs`: `doc_id`,
    `n_words`, `n_hit` (number of matched words), `spans` (their half-open word ranges) and
    `item_ids` (distinct, sorted as strings).

    Null or empty documents and items have no words. An item with a null `item_id` is matched but
    omitted from `item_ids`. An empty benchmark matches nothing, and empty input returns no rows.
    Long texts are not truncated. Duplicate rows are allowed. Other columns are ignored.
    """
    annotated, hits_col = _with_hits(
        select_id_and_text(docs), benchmark, window_words, max_pass_bytes
    )
    return annotated.select("doc_id", f"{hits_col}.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_pass_bytes: int = MAX_PASS_BYTES,
) -> DataFrame:
    """Return the rows of `docs` with no `find_contamination` hits, preserving all columns."""
    annotated, hits_col = _with_hits(docs, benchmark, window_words, max_pass_bytes)
    return annotated.filter(col(hits_col)["n_hit"] == 0).drop(hits_col)
