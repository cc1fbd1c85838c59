"""Near-duplicate detection by SimHash fingerprints (Charikar, 2002)."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, xxhash64
from xxhash import xxh64_intdigest

from cellweave.bounds import MAX_FILTER_KEYS, broadcast_if_small
from cellweave.llm.components import connected_components
from cellweave.llm.popcount_grid import find_spanning_edges
from cellweave.llm.ragged import iter_element_blocks, lengths_to_offsets, concat_ranges
from cellweave.llm.tasks import select_id_and_text, make_text_udf, unique_column_name
from cellweave.llm.texts import Texts, Words, build_case_fold_table
from cellweave.workspace import as_table, discard

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_NORMALIZATION_TABLE = build_case_fold_table(b"\t\n\v\f\r")
_SHINGLES_PER_BATCH = 1 << 15
# Selects bit 0 of four packed 16-bit counters. One batch of shingles cannot overflow them.
_LANE_MASK = np.uint64(0x0001_0001_0001_0001)


def _shingle_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> Iterator[int]:
    spans = zip(starts.tolist(), ends.tolist(), strict=True)
    return (xxh64_intdigest(data[start:end], HASH_SEED) for start, end in spans)


def _simhash_texts(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.split(Texts.from_arrow(texts), _NORMALIZATION_TABLE).single_spaced()
    widths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
    first_words = concat_ranges(words.offsets[:-1], n_shingles)
    starts = words.starts[first_words]
    ends = words.ends[first_words + np.repeat(widths - 1, n_shingles)]
    data = words.data.tobytes()
    bit_counts = np.zeros((len(texts), 4, 16), np.int64)
    for block, rows, offsets in iter_element_blocks(
        lengths_to_offsets(n_shingles), _SHINGLES_PER_BATCH
    ):
        hashes = np.fromiter(_shingle_hashes(data, starts[block], ends[block]), "<u8")
        for bit in range(16):
            lane_sums = np.add.reduceat((hashes >> bit) & _LANE_MASK, offsets[:-1])
            bit_counts[rows, :, bit] += lane_sums.view("<u2").reshape(-1, 4)
    majority = 2 * bit_counts.reshape(-1, 64) > n_shingles[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def compute_simhashes(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return `doc_id` and the 64-bit SimHash `fingerprint` of every row.

    Texts are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more than
    half of the XXH64 hashes of the space-joined shingles, including duplicates. A text with fewer
    than `shingle_words` words is a single shingle. A text that is null or has no words gets 0.
    """
    kernel = partial(_simhash_texts, shingle_words=shingle_words)
    simhash_udf = make_text_udf(docs.sparkSession, kernel, "long")
    return select_id_and_text(docs).select(
        "doc_id", simhash_udf(col("text")).alias("fingerprint")
    )


def group_fingerprints(df: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Add `component_id` to a materialized table of `doc_id` and `fingerprint`."""
    # Deduplicate fingerprints first, so even a text making up a third of the corpus is one node.
    nodes = as_table(df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    edges = as_table(find_spanning_edges(nodes, max_distance))
    labels = connected_components(edges).toDF("fingerprint", "label")
    labeled_nodes = nodes.join(labels, "fingerprint", "left")
    labeled_nodes = as_table(
        labeled_nodes.withColumn("label", coalesce("label", "fingerprint"))
    )
    discard(nodes, edges)
    component_ids = as_table(
        labeled_nodes.groupBy("label").agg(F.min("first_id").alias("component_id"))
    )
    # Both sides of these joins are materialized, which lets AQE split skewed partitions.
    components = labeled_nodes.join(component_ids, "label").select(
        "fingerprint", "component_id"
    )
    return df.join(components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Transitively group documents whose fingerprints are within Hamming distance `max_distance`.

    Returns one row per row of `docs`, including duplicates: `doc_id`, `fingerprint` and
    `component_id`, the smallest id in the group. Null and empty texts share fingerprint 0 and are
    matched like any other. Rows with a null id are also matched, and a group with only null ids has
    a null `component_id`. Long texts are hashed in full. Empty input returns no rows. Other columns
    are ignored.
    """
    return group_fingerprints(
        as_table(compute_simhashes(docs, shingle_words)), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each `find_near_duplicates` group, with all columns.

    Rows that share an id are kept or dropped together, and those that also share the text are
    deduplicated. Rows with a null id cannot be identified and are all kept. No text is shuffled as
    long as the dropped and duplicated ids are few enough to broadcast.
    """
    groups = find_near_duplicates(docs, shingle_words, max_distance)
    key_col = unique_column_name(docs, "_first")
    row_number_col = unique_column_name(docs, "_copy")
    id_stats = groups.dropna(subset="doc_id").groupBy(col("doc_id").alias(key_col))
    id_stats = id_stats.agg(
        expr("max(doc_id = component_id) AS stays"), count("*").alias("n")
    )
    flagged_ids = as_table(id_stats.filter("NOT stays OR n > 1"))

    def filter_docs(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select(key_col), MAX_FILTER_KEYS)
        return docs.join(ids, col("doc_id") == col(key_col), how)

    unique_docs = filter_docs(flagged_ids, "left_anti")
    duplicate_ids = flagged_ids.filter("stays")
    if duplicate_ids.isEmpty():
        return unique_docs
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", xxhash64("text")).orderBy("doc_id")
    )
    deduped = (
        filter_docs(duplicate_ids, "left_semi")
        .withColumn(row_number_col, row_number)
        .filter(col(row_number_col) == 1)
    )
    return unique_docs.union(deduped.drop(row_number_col))
