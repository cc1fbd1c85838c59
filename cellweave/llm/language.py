"""Language identification using bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their size and hash
functions and are stored slot by slot, one bit per language, so ANDing an n-gram's slots gives a
bitmask of all languages that contain it. A text is assigned the language with the most hits,
after correcting for each filter's expected false positives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from cellweave.bounds import collect_small
from cellweave.llm.ragged import iter_element_blocks, element_row_indices, run_offsets
from cellweave.llm.tasks import select_id_and_text, make_text_udf, text_chunk_slices
from cellweave.llm.texts import (
    ASCII_NON_LETTERS,
    LOW_BYTE_MASKS,
    Texts,
    Words,
    build_case_fold_table,
    sliding_uint64,
    mix64,
)
from cellweave.workspace import as_table

UNDETERMINED = "und"
GRAM_BYTES = (3, 5)
# An n-gram is typical of a language if its relative frequency there is at least MIN_SHARE, and at
# least MIN_RELATIVE_SHARE times its highest relative frequency in any language.
MIN_SHARE = 2e-6
MIN_RELATIVE_SHARE = 0.2
FILTER_BITS = 20
MAX_LANGUAGES = 1024

_N_HASHES = 3
_NGRAMS_PER_BATCH = 1 << 16
_COUNTS_HELD = 1 << 21


def _iter_ngrams(
    column: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row indices, per-row n-gram counts and n-grams of each block.

    Texts are lowercased and reduced to letters and non-ASCII characters, with a space around each
    word. Each n-gram's bytes are packed into an integer.
    """
    texts = Texts.from_arrow(pc.utf8_lower(column))
    words = Words.split(texts, build_case_fold_table(ASCII_NON_LETTERS)).single_spaced()
    text_offsets = np.r_[0, words.ends][words.offsets]
    byte_windows = sliding_uint64(words.data)
    for block, rows, offsets in iter_element_blocks(text_offsets, _NGRAMS_PER_BATCH):
        ends = np.repeat(text_offsets[rows + 1] + 1, np.diff(offsets))
        remaining_bytes = ends - np.arange(block.start, block.stop)
        for size in GRAM_BYTES:
            in_bounds = remaining_bytes >= size
            counts = np.add.reduceat(in_bounds, offsets[:-1], dtype=np.int64)
            yield rows, counts, (byte_windows[block] & LOW_BYTE_MASKS[size])[in_bounds]


def _bloom_slots(ngrams: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    hashes = mix64(ngrams)
    return (
        ((hashes << (bits * i)) >> (64 - bits)).view(np.int64) for i in range(_N_HASHES)
    )


class LanguageFilters:
    """Bloom filters for `languages`, most common first. Each plane packs eight languages."""

    def __init__(self, languages: list[str], bits: int = FILTER_BITS):
        if not 3 <= bits <= 64 // _N_HASHES:
            raise ValueError(f"a filter has 2^3 to 2^{64 // _N_HASHES} slots")
        self.languages, self.bits = languages, bits
        self.planes = np.zeros((len(languages) // 8 + 1, 1 << bits), np.uint8)
        self.false_rates = np.zeros(len(languages))

    def install(self, lang_index: int, slots: np.ndarray) -> None:
        """Set one language's filter from an array with a 0 or 1 per slot."""
        self.planes[lang_index // 8] |= slots << lang_index % 8
        self.false_rates[lang_index] = slots.mean() ** _N_HASHES

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the n-gram hit rate per text and language, corrected for false positives."""
        bit_table = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"
        )
        hits = np.zeros((len(texts), len(self.planes), 8))
        totals = np.zeros((len(texts), 1))
        for rows, counts, ngrams in _iter_ngrams(texts):
            slots, bin_offsets = (
                list(_bloom_slots(ngrams, self.bits)),
                element_row_indices(counts) * 256,
            )
            totals[rows, 0] += counts
            for plane_index, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce([plane.take(slot) for slot in slots])
                histogram = np.bincount(
                    bin_offsets + masks, minlength=256 * len(rows)
                ).reshape(-1, 256)
                hits[rows, plane_index] += histogram.astype(np.float64) @ bit_table
        hits = hits.reshape(len(texts), -1)[:, : len(self.languages)]
        true_hits = (hits - self.false_rates * totals) / np.maximum(
            1 - self.false_rates, 1e-9
        )
        return np.clip(true_hits / np.maximum(totals, 1), 0, 1)

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        shares = np.hstack([self.shares(texts), np.zeros((len(texts), 1))])
        has_letters = (
            pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(False)
        )
        best = np.where(has_letters, shares.argmax(axis=1), len(self.languages))
        scores = shares[np.arange(len(texts)), best] / np.maximum(
            shares.sum(axis=1), 1e-9
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(best)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )


def _merge_counts(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*parts, strict=True))
    order = np.argsort(keys, kind="stable")
    run_starts = run_offsets(keys[order])[:-1]
    return keys[order[run_starts]], np.add.reduceat(counts[order], run_starts)


def _count_ngrams(examples: DataFrame, languages: list[str]) -> DataFrame:
    """Count each `gram` per `language`, with map-side aggregation before the shuffle."""

    def count_chunk(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        lang_indices = (
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy().astype(np.uint64)
        )
        keys = [
            ngrams << 16 | np.repeat(lang_indices[rows], n)
            for rows, n, ngrams in _iter_ngrams(batch["text"])
        ]
        return np.unique(
            np.concatenate([lang_indices[:0], *keys]).view(np.int64), return_counts=True
        )

    def to_record_batch(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"gram": keys >> 16, "language": keys & 0xFFFF, "n": counts}
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for rows in text_chunk_slices(batch["text"]):
                buffer.append(count_chunk(batch[rows]))
                if sum(len(keys) for keys, _ in buffer) > _COUNTS_HELD:
                    buffer = [_merge_counts(buffer)]
                    if len(buffer[0][0]) > _COUNTS_HELD // 2:
                        yield to_record_batch(*buffer.pop())
        if buffer:
            yield to_record_batch(*_merge_counts(buffer))

    partial_counts = examples.mapInArrow(
        count_partition, "gram long, language long, n long"
    )
    return partial_counts.groupBy("gram", "language").agg(F.sum("n").alias("n"))


def fit_filters(docs: DataFrame, bits: int = FILTER_BITS) -> LanguageFilters:
    """Fit Bloom filters with 2^`bits` slots on the `text` of all documents with a `lang` label."""
    examples = docs.select(col("text").cast("string"), col("lang").cast("string"))
    examples = examples.filter(col("lang").isNotNull())
    doc_counts = collect_small(
        examples.groupBy("lang").count(), "languages", MAX_LANGUAGES
    )
    languages = [
        row["lang"]
        for row in sorted(doc_counts, key=lambda row: (-row["count"], row["lang"]))
    ]
    filters = LanguageFilters(languages, bits)

    def build_filter(typical: pa.Table) -> pa.Table:
        slots = np.zeros(1 << bits, bool)
        for slot_indices in _bloom_slots(
            typical["gram"].to_numpy().view(np.uint64), bits
        ):
            slots[slot_indices] = True
        return pa.table(
            {
                "language": typical["language"][:1],
                "slots": [np.packbits(slots).tobytes()],
            }
        )

    counts = as_table(_count_ngrams(examples, languages))
    totals = broadcast(counts.groupBy("language").agg(F.sum("n").alias("total")))
    shares = counts.join(totals, "language").withColumn(
        "share", col("n") / col("total")
    )
    # Each language has at most 1 / MIN_SHARE frequent n-grams, regardless of corpus size.
    frequent = shares.filter(col("share") >= MIN_SHARE)
    with_max_share = frequent.withColumn(
        "top", F.max("share").over(Window.partitionBy("gram"))
    )
    typical = with_max_share.filter(col("share") >= MIN_RELATIVE_SHARE * col("top"))
    by_language = typical.select("language", "gram").groupBy("language")
    for lang_index, slots in by_language.applyInArrow(
        build_filter, "language long, slots binary"
    ).collect():
        filters.install(lang_index, np.unpackbits(np.frombuffer(slots, np.uint8)))
    return filters


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict the language of each document from its full text.

    Returns one row per row of `docs`: `doc_id`, `lang_pred` and `score`, the predicted language's
    share (0 to 1) of all corrected hits. Ties, such as texts with no known n-grams, resolve to the
    more common language. Null texts and texts without letters get 'und' with score 0, as do all
    texts if no languages were fitted. IDs may be null or duplicated. Other columns are ignored.
    """
    predict_udf = make_text_udf(
        docs.sparkSession, filters, "struct<lang_pred string, score double>"
    )
    return (
        select_id_and_text(docs)
        .withColumn("guess", predict_udf("text"))
        .select("doc_id", "guess.*")
    )
