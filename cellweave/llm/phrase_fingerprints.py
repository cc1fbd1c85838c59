"""Lempel-Ziv phrase fingerprints for estimating text similarity (Raff and Nicholas, 2017).

A Lempel-Ziv parse splits the UTF-8 bytes into phrases, each the shortest not yet in the dictionary.
The fingerprint is a bottom-k sketch of the phrase hashes. Two fingerprints estimate the Jaccard
similarity of the dictionaries, which is high if one text would compress well given the other.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct

from cellweave.llm.ragged import (
    lengths_to_offsets,
    element_row_indices,
    concat_ranges,
    run_offsets,
)
from cellweave.llm.tasks import (
    CHUNK_BYTES,
    select_id_and_text,
    make_text_udf,
    text_chunk_slices,
)
from cellweave.llm.texts import GOLDEN_RATIO_64, Texts, mix64

SIGNATURE_SIZE = 128

# Fingerprints are serialized as big-endian 32-bit hashes in ascending order.
_HASH_DTYPE = np.dtype(">u4")


def parse_lz78(data: bytes) -> np.ndarray:
    """Return the LZ78 dictionary, encoding each phrase as 256 * parent phrase ID + last byte.

    IDs start at 1, and 0 is the empty phrase. A trailing phrase that is already known is ignored.
    """
    phrases, current_code, next_code = {}, 0, 256
    for byte in data:
        current_code = phrases.setdefault(current_code + byte, next_code)
        if current_code == next_code:
            current_code, next_code = 0, next_code + 256
    return np.fromiter(phrases, np.int64, len(phrases))


def phrase_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return each phrase's row index and 32-bit hash. Hashes depend only on the phrase's bytes."""
    dictionaries = [parse_lz78(texts[row]) for row in range(len(texts))]
    counts = np.array([len(phrases) for phrases in dictionaries], np.int64)
    rows = element_row_indices(counts)
    entries = np.concatenate([[0], *dictionaries])
    parents = entries >> 8
    parents[1:] += np.where(parents[1:] > 0, lengths_to_offsets(counts)[rows], 0)
    hashes = mix64((entries & 0xFF).astype(np.uint64) + np.uint64(1))
    hashes[0], factor = 0, np.array([GOLDEN_RATIO_64])
    # Polynomial hash by pointer jumping: each pass doubles the number of trailing bytes covered.
    while parents.any():
        hashes = hashes + factor * hashes[parents]
        parents = parents[parents]
        factor = factor * factor
    return rows, (mix64(hashes[1:]) >> np.uint64(32)).astype(np.int64)


def _bottom_k_hashes(
    rows: np.ndarray, hashes: np.ndarray, n_rows: int, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's `size` smallest distinct hashes, their frequencies and the count per row."""
    keys = np.sort(rows << 32 | hashes)
    key_offsets = run_offsets(keys)
    keys = keys[key_offsets[:-1]]
    row_offsets = np.searchsorted(keys, np.arange(n_rows + 1) << 32)
    counts = np.minimum(np.diff(row_offsets), size)
    selected = concat_ranges(row_offsets[:-1], counts)
    return keys[selected] & 0xFFFFFFFF, np.diff(key_offsets)[selected], counts


def compute_fingerprints(texts: pa.Array, size: int = SIGNATURE_SIZE) -> pa.Array:
    """Compute fingerprints for a text column. Duplicate texts are parsed only once."""
    distinct, inverse_indices = Texts.from_arrow(texts).distinct()
    column, parts = distinct.to_arrow(), []
    for rows in text_chunk_slices(column):
        chunk = Texts.from_arrow(column[rows])
        hashes, _, counts = _bottom_k_hashes(*phrase_hashes(chunk), len(chunk), size)
        packed = Texts(
            hashes.astype(_HASH_DTYPE).view(np.uint8),
            _HASH_DTYPE.itemsize * lengths_to_offsets(counts),
        )
        parts.append(packed.to_arrow())
    return (
        pa.chunked_array(parts, pa.large_binary())
        .combine_chunks()
        .take(inverse_indices)
    )


def estimate_jaccard(
    left: pa.Array, right: pa.Array, size: int = SIGNATURE_SIZE
) -> pa.Array:
    """Return the fraction of the union's `size` smallest hashes that occur in both fingerprints."""
    sides = [Texts.from_arrow(side) for side in (left, right)]
    rows = np.concatenate(
        [element_row_indices(side.lengths // _HASH_DTYPE.itemsize) for side in sides]
    )
    hashes = np.concatenate([side.data.view(_HASH_DTYPE) for side in sides])
    _, frequencies, counts = _bottom_k_hashes(rows, hashes, len(left), size)
    n_shared = np.bincount(element_row_indices(counts), frequencies > 1, len(left))
    return pa.array(np.where(counts > 0, n_shared / np.maximum(counts, 1), 1.0))


def fingerprint_similarity(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Score stored fingerprints of the given `size`, from 0 (disjoint) to 1 (identical).

    The Jaccard similarity is exact if the union has at most `size` phrases. Otherwise it is an
    estimate with a standard error below 0.5 / sqrt(`size`). Null is treated as an empty fingerprint.
    """

    @arrow_udf("double")
    def compare(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return estimate_jaccard(left_batch, right_batch, size)

    return compare(left, right)


def _fingerprint_and_compare(
    size: int, names: Sequence[str], *texts: pa.Array
) -> pa.StructArray:
    fingerprints = compute_fingerprints(pa.concat_arrays(texts), size)
    n_rows = len(texts[0])
    primary, *versions = (
        fingerprints.slice(i * n_rows, n_rows) for i in range(len(texts))
    )
    scores = [estimate_jaccard(primary, version, size) for version in versions]
    return pa.StructArray.from_arrays([primary, *versions, *scores], names)


def fingerprint_documents(
    docs: DataFrame, versions: Sequence[str] = (), size: int = SIGNATURE_SIZE
) -> DataFrame:
    """Return `doc_id`, `text` and a binary `fingerprint` of up to `size` hashes, without a shuffle.

    Each extra text column in `versions`, such as an earlier crawl of the page, is also returned,
    along with `<name>_fingerprint` and `near_<name>`, its `fingerprint_similarity` to `text`.

    Identical texts have identical fingerprints, and null or empty texts have an empty one. Long
    texts are parsed in full with a single dictionary. Returns one row per input row, including
    duplicates and null IDs; empty input returns no rows. Other columns are ignored.
    """
    fields = {
        "fingerprint": "binary",
        **{f"{name}_fingerprint": "binary" for name in versions},
        **{f"near_{name}": "double" for name in versions},
    }
    fingerprint_udf = make_text_udf(
        docs.sparkSession,
        partial(_fingerprint_and_compare, size, list(fields)),
        ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items()),
        CHUNK_BYTES // (1 + len(versions)),
    )
    texts_df = select_id_and_text(
        docs, *[col(name).cast("string") for name in versions]
    )
    result_df = texts_df.select(
        struct("*").alias("own"), fingerprint_udf("text", *versions).alias("found")
    )
    return result_df.select("own.*", "found.*")
