"""Contiguous byte storage and word tokenization for batches of texts."""

import string
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cellweave.llm.ragged import lengths_to_offsets, slices_by_weight, concat_ranges

SPACE = ord(" ")
ASCII_NON_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
ASCII_NON_ALPHANUMERICS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# 2^64 divided by the golden ratio, the standard multiplier for multiplicative hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
# LOW_BYTE_MASKS[n] selects the first n bytes of a little-endian uint64.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash mixing function to unsigned 64-bit values."""
    mixed = values * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= GOLDEN_RATIO_64
    return mixed


def sliding_uint64(
    data: np.ndarray, padding: int = 0, fill_value: int = 0
) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset of `data`, plus `padding` offsets."""
    padded = np.concatenate([data, np.full(padding + 8, fill_value, np.uint8)])
    return np.ndarray(len(data) + padding, "<u8", padded, strides=(1,))


def build_case_fold_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps `separators` to spaces."""
    return bytes.maketrans(
        string.ascii_uppercase.encode() + separators,
        string.ascii_lowercase.encode() + b" " * len(separators),
    )


@dataclass(frozen=True)
class Texts:
    """Concatenated byte strings, where text i is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.Array) -> "Texts":
        """Create a view of a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        if not len(column) or data is None:
            return cls(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of(cls, values: Iterable[str | bytes | None]) -> "Texts":
        """Create a batch from Python values."""
        return cls.from_arrow(pa.array(list(values), pa.large_binary()))

    @classmethod
    def cut_from(
        cls, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> "Texts":
        """Copy slices of `data`, which may overlap."""
        chunks = [
            data[concat_ranges(starts[rows], lengths[rows])]
            for rows in slices_by_weight(lengths, 1 << 18)
        ]
        return cls(np.concatenate([data[:0], *chunks]), lengths_to_offsets(lengths))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]].tobytes()

    @property
    def lengths(self) -> np.ndarray:
        """The size of each text in bytes."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return a view of the texts as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def take(self, rows: np.ndarray) -> "Texts":
        """Return the texts at `rows`, in that order."""
        return Texts.from_arrow(self.to_arrow().take(rows))

    def distinct(self) -> tuple["Texts", np.ndarray]:
        """Dictionary-encode the texts, returning the distinct values and each text's code."""
        encoded = self.to_arrow().dictionary_encode()
        return Texts.from_arrow(encoded.dictionary), encoded.indices.to_numpy()


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into words.

    `data` holds each text prefixed with a space, plus one trailing space. Word j is
    `data[starts[j]:ends[j]]`, and text i contains words `offsets[i]` up to `offsets[i + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: Texts, fold_table: bytes) -> "Words":
        """Normalize the bytes with a table from `build_case_fold_table` and split on spaces."""
        delimited = np.insert(texts.data, texts.offsets, SPACE)
        data = np.frombuffer(delimited.tobytes().translate(fold_table), np.uint8)
        is_space = data == SPACE
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        offsets = np.searchsorted(starts, texts.offsets + np.arange(len(texts) + 1))
        return cls(data, starts, ends, offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def single_spaced(self) -> "Words":
        """Return the same words with consecutive spaces collapsed to one."""
        keep_mask = self.data != SPACE
        keep_mask[0] = keep_mask[self.ends] = True
        space_offsets = lengths_to_offsets(self.ends - self.starts + 1)
        return Words(
            self.data[keep_mask],
            space_offsets[:-1] + 1,
            space_offsets[1:],
            self.offsets,
        )

    def stems(self, n_bytes: int) -> np.ndarray:
        """Return the first `n_bytes` (at most eight) of each word, packed into an integer."""
        stem_lengths = np.minimum(self.ends - self.starts, n_bytes)
        return sliding_uint64(self.data)[self.starts] & LOW_BYTE_MASKS[stem_lengths]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        hashes = mix64(self.stems(8))
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        n_extra_chunks = (self.ends[long_words] - self.starts[long_words] - 1) // 8
        chunk_indices = concat_ranges(1, n_extra_chunks)
        chunk_starts = (
            np.repeat(self.starts[long_words], n_extra_chunks) + 8 * chunk_indices
        )
        lengths = np.minimum(
            np.repeat(self.ends[long_words], n_extra_chunks) - chunk_starts, 8
        )
        chunk_hashes = mix64(
            mix64(sliding_uint64(self.data)[chunk_starts] & LOW_BYTE_MASKS[lengths])
            + chunk_indices.astype(np.uint64)
        )
        hashes[long_words] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(n_extra_chunks)[:-1]
        )
        return hashes
