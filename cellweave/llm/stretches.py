"""Split texts into short segments so that identical windows get the same partition key.

A window is the `length` bytes starting at a position. Its key is the minimum hash of its short
substrings, or anchors (a minimizer; Roberts et al., 2004). Adjacent windows usually share a
minimizer, so they are shuffled as one segment that stores their overlapping bytes once. Windows
with a hot key are rekeyed using a longer anchor, falling back to the whole window.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cellweave.llm.ragged import (
    lengths_to_offsets,
    row_indices_at,
    concat_ranges,
    run_offsets,
)
from cellweave.llm.texts import GOLDEN_RATIO_64, Texts, sliding_uint64

_ANCHOR_BYTES = (16, 32)
_BLOCK_BYTES = 1 << 16


def _window_minimizers(
    data: np.ndarray, anchor_size: int, window_size: int
) -> np.ndarray:
    """Return the minimum hash of the `anchor_size`-byte substrings in each full window of `data`."""
    n_anchors = len(data) - anchor_size + 1
    chunk_hashes = sliding_uint64(data) * GOLDEN_RATIO_64
    chunk_hashes ^= chunk_hashes >> np.uint64(29)
    hashes = np.full(n_anchors, anchor_size, np.uint64)
    for offset in (*range(0, anchor_size - 8, 8), anchor_size - 8):
        hashes += chunk_hashes[offset : offset + n_anchors]
        hashes *= GOLDEN_RATIO_64
    minimizers = (hashes >> np.uint64(32)).astype(np.uint32)
    n_covered = 1
    while step := min(n_covered, window_size - anchor_size + 1 - n_covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered = n_covered + step
    return minimizers


@dataclass(frozen=True)
class WindowPartitioner:
    """Groups `length`-byte windows into keyed segments.

    `crowded` holds the hot keys to replace at each anchor size, sorted in ascending order.
    """

    length: int
    crowded: tuple[np.ndarray, ...] = ()

    @property
    def anchors(self) -> list[int]:
        """The anchor sizes, in the order in which they are tried."""
        return [size for size in _ANCHOR_BYTES if size < self.length] + [self.length]

    @property
    def max_windows(self) -> int:
        """The maximum windows per segment: the number that can contain one anchor occurrence."""
        return self.length - self.anchors[0] + 1

    def _keys(self, data: np.ndarray) -> np.ndarray:
        keys = _window_minimizers(data, self.anchors[0], self.length)
        for anchor_size, hot_keys in zip(self.anchors[1:], self.crowded, strict=False):
            runs = run_offsets(keys)
            run_keys = keys[runs[:-1]]
            is_hot = (
                hot_keys[np.searchsorted(hot_keys, run_keys) % len(hot_keys)]
                == run_keys
            )
            if is_hot.any():
                fallback_keys = _window_minimizers(data, anchor_size, self.length)
                keys = np.where(np.repeat(is_hot, np.diff(runs)), fallback_keys, keys)
        return keys

    def _runs(
        self, texts: Texts, start: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position, window count and key of each segment that starts in one block."""
        keys = self._keys(texts.data[start : start + _BLOCK_BYTES + self.length - 1])
        first_row, last_row = row_indices_at(
            texts.offsets, np.array([start, start + len(keys) - 1])
        )
        boundaries = texts.offsets[first_row : last_row + 2] - start
        boundaries = np.concatenate([boundaries, boundaries - self.length + 1]).clip(
            0, len(keys)
        )
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        is_boundary[boundaries] = True
        runs = np.flatnonzero(is_boundary)
        n_segments = -(-np.diff(runs) // self.max_windows)
        positions = (
            np.repeat(runs[:-1], n_segments)
            + concat_ranges(0, n_segments) * self.max_windows
        )
        return positions + start, np.diff(positions, append=len(keys)), keys[positions]

    def cut(
        self, texts: Texts
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, Texts]]:
        """Yield each block's segments as row indices, offsets within the row, keys and contents."""
        width = self.max_windows + self.length - 1
        byte_masks = np.tri(self.max_windows + 1, width, self.length - 2, bool)
        sliding_view = sliding_window_view(
            np.concatenate([texts.data, np.zeros(width, np.uint8)]), width
        )
        for start in range(0, len(texts.data) - self.length + 1, _BLOCK_BYTES):
            positions, n_windows, keys = self._runs(texts, start)
            rows = row_indices_at(texts.offsets, positions)
            in_bounds = positions + self.length <= texts.offsets[rows + 1]
            positions = positions[in_bounds]
            n_windows = n_windows[in_bounds]
            rows = rows[in_bounds]
            sizes = n_windows + self.length - 1
            contents = Texts(
                sliding_view[positions][byte_masks[n_windows]],
                lengths_to_offsets(sizes),
            )
            yield rows, positions - texts.offsets[rows], keys[in_bounds], contents
