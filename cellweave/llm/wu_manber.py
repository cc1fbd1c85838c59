"""Multi-pattern byte string matching (Wu and Manber, 1994).

A cursor reads the block of bytes at the end of a window as long as the shortest pattern. The shift
table gives the distance it can skip without missing a match. Where the shift is zero, the block's
hash selects the patterns whose window ends in that block, and they are compared with the text. The
scan is vectorized over many cursors, each covering its own segment of the text.

Thousands of patterns can share a common block. Each bucket is therefore subdivided by a second,
incremental hash, which consumes eight bytes at a time until it covers a full pattern and exits
early once no pattern has the current prefix.
"""

from collections.abc import Iterator

import numpy as np

from cellweave.llm.ragged import pairs_in_ranges
from cellweave.llm.texts import GOLDEN_RATIO_64, LOW_BYTE_MASKS, sliding_uint64, mix64

# Build separate tables per length class so that a very short pattern does not limit every shift.
_LENGTH_CLASSES = (8, 16, 32)
_MAX_WINDOW = 64
_TABLE_BITS = (12, 25)
_CURSOR_BYTES = 512
# In a prefix mask, bit n is set if a pattern ends after n more bytes, and this bit if any is longer.
_CONTINUATION_MARKER = 9


def _extend_hash(
    keys: np.ndarray, word: np.ndarray, n_bytes: np.ndarray | int
) -> np.ndarray:
    return mix64(
        mix64(keys + LOW_BYTE_MASKS[n_bytes]) + (word & LOW_BYTE_MASKS[n_bytes])
    )


class _WuManberTables:
    """Shift table and hash buckets for a subset of the patterns."""

    def __init__(
        self,
        words: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        pattern_ids: np.ndarray,
    ):
        starts = starts[pattern_ids]
        lengths = lengths[pattern_ids]
        window = min(int(lengths.min()), _MAX_WINDOW)
        self.longest = int(lengths.max())
        self.window = window
        self.block = min(8, window // 2 + 2, window)
        self.last = window - self.block
        self.bits = int(
            np.clip((len(pattern_ids) * (self.last + 1)).bit_length() + 3, *_TABLE_BITS)
        )
        self.shifts = np.full(1 << self.bits, self.last + 1, np.uint8)
        for position in range(self.last + 1):
            hashes = self._hash(words[starts + position])
            self.shifts[hashes] = self.last - position
        self.way_bits = int(np.clip(int(lengths.sum()).bit_length(), *_TABLE_BITS))
        self.ways = np.zeros(1 << self.way_bits, np.uint16)
        keys = mix64(hashes.view(np.uint64))
        active = np.arange(len(pattern_ids))
        for offset in range(0, self.longest, 8):
            remaining = np.minimum(lengths[active] - offset, _CONTINUATION_MARKER)
            word = words[starts[active] + offset]
            np.bitwise_or.at(
                self.ways, self._way(keys[active]), (1 << remaining).astype(np.uint16)
            )
            keys[active] = _extend_hash(keys[active], word, np.minimum(remaining, 8))
            active = active[remaining == _CONTINUATION_MARKER]
        order = np.argsort(keys)
        self.bucket_keys = keys[order]
        self.bucket_patterns = pattern_ids[order]

    def _way(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> (64 - self.way_bits)).view(np.int64)

    def _hash(self, blocks: np.ndarray) -> np.ndarray:
        return (
            ((blocks & LOW_BYTE_MASKS[self.block]) * GOLDEN_RATIO_64)
            >> (64 - self.bits)
        ).view(np.int64)

    def stops(self, words: np.ndarray) -> np.ndarray:
        """Scan a text, given as its `sliding_uint64` words, for positions with a zero shift."""
        n_positions = len(words) - self.window + 1
        cursors = np.arange(0, n_positions, _CURSOR_BYTES)
        limits = np.minimum(cursors + _CURSOR_BYTES, n_positions)
        hits = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._hash(words[cursors + self.last])]
            hits.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            active = cursors < limits
            cursors, limits = cursors[active], limits[active]
        return np.concatenate(hits)

    def _whole_keys(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield zero-shift positions with a hash key for each possible pattern length."""
        positions = self.stops(words)
        keys = mix64(self._hash(words[positions + self.last]).view(np.uint64))
        for offset in range(0, self.longest, 8):
            prefix_masks = self.ways[self._way(keys)]
            word = words[np.minimum(positions + offset, len(words) - 1)]
            terminal = np.flatnonzero(prefix_masks % (1 << _CONTINUATION_MARKER))
            indices, n_bytes = np.nonzero(
                prefix_masks[terminal, None]
                >> np.arange(_CONTINUATION_MARKER, dtype="u2")
                & 1
            )
            terminal = terminal[indices]
            yield positions[terminal], _extend_hash(
                keys[terminal], word[terminal], n_bytes
            )
            if not len(active := np.flatnonzero(prefix_masks >> _CONTINUATION_MARKER)):
                return
            positions = positions[active]
            keys = _extend_hash(keys[active], word[active], 8)

    def candidates(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate positions and pattern IDs in batches of bounded size."""
        positions, keys = map(
            np.concatenate, zip(*self._whole_keys(words), strict=True)
        )
        order = np.argsort(keys)
        positions, keys = positions[order], keys[order]
        starts, ends = (
            np.searchsorted(self.bucket_keys, keys, side) for side in ("left", "right")
        )
        for position_indices, entry_indices in pairs_in_ranges(starts, ends - starts):
            yield positions[position_indices], self.bucket_patterns[entry_indices]


class PatternSet:
    """Non-empty patterns, given as slices of `data` that may overlap."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.data = np.pad(data, (0, 8))
        self.starts = starts
        self.lengths = lengths
        classes = np.searchsorted(_LENGTH_CLASSES, lengths, side="right")
        ids_by_class = [
            np.flatnonzero(classes == class_id) for class_id in np.unique(classes)
        ]
        self.tables = [
            _WuManberTables(self._limbs, starts, lengths, ids) for ids in ids_by_class
        ]

    @property
    def _limbs(self) -> np.ndarray:
        return np.ndarray(len(self.data) - 8, "<u8", self.data, strides=(1,))

    def _occur(
        self, words: np.ndarray, positions: np.ndarray, pattern_ids: np.ndarray
    ) -> np.ndarray:
        """Verify candidates eight bytes at a time, rejecting each at its first mismatch."""
        starts = self.starts[pattern_ids]
        lengths = self.lengths[pattern_ids]
        is_match = positions + lengths <= len(words)
        active, offset = np.flatnonzero(is_match), 0
        while len(active):
            remaining = lengths[active] - offset
            difference = (
                words[positions[active] + offset] ^ self._limbs[starts[active] + offset]
            )
            is_match[active] = is_equal = (
                difference & LOW_BYTE_MASKS[np.minimum(remaining, 8)] == 0
            )
            active = active[is_equal & (remaining > 8)]
            offset = offset + 8
        return is_match

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and pattern ID of every match in `text`, in no particular order."""
        words = sliding_uint64(text)
        matches = [np.zeros((2, 0), np.int64)]
        for tables in self.tables:
            for positions, pattern_ids in tables.candidates(words):
                matches.append(
                    np.stack([positions, pattern_ids])[
                        :, self._occur(words, positions, pattern_ids)
                    ]
                )
        positions, pattern_ids = np.concatenate(matches, axis=1)
        return positions, pattern_ids
