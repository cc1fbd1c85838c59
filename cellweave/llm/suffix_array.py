"""Suffix array construction for one block of text by two-stage sorting (Itoh and Tanaka, 1999).

Only S-type suffixes, which are smaller than their successors, are sorted directly. The order of the
rest is induced in one scan of the first-byte buckets. Suffixes are ordered by their first `depth`
bytes, and the text is treated as right-padded with 0xFF.
"""

import numpy as np

from cellweave.llm.ragged import concat_ranges
from cellweave.llm.texts import sliding_uint64

_END_SENTINEL = 0xFF


def s_type_mask(text: np.ndarray) -> np.ndarray:
    """Mark suffixes smaller than their successors. Runs of equal bytes take the last one's type."""
    is_s_type = np.append(text[:-1] < text[1:], True)[: len(text)]
    in_run = np.append(text[:-1] == text[1:], False)
    step = 1
    while in_run[:-step].any():
        is_s_type[:-step] |= in_run[:-step] & is_s_type[step:]
        in_run[:-step] &= in_run[step:]
        step *= 2
    return is_s_type


def _sort_directly(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes a few bytes per pass, refining only those that are still tied."""
    windows = sliding_uint64(text, depth, _END_SENTINEL)
    tied = np.arange(len(suffixes))
    group_ids = np.zeros(len(suffixes), np.uint64)
    offset = 0
    while len(tied) and offset < depth:
        # Pack the tie group id, next bytes and index into one key, as sorting by value is fastest.
        index_bits = len(tied).bit_length()
        n_bytes = (64 - int(group_ids[-1]).bit_length() - index_bits) // 8
        positions = suffixes[tied]
        keys = windows[offset:][positions].byteswap() >> (64 - 8 * n_bytes)
        keys |= group_ids << (8 * n_bytes)
        keys <<= index_bits
        keys |= np.arange(len(tied), dtype=np.uint64)
        keys.sort()
        suffixes[tied] = positions[(keys & ((1 << index_bits) - 1)).view(np.int64)]
        keys >>= index_bits
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        tied = tied[still_tied]
        group_ids = np.cumsum(is_boundary[still_tied], dtype=np.uint64)
        offset = offset + n_bytes
    return suffixes


def _induced_sort(
    text: np.ndarray, s_suffixes: np.ndarray, is_l_type: np.ndarray
) -> np.ndarray:
    """Merge L-type suffixes into sorted `s_suffixes`, placing each as its successor is scanned."""
    s_counts = np.bincount(text[s_suffixes], minlength=256)
    sizes = s_counts + np.bincount(text[np.flatnonzero(is_l_type)], minlength=256)
    ends = np.cumsum(sizes)
    heads = ends - sizes
    suffix_array = np.empty(ends[-1], np.int64)
    suffix_array[concat_ranges(ends - s_counts, s_counts)] = s_suffixes
    scan_start = 0
    for bucket in np.flatnonzero(sizes):
        while scan_start < ends[bucket]:
            is_full = heads[bucket] == ends[bucket] - s_counts[bucket]
            scan_end = ends[bucket] if is_full else heads[bucket]
            predecessors = suffix_array[scan_start:scan_end] - 1
            predecessors = predecessors[np.flatnonzero(is_l_type[predecessors])]
            first_bytes = text[predecessors]
            counts = np.bincount(first_bytes, minlength=256)
            suffix_array[concat_ranges(heads, counts)] = predecessors[
                np.argsort(first_bytes, kind="stable")
            ]
            heads, scan_start = heads + counts, scan_end
    return suffix_array


def sort_suffixes(text: np.ndarray, depth: int, mask: np.ndarray) -> np.ndarray:
    """Return the positions selected by `mask`, sorted by their suffixes' first `depth` bytes."""
    is_s_type = s_type_mask(text)
    # An induced suffix needs its successor in the array, even if `mask` excludes it.
    is_required = mask.copy()
    frontier = np.flatnonzero(mask[:-1] & ~mask[1:])
    while len(frontier := frontier[~is_s_type[frontier]] + 1):
        is_required[frontier] = True
    s_suffixes = _sort_directly(text, np.flatnonzero(is_required & is_s_type), depth)
    suffix_array = _induced_sort(text, s_suffixes, is_required & ~is_s_type)
    return suffix_array[mask[suffix_array]]


def compute_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix lengths of adjacent suffixes, capped at `depth` bytes."""
    windows = sliding_uint64(text, depth, _END_SENTINEL)
    prefixes = windows[suffix_array]
    lcp = _count_common_prefix_bytes(prefixes[:-1], prefixes[1:]).astype(np.int32)
    active = np.flatnonzero(lcp == 8)
    for offset in range(8, depth, 8):
        n_matched = _count_common_prefix_bytes(
            windows[offset:][suffix_array[active]],
            windows[offset:][suffix_array[1:][active]],
        )
        lcp[active] += n_matched
        active = active[n_matched == 8]
    return np.minimum(lcp, depth)


def _count_common_prefix_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    diff_bits = left ^ right
    return np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
