"""Find repeated blocks in an integer sequence using the number-theoretic transform (NTT).

A block x repeats at distance d if the sum of squared differences (SSD), (x[j] - x[j + d])^2 summed
over the block, is 0. Prefix sums give the squared terms, and one convolution gives the cross terms
for all distances. The SSD is 0 if and only if it is 0 modulo primes whose product exceeds it, so
there is no rounding error.
"""

import numpy as np

# Primes with 2^24 dividing p - 1, each with a primitive root.
_NTT_FIELDS = ((469_762_049, 3), (167_772_161, 3), (754_974_721, 11))
MAX_BLOCK = 1 << 23
# Number of values transformed per batch, sized to fit in the CPU cache.
_VALUES_PER_BATCH = 1 << 15


def _mod_in_place(values: np.ndarray, prime: int) -> np.ndarray:
    """Reduce modulo `prime` in place. In NumPy, division by a constant is much faster than `%`."""
    multiples = values // prime
    multiples *= prime
    values -= multiples
    return values


def _root_powers(root: int, count: int, prime: int) -> np.ndarray:
    """Return the first powers of `root` modulo `prime`, between -prime / 2 and prime / 2."""
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        powers = np.concatenate(
            [powers, powers * pow(root, len(powers), prime) % prime]
        )
    return np.where(powers > prime // 2, powers - prime, powers)


def transform(columns: np.ndarray, powers: np.ndarray, prime: int) -> np.ndarray:
    """Compute the NTT of each column, given the first half of the `powers` of a root of unity.

    Within a stage, only products are reduced modulo `prime`. Sums grow by up to `prime` per stage,
    which fits in 64 bits for 32 stages.
    """
    size = len(columns)
    merged = columns.reshape(1, -1)
    while len(merged) < size:
        length, half = len(merged), merged.shape[1] // 2
        twiddled = _mod_in_place(
            merged[:, half:] * powers[:: size // (2 * length), None], prime
        )
        even = merged[:, :half]
        merged = np.empty((2 * length, half), np.int64)
        np.add(even, twiddled, out=merged[:length])
        np.subtract(even, twiddled, out=merged[length:])
    return _mod_in_place(merged, prime)


def _zero_ssd_mask(
    codes: np.ndarray,
    starts: np.ndarray,
    size: int,
    min_distance: int,
    prime: int,
    generator: int,
) -> np.ndarray:
    """Return a `[block, distance - min_distance]` mask of where the SSD is 0 modulo `prime`."""
    root = pow(generator, (prime - 1) // (2 * size), prime)
    forward_powers, inverse_powers = (
        _root_powers(base, size, prime) for base in (root, pow(root, -1, prime))
    )
    signs = np.resize([1, -1], (2 * size, 1))
    mask = np.empty((len(starts), size), bool)
    batch_size = max(4, _VALUES_PER_BATCH // (2 * size))
    for i in range(0, len(starts), batch_size):
        offsets = starts[i : i + batch_size] + np.array(
            [[0], [min_distance], [min_distance + size]]
        )
        unique_offsets, (query_idx, left_idx, right_idx) = np.unique(
            offsets, return_inverse=True
        )
        blocks = np.zeros((2 * size, len(unique_offsets)), np.int64)
        blocks[:size] = _mod_in_place(
            codes.take(unique_offsets + np.arange(size)[:, None], mode="clip"), prime
        )
        # A window spans two blocks. Shifting the second by half the transform length only flips
        # alternate signs in its spectrum, so each block is transformed once.
        spectra = transform(blocks, forward_powers, prime)
        windows = spectra.take(left_idx, axis=1) + signs * spectra.take(
            right_idx, axis=1
        )
        windows *= spectra[-np.arange(2 * size)].take(query_idx, axis=1)
        products = transform(_mod_in_place(windows, prime), inverse_powers, prime)[
            :size
        ]

        prefix_sums = np.zeros((size + 1, len(unique_offsets)), np.int64)
        np.cumsum(_mod_in_place(blocks[:size] ** 2, prime), axis=0, out=prefix_sums[1:])
        squares = (
            prefix_sums[-1, query_idx]
            + prefix_sums[-1, left_idx]
            - prefix_sums[:-1, left_idx]
            + prefix_sums[:-1, right_idx]
        )
        # The unnormalized inverse NTT scales the products by 2 * size; scale the squares to match.
        scaled_ssd = _mod_in_place(squares, prime) * size - products
        mask[i : i + batch_size] = (_mod_in_place(scaled_ssd, prime) == 0).T
    return mask


def occurrences(
    codes: np.ndarray, starts: np.ndarray, size: int, min_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find repeats of the blocks at `starts`, returning the block index and distance of each.

    Each block has `size` non-negative codes, where `size` is a power of two. The search covers
    `size` distances starting at `min_distance`, excluding 0. The sequence is padded with its last
    code. Each subsequent prime is checked only for blocks that still have a candidate match.
    """
    block_indices = np.arange(len(starts))
    is_match = np.ones((len(starts), size), bool)
    is_match[:, 0] = min_distance > 0
    max_ssd = size * int(codes.max(initial=0)) ** 2
    modulus = 1
    for prime, generator in _NTT_FIELDS:
        if modulus <= max_ssd and len(block_indices):
            is_match &= _zero_ssd_mask(
                codes, starts[block_indices], size, min_distance, prime, generator
            )
            has_candidate = is_match.any(axis=1)
            block_indices = block_indices[has_candidate]
            is_match = is_match[has_candidate]
            modulus = modulus * prime
    rows, shifts = np.nonzero(is_match)
    return block_indices[rows], min_distance + shifts
