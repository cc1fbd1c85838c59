"""Viterbi decoding of piece lattices in the max-plus semiring, for whole or chunked texts.

A path's state at a chunk boundary is the piece that covers the first byte after the boundary. A
chunk's transfer matrix holds the best weight from each entry state to each exit state. The max-plus
product is associative, so these matrices can be combined by tree reduction, and a top-down pass
then determines the state at every boundary. Each chunk can then be decoded independently.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from cellweave.llm.pieces import Vocabulary
from cellweave.llm.ragged import (
    lengths_to_offsets,
    row_indices_at,
    element_row_indices,
    slices_by_weight,
    run_offsets,
)
from cellweave.llm.texts import Texts

_LATTICE_BYTES = 1 << 17
_INVALID_UTF8_BYTE = b"\xff"


class Chunk(NamedTuple):
    """The text span `data[entry:exit]`. `data` includes a margin at each interior boundary."""

    data: bytes
    entry: int
    exit: int


class Transfer(NamedTuple):
    """A chunk's transfer matrix and the start offsets of its entry and exit pieces in its data."""

    matrix: np.ndarray
    entry_starts: np.ndarray
    exit_starts: np.ndarray


def _viterbi_forward(
    vocabulary: Vocabulary, texts: Texts, prev_pieces: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the best path's weight and last piece at every position, vectorized across texts.

    Data position p in text i maps to node p + i. `prev_pieces[i]` is the piece preceding text i.
    """
    positions, pieces = vocabulary.occurrences(texts)
    rows = element_row_indices(texts.lengths)[positions]
    relative_ends = positions + vocabulary.sizes[pieces] - texts.offsets[rows]
    order = np.argsort(
        relative_ends.astype(np.min_scalar_type(texts.lengths.max())), kind="stable"
    )
    starts = (positions + rows)[order]
    pieces = pieces[order]
    ends = starts + vocabulary.sizes[pieces]

    best_weights = np.full(len(texts.data) + len(texts), -np.inf)
    last_pieces = np.full(len(best_weights), vocabulary.none, np.int32)
    start_nodes = texts.offsets[:-1] + np.arange(len(texts))
    best_weights[start_nodes], last_pieces[start_nodes] = 0, prev_pieces
    for start, end in pairwise(run_offsets(relative_ends[order]).tolist()):
        source = starts[start:end]
        target = ends[start:end]
        piece = pieces[start:end]
        weights = best_weights[source] + vocabulary.step_weights(
            last_pieces[source], piece
        )
        np.maximum.at(best_weights, target, weights)
        best_edges = np.flatnonzero(weights == best_weights[target])
        last_pieces[target[best_edges]] = piece[best_edges]
    return best_weights, last_pieces


def _viterbi_decode(
    vocabulary: Vocabulary, texts: Texts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pieces on the best paths through `texts` and the piece count per text."""
    _, last_pieces = _viterbi_forward(
        vocabulary, texts, np.full(len(texts), vocabulary.none)
    )
    bounds = texts.offsets + np.arange(len(texts) + 1)
    on_path = np.zeros(len(last_pieces), bool)
    start_nodes = bounds[:-1]
    nodes = bounds[1:] - 1
    while (active := nodes > start_nodes).any():
        start_nodes = start_nodes[active]
        nodes = nodes[active]
        on_path[nodes] = True
        nodes = nodes - vocabulary.sizes[last_pieces[nodes]]
    return last_pieces[on_path], np.add.reduceat(on_path, bounds[:-1], dtype=np.int64)


def _iter_lattice_batches(texts: Texts) -> Iterator[tuple[slice, Texts]]:
    for rows in slices_by_weight(texts.lengths + 1, _LATTICE_BYTES):
        yield rows, texts.take(np.arange(rows.start, rows.stop))


def best_paths(vocabulary: Vocabulary, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated best-path pieces of the normalized `texts` and each text's offset.

    Every path crosses the forced boundaries (`sure_cuts`), so each distinct word between them is
    decoded only once.
    """
    is_boundary = vocabulary.sure_cuts(texts.data)
    is_boundary[texts.offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words, word_ids = Texts(texts.data, word_offsets).distinct()
    if not len(words):
        return np.zeros(0, np.int32), texts.offsets
    decoded = [
        _viterbi_decode(vocabulary, batch) for _, batch in _iter_lattice_batches(words)
    ]
    pieces, counts = map(np.concatenate, zip(*decoded, strict=True))
    word_pieces = Texts(
        pieces.view(np.uint8), lengths_to_offsets(counts * pieces.itemsize)
    ).take(word_ids)
    offsets = (
        word_pieces.offsets[np.searchsorted(word_offsets, texts.offsets)]
        // pieces.itemsize
    )
    return word_pieces.data.view(pieces.dtype), offsets


def margin_bytes(vocabulary: Vocabulary) -> int:
    """Return the context needed to find a boundary's states: the longest piece plus a character."""
    return int(vocabulary.sizes.max()) + 4


def split(vocabulary: Vocabulary, text: bytes, chunk_bytes: int) -> Iterator[Chunk]:
    """Split normalized text at fixed intervals of `chunk_bytes` (must be at least two margins)."""
    margin = margin_bytes(vocabulary)
    for offset in range(0, max(len(text), 1), chunk_bytes):
        start = max(offset - margin, 0)
        end = min(offset + chunk_bytes, len(text))
        yield Chunk(text[start : end + margin], offset - start, end - start)


def _boundary_states(
    vocabulary: Vocabulary, boundaries: Sequence[tuple[bytes, int]]
) -> Iterator[np.ndarray]:
    """Yield the state starts and pieces at each boundary, in the same order from either side."""
    margin = margin_bytes(vocabulary)
    contexts = Texts.of(
        data[max(offset - margin, 0) : offset + margin] for data, offset in boundaries
    )
    positions, pieces = vocabulary.occurrences(contexts)
    rows = row_indices_at(contexts.offsets, positions)
    relative_starts = positions - contexts.offsets[rows] - margin
    states = np.stack([pieces, relative_starts, rows])[
        :, (relative_starts <= 0) & (relative_starts + vocabulary.sizes[pieces] > 0)
    ]
    pieces, relative_starts, rows = states[:, np.lexsort(states)]
    state_ranges = pairwise(np.searchsorted(rows, np.arange(len(boundaries) + 1)))
    for (data, offset), (start, end) in zip(boundaries, state_ranges, strict=True):
        if offset in (0, len(data)):
            yield np.array([[offset], [vocabulary.none]])
        else:
            yield np.stack([offset + relative_starts[start:end], pieces[start:end]])


def _trim_chunk_interior(vocabulary: Vocabulary, chunk: Chunk) -> bytes:
    """Drop the span between the outermost forced boundaries; it adds a constant to every path."""
    body = np.frombuffer(chunk.data, np.uint8)[chunk.entry : chunk.exit]
    boundaries = np.flatnonzero(vocabulary.sure_cuts(body))[1:-1] + chunk.entry
    if not len(boundaries):
        return chunk.data[: chunk.exit]
    return (
        chunk.data[: boundaries[0]]
        + _INVALID_UTF8_BYTE
        + chunk.data[boundaries[-1] : chunk.exit]
    )


def compute_transfer_matrices(
    vocabulary: Vocabulary, chunks: Sequence[Chunk]
) -> list[Transfer]:
    """Compute each chunk's transfer matrix, up to an additive constant."""
    entries = list(
        _boundary_states(vocabulary, [(chunk.data, chunk.entry) for chunk in chunks])
    )
    exits = list(
        _boundary_states(vocabulary, [(chunk.data, chunk.exit) for chunk in chunks])
    )
    bodies = [_trim_chunk_interior(vocabulary, chunk) for chunk in chunks]
    chunk_ids = element_row_indices([states.shape[1] for states in entries])
    starts, entry_pieces = np.hstack(entries)
    starts = starts + vocabulary.sizes[entry_pieces]
    matrix_rows = [[] for _ in chunks]
    for batch in slices_by_weight(
        np.array([len(body) + 1 for body in bodies])[chunk_ids], _LATTICE_BYTES
    ):
        texts = Texts.of(
            bodies[i][start:]
            for i, start in zip(chunk_ids[batch], starts[batch], strict=True)
        )
        best_weights, last_pieces = _viterbi_forward(
            vocabulary, texts, entry_pieces[batch]
        )
        for text_index, chunk_id in enumerate(chunk_ids[batch]):
            positions, pieces = exits[chunk_id]
            nodes = (
                texts.offsets[text_index + 1]
                + text_index
                - (chunks[chunk_id].exit - positions)
            )
            matrix_rows[chunk_id].append(
                best_weights[nodes]
                + vocabulary.step_weights(last_pieces[nodes], pieces)
            )
    return [
        Transfer(np.array(m), a[0], b[0])
        for m, a, b in zip(matrix_rows, entries, exits, strict=True)
    ]


def max_plus_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two matrices, using max as addition and + as multiplication."""
    return (left[:, :, None] + right[None]).max(axis=1)


def best_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the best path's state at each boundary, including the unique start and end states."""
    if len(matrices) == 1:
        return [0, 0]
    pairs = [matrices[i : i + 2] for i in range(0, len(matrices), 2)]
    outer_states = best_states(
        [max_plus_product(*pair) if len(pair) == 2 else pair[0] for pair in pairs]
    )
    states = [0]
    for pair, (entry_state, exit_state) in zip(
        pairs, pairwise(outer_states), strict=True
    ):
        if len(pair) == 2:
            states.append(int((pair[0][entry_state] + pair[1][:, exit_state]).argmax()))
        states.append(exit_state)
    return states
