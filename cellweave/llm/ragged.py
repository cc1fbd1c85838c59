"""Index arithmetic for ragged arrays: variable-length rows stored in one flat array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPANS_TYPE = "array<struct<start int, end int>>"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def element_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of every element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def row_indices_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the row indices of the elements at `positions`."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` across all rows."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs over which all `columns` are constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def slices_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield row slices with total weight at most `max_weight`. A heavier row gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(start + 1, int(row_indices_at(offsets, offsets[start] + max_weight)))
        yield slice(start, end)
        start = end


def pairs_in_ranges(
    starts: np.ndarray, lengths: np.ndarray, batch_size: int = 1 << 18
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each row index with every value in its range, about `batch_size` pairs at a time."""
    for rows in slices_by_weight(lengths, batch_size):
        yield element_row_indices(lengths[rows]) + rows.start, concat_ranges(
            starts[rows], lengths[rows]
        )


def iter_element_blocks(
    offsets: np.ndarray, block_size: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Split the elements into blocks of `block_size`, ignoring row boundaries.

    Yields each block with the rows that have elements in it and their offsets within the block.
    """
    for start in range(0, offsets[-1], block_size):
        end = min(start + block_size, offsets[-1])
        rows = np.arange(
            row_indices_at(offsets, start), row_indices_at(offsets, end - 1) + 1
        )
        rows = rows[offsets[rows + 1] > offsets[rows]]
        yield slice(start, end), rows, np.append(
            np.maximum(offsets[rows], start), end
        ) - start


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > max_ends[:-1]
    return starts[is_boundary[:-1]], max_ends[is_boundary[1:]]


def merge_spans_by_row(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply `merge_spans` within each row. Positions must be below 2^31."""
    base = rows.astype(np.int64) << 32
    starts, ends = merge_spans(base + starts, base + ends)
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def as_lists(rows: np.ndarray, values: pa.Array, n_rows: int) -> pa.ListArray:
    """Group `values` into one list per row. `rows` must be sorted in ascending order."""
    offsets = lengths_to_offsets(np.bincount(rows, minlength=n_rows))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def span_lists(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Build an Arrow array with one `SPANS_TYPE` value per row."""
    fields = [pa.array(starts, pa.int32()), pa.array(ends, pa.int32())]
    return as_lists(rows, pa.StructArray.from_arrays(fields, ["start", "end"]), n_rows)


def flat_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten `span_lists` output into row indices, starts and ends. Null lists count as empty."""
    starts, ends = (
        field.to_numpy().astype(np.int64) for field in spans.flatten().flatten()
    )
    return (
        element_row_indices(spans.value_lengths().fill_null(0).to_numpy()),
        starts,
        ends,
    )
