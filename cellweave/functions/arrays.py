"""Conversions between Arrow list columns and NumPy matrices, and row-wise arithmetic."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

# Process rows in chunks to limit memory use, as the arithmetic makes several float64 copies.
CHUNK_ROWS = 1024


def chunk_slices(n_rows: int) -> list[slice]:
    """Split `n_rows` into slices of at most `CHUNK_ROWS` rows."""
    return [slice(start, start + CHUNK_ROWS) for start in range(0, n_rows, CHUNK_ROWS)]


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split `batches` into non-empty, zero-copy slices of at most `CHUNK_ROWS` rows."""
    return (batch[rows] for batch in batches for rows in chunk_slices(len(batch)))


def apply_in_chunks(
    kernel: Callable[..., pa.Array], *columns: pa.Array | np.ndarray
) -> pa.Array:
    """Apply a row-wise `kernel` to equal-length `columns`, one chunk at a time."""
    slices = chunk_slices(max(len(columns[0]), 1))
    return pa.concat_arrays(
        [kernel(*(column[rows] for column in columns)) for rows in slices]
    )


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    if not len(vectors):
        return np.empty((0, 0), dtype)
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    widths = np.diff(vectors.offsets.to_numpy())
    if vectors.null_count or widths.min() != widths.max():
        raise ValueError("vectors must be present and of one width")
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), widths[0]).astype(dtype, copy=False)


def to_vectors(matrix: np.ndarray, missing: np.ndarray | None = None) -> pa.ListArray:
    """Convert matrix rows to a list column, with nulls where `missing` is true."""
    n_rows, width = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * width
    mask = None if missing is None else pa.array(missing)
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=mask)


def row_dots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise dot products of `left` and `right`."""
    return np.einsum("ij,ij->i", left, right)


def standardize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return row-wise z-scores and population standard deviations; both are 0 for constant rows."""
    # Subtracting the first value makes a constant row exactly 0; the mean may have rounding error.
    centered = matrix - matrix[:, :1]
    centered -= centered.mean(axis=1, keepdims=True)
    std = np.sqrt(row_dots(centered, centered) / matrix.shape[1])
    return centered / np.where(std > 0, std, 1)[:, None], std


def blend_rows(
    matrix: np.ndarray, weights: np.ndarray, counts: np.ndarray
) -> pa.ListArray:
    """Average weighted z-scores per group of `counts` consecutive rows; null if any is constant."""
    scores, std = standardize_rows(matrix)
    scores *= weights[:, None]
    starts = np.cumsum(counts) - counts
    totals = scores[starts]
    for offset in range(1, counts.max()):
        totals[counts > offset] += scores[starts[counts > offset] + offset]
    has_constant_row = np.minimum.reduceat(std, starts) == 0
    return to_vectors(totals / counts[:, None], missing=has_constant_row)


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances, centering on an outlier-robust origin first."""
    origin = others[np.argsort(row_dots(others, others))[(len(others) - 1) // 2]]
    points, others = points - origin, others - origin
    sq_dists = (
        row_dots(points, points)[:, None]
        + row_dots(others, others)
        - 2 * points @ others.T
    )
    return np.maximum(sq_dists, 0)
