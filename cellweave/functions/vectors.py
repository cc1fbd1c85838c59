"""Column functions on numeric array columns, for both batch and streaming DataFrames.

Predicates use built-ins that support code generation. Vector arithmetic runs on Arrow batches,
because Spark interprets `transform` and `aggregate` one element at a time.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_repeat,
    array_size,
    arrow_udf,
    coalesce,
    col,
    lit,
    nanvl,
    struct,
    transform,
    when,
    xxhash64,
)

from cellweave.functions.arrays import (
    blend_rows,
    apply_in_chunks,
    row_dots,
    standardize_rows,
    to_matrix,
    to_vectors,
)

ColumnOrName = Column | str


def _float_lit(value: float) -> Column:
    """Return a float literal, which avoids upcasting float columns to double."""
    return lit(value).cast("float")


def is_finite(value: ColumnOrName) -> Column:
    """True if the value is finite. Spark orders NaN above infinity, so NaN is excluded too."""
    return F.abs(value) < _float_lit(math.inf)


def is_stored_value(col_name: str) -> Column:
    """True for the values that a sparse matrix stores: finite and nonzero."""
    value = col(col_name)
    return (
        (value != _float_lit(0))
        & (value > _float_lit(-math.inf))
        & (value < _float_lit(math.inf))
    )


def has_width(vector: ColumnOrName, width: int) -> Column:
    """True if the vector has exactly `width` elements; never null."""
    return array_size(vector).eqNullSafe(width)


def is_valid_vector(vector: ColumnOrName, width: int) -> Column:
    """True if the vector has exactly `width` elements, all finite; never null."""
    # array_contains is null rather than false when the array holds a null.
    is_complete = ~array_contains(vector, _float_lit(math.nan))
    is_bounded = is_finite(array_min(vector)) & is_finite(array_max(vector))
    return coalesce(has_width(vector, width) & is_complete & is_bounded, lit(False))


def is_non_constant(vector: ColumnOrName) -> Column:
    """True unless all values are equal, in which case z-scores and correlations are undefined."""
    return array_min(vector) < array_max(vector)


def count_non_finite(vector: ColumnOrName) -> Column:
    """Count the null, NaN and infinite elements."""
    return array_size(vector) - array_size(F.filter(vector, is_finite))


def fill_missing(vector: ColumnOrName, value: float = 0.0) -> Column:
    """Replace null and NaN elements with `value`."""
    fill_value = _float_lit(value)
    filled = transform(vector, lambda x: nanvl(coalesce(x, fill_value), fill_value))
    is_complete = ~array_contains(vector, _float_lit(math.nan))
    return when(
        is_complete, col(vector) if isinstance(vector, str) else vector
    ).otherwise(filled)


def zeros(width: int) -> Column:
    """Return a vector of `width` zeros."""
    return array_repeat(_float_lit(0), width)


def fingerprint(*columns: ColumnOrName) -> Column:
    """Return a 128-bit hash as a compact shuffle key for long vectors. -0 and 0 hash the same."""
    return struct(
        xxhash64(lit(1), *columns).alias("high"),
        xxhash64(lit(2), *columns).alias("low"),
    )


def z_scores(vector: ColumnOrName, constant: float | None = None) -> Column:
    """Standardize a valid vector by its own mean and population standard deviation.

    If all values in the vector are equal, every element is set to `constant`.
    """

    @arrow_udf("array<double>")
    def standardize(vectors: pa.Array) -> pa.Array:
        scores, std = standardize_rows(to_matrix(vectors))
        values = pa.array(scores.ravel(), mask=np.repeat(std == 0, scores.shape[1]))
        if constant is not None:
            values = values.fill_null(constant)
        return pa.ListArray.from_arrays(to_vectors(scores).offsets, values)

    return standardize(vector)


def weighted_z_mean(vectors: ColumnOrName, weights: ColumnOrName) -> Column:
    """Average the weighted z-scores of a non-empty list of valid vectors.

    The divisor is the number of vectors, not the sum of the weights. The result is null if
    any vector is constant.
    """

    @arrow_udf("array<double>")
    def blend(members: pa.Array, member_weights: pa.Array) -> pa.Array:
        counts = np.diff(members.offsets.to_numpy())
        return blend_rows(
            to_matrix(members.flatten()), member_weights.flatten().to_numpy(), counts
        )

    return blend(vectors, weights)


def pearson(
    y_true: ColumnOrName, y_pred: ColumnOrName, decoder: np.ndarray | None = None
) -> Column:
    """Return the Pearson correlation of two valid vectors, or null if either is constant.

    If `decoder` is given, `y_pred` is treated as a latent vector and multiplied by it first.
    """

    def correlate_chunk(left: pa.Array, right: pa.Array) -> pa.Array:
        true_z, true_std = standardize_rows(to_matrix(left))
        outputs = to_matrix(right)
        pred_z, pred_std = standardize_rows(
            outputs if decoder is None else outputs @ decoder
        )
        correlations = np.clip(row_dots(true_z, pred_z) / true_z.shape[1], -1, 1)
        return pa.array(correlations, mask=(true_std == 0) | (pred_std == 0))

    @arrow_udf("double")
    def correlate(left: pa.Array, right: pa.Array) -> pa.Array:
        return apply_in_chunks(correlate_chunk, left, right)

    return correlate(y_true, y_pred)


def multiply_by_matrix(vector: ColumnOrName, matrix: np.ndarray) -> Column:
    """Multiply a valid row vector by a small matrix, such as a decoding basis."""

    @arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        return apply_in_chunks(
            lambda rows: to_vectors(to_matrix(rows) @ matrix), vectors
        )

    return multiply(vector)


def encode_with_basis(vector: ColumnOrName, basis: np.ndarray) -> Column:
    """Project a valid vector onto the rows of `basis`; return `coordinates` and `roundtrip_mse`."""

    @arrow_udf("coordinates array<double>, roundtrip_mse double")
    def encode(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        coordinates = matrix @ basis.T
        errors = np.mean((coordinates @ basis - matrix) ** 2, axis=1)
        columns = [to_vectors(coordinates), errors]
        return pa.StructArray.from_arrays(columns, ["coordinates", "roundtrip_mse"])

    return encode(vector)
