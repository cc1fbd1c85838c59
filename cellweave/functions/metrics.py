"""Aggregate functions that compare a column of true values with a column of predictions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    covar_pop,
    greatest,
    least,
    lit,
    stddev_pop,
    try_divide,
    when,
)


def correlation(y_true: Column, y_pred: Column) -> Column:
    """Return the Pearson correlation, or null if either column is constant."""
    is_defined = (F.min(y_true) < F.max(y_true)) & (F.min(y_pred) < F.max(y_pred))
    std_product = stddev_pop(y_true) * stddev_pop(y_pred)
    corr = try_divide(covar_pop(y_true, y_pred), std_product)
    return when(is_defined, least(greatest(corr, lit(-1.0)), lit(1.0)))


def mean_absolute_error(y_true: Column, y_pred: Column) -> Column:
    """Return the mean of `abs(y_pred - y_true)`."""
    return avg(F.abs(y_pred - y_true))


def mean_squared_error(y_true: Column, y_pred: Column) -> Column:
    """Return the mean of `(y_pred - y_true) ** 2`."""
    return avg((y_pred - y_true) * (y_pred - y_true))


def percentage_error(y_true: Column, y_pred: Column) -> Column:
    """Return the mean absolute percentage error, counting zero error where `y_true` is 0."""
    return 100 * avg(
        when(y_true != 0, F.abs((y_pred - y_true) / y_true)).otherwise(0.0)
    )


def count_undefined(col_name: str) -> Column:
    """Count the null values."""
    return count_if(col(col_name).isNull())


def strict_mean(col_name: str) -> Column:
    """Return the mean, or null if any value is null (unlike `avg`, which skips nulls)."""
    return when(count_undefined(col_name) == 0, avg(col_name))
