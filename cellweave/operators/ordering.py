"""Globally ordered row numbers and running totals, without sorting a group in a single task.

Rows are partitioned into ordered buckets of bounded size. A window computes the prefix sum in
each bucket, then an offset is added from the much smaller table of bucket totals.
Grouping columns must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, spark_partition_id, xxhash64

from cellweave.workspace import materialize

# Each bucket level drops this many more low bits of a unique integer key, so a window partition
# holds at most 2^13 rows or totals, regardless of gaps between keys.
_LEVEL_BITS = 13
# Hashes are uniformly distributed, so their 14 high bits alone give evenly sized buckets.
_HASH_SHIFT = 50


def _exclusive_prefix_sum(
    df: DataFrame,
    by: list[str],
    bucket_cols: list[str],
    order_by: Sequence,
    weight: Column,
    output_col: str,
) -> DataFrame:
    window = Window.partitionBy(*by, *bucket_cols).orderBy(*order_by)
    running_sum = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_sums = df.withColumn(output_col, running_sum - weight)
    if not bucket_cols:
        return local_sums
    offset_col = f"_start{len(bucket_cols)}"
    totals = df.groupBy(*by, *bucket_cols).agg(F.sum(weight).alias("_total"))
    offsets = _exclusive_prefix_sum(
        totals, by, bucket_cols[:-1], bucket_cols[-1:], col("_total"), offset_col
    )
    # The window has already partitioned and sorted the rows, so a merge join avoids reshuffling them.
    joined = local_sums.join(offsets.drop("_total").hint("merge"), by + bucket_cols)
    return joined.withColumn(output_col, col(output_col) + col(offset_col)).drop(
        offset_col
    )


def with_bucketed_running_total(
    df: DataFrame,
    by: Sequence[str],
    buckets: Sequence[Column],
    order_by: Sequence,
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the sum of `weight` over the preceding rows in each `by` group.

    Rows are ordered by `buckets`, from coarse to fine, then by `order_by` within the finest bucket.
    """
    bucket_exprs = {f"_bucket{depth}": bucket for depth, bucket in enumerate(buckets)}
    summed = _exclusive_prefix_sum(
        df.withColumns(bucket_exprs),
        list(by),
        list(bucket_exprs),
        order_by,
        weight,
        output_col,
    )
    return summed.select(*df.columns, output_col)


def with_running_total(
    df: DataFrame, key: str, weight: Column, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add `output_col`, the sum of `weight` over the group's rows with a lower `key`.

    `key` is an integer column that is unique within each `by` group and may have gaps. Its range
    is computed eagerly to minimise the number of bucket levels.
    """
    min_key, max_key = (bound or 0 for bound in df.agg(F.min(key), F.max(key)).first())
    shifts = range(
        _LEVEL_BITS, max((max_key - min_key).bit_length(), _LEVEL_BITS + 1), _LEVEL_BITS
    )
    buckets = [shiftright(col(key).cast("long"), bits) for bits in reversed(shifts)]
    return with_bucketed_running_total(df, by, buckets, [key], weight, output_col)


def number_rows(
    df: DataFrame, key: str, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based row number within each `by` group, ordered by the unique integer `key`."""
    return with_running_total(df, key, lit(1), output_col, by)


def number_randomly(
    df: DataFrame, key: str, seed: int, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based row number within each `by` group, in pseudo-random order.

    The order depends only on `seed`, the group and the unique `key`, so it is deterministic
    across reruns and task retries.
    """
    row_hash = xxhash64(lit(seed), *by, key)
    return with_bucketed_running_total(
        df, by, [shiftright(row_hash, _HASH_SHIFT)], [row_hash, key], lit(1), output_col
    )


def rank_rows(df: DataFrame, order_by: Sequence, output_col: str) -> DataFrame:
    """Add a zero-based global row number. `order_by` must define a total order.

    Buckets are sampled range partitions, materialised so that every use sees the same boundaries.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    return with_bucketed_running_total(
        partitioned, (), [col("_range")], order_by, lit(1), output_col
    ).drop("_range")
