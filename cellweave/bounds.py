"""Size limits for collects and broadcasts, and helpers for choosing task counts."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellweave.workspace import as_table

MAX_LOOKUP_ROWS = 200_000
MAX_LOOKUP_BYTES = 64 << 20
MAX_FILTER_KEYS = 1_000_000
MAX_SHARED_BYTES = 4 << 30


class TooLargeError(ValueError):
    """Raised when a value that must fit in a single process exceeds its size limit."""


def collect_if_small(df: DataFrame, max_rows: int = MAX_LOOKUP_ROWS) -> pa.Table | None:
    """Return all rows of `df`, or None if it has more than `max_rows`."""
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def collect_small(
    df: DataFrame, what: str, max_rows: int = MAX_LOOKUP_ROWS
) -> list[dict]:
    """Collect a DataFrame expected to be small, raising `TooLargeError` above `max_rows`."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise TooLargeError(f"more than {max_rows} {what}")
    return [row.asDict() for row in rows]


def get_max_result_size(spark: SparkSession) -> float:
    """Return `spark.driver.maxResultSize` in bytes, or infinity if unlimited."""
    conf = spark.sparkContext.getConf()._jconf
    return conf.getSizeAsBytes("spark.driver.maxResultSize", "1g") or math.inf


def fetch_parameters(df: DataFrame, n_bytes: int, what: str) -> pa.Table:
    """Collect about `n_bytes` of fitted parameters, in chunks that fit the result size limit."""
    check_broadcast_size(n_bytes, what)
    n_parts = math.ceil(2 * n_bytes / get_max_result_size(df.sparkSession))
    if n_parts <= 1:
        return df.toArrow()
    partitioned_df = df.repartition(2 * n_parts).withColumn(
        "_part", spark_partition_id()
    )
    stored_df = as_table(partitioned_df)
    parts = (
        stored_df.where(col("_part") == part).drop("_part")
        for part in range(2 * n_parts)
    )
    return pa.concat_tables(part.toArrow() for part in parts)


def _is_small(df: DataFrame, max_rows: int) -> bool:
    byte_sums = [
        F.sum(octet_length(name))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    n_rows, *n_bytes = df.agg(count("*"), *byte_sums).first()
    return n_rows <= max_rows and sum(filter(None, n_bytes)) <= MAX_LOOKUP_BYTES


def broadcast_if_small(
    df: DataFrame, max_rows: int = MAX_LOOKUP_ROWS, part_of: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint to a narrow table within `max_rows` and the string/binary size limit.

    Larger tables fall back to a shuffle join, where adaptive execution handles skewed keys. If
    `df` is expensive to count, pass a superset as `part_of` to check its size instead.
    """
    return (
        F.broadcast(df)
        if _is_small(df if part_of is None else part_of, max_rows)
        else df
    )


def prefilter(
    df: DataFrame, keys_df: DataFrame, max_rows: int = MAX_FILTER_KEYS
) -> DataFrame:
    """Drop unmatched rows at the scan with a semi join, if `keys_df` can be broadcast."""
    if not _is_small(keys_df, max_rows):
        return df
    return df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")


def check_broadcast_size(n_bytes: int, what: str) -> None:
    """Raise `TooLargeError` if `n_bytes` exceeds the broadcast size limit."""
    if n_bytes > MAX_SHARED_BYTES:
        raise TooLargeError(
            f"{what}: {n_bytes} bytes exceed the bound of {MAX_SHARED_BYTES}"
        )


def share(spark: SparkSession, value: object, n_bytes: int, what: str) -> Broadcast:
    """Broadcast fitted parameters, whose size depends on vector widths, not row counts."""
    check_broadcast_size(n_bytes, what)
    return spark.sparkContext.broadcast(value)


@contextmanager
def lend(
    spark: SparkSession, value: object, n_bytes: int, what: str
) -> Iterator[Broadcast]:
    """Broadcast a value for the duration of the context and destroy the broadcast on exit."""
    broadcast = share(spark, value, n_bytes, what)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Convert local rows to an Arrow table matching the Spark `schema`."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(to_arrow_table(rows, struct_type), struct_type)


def core_count(spark: SparkSession) -> int:
    """Return the task count needed to use all cores, or to scale up under dynamic allocation."""
    cores = spark.sparkContext.defaultParallelism
    if spark.conf.get("spark.dynamicAllocation.enabled", "false") == "true":
        return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return cores


def task_count(
    spark: SparkSession, n_items: int, min_per_task: int, max_per_task: int
) -> int:
    """Choose a task count that uses the available cores within the per-task item limits."""
    parallelism = min(core_count(spark), n_items // min_per_task)
    return max(1, parallelism, math.ceil(n_items / max_per_task))


def repartition_across_cores(
    df: DataFrame, *keys: Column | str, tasks_per_core: int = 1
) -> DataFrame:
    """Hash-partition `df` across all cores, for work that is compute-heavy for its data size.

    Adaptive execution sizes partitions by bytes and would coalesce these into a few tasks.
    Increase `tasks_per_core` to balance the load when keys are few and expensive to process.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    return df.repartition(
        max(core_count(spark) * tasks_per_core, shuffle_partitions), *keys
    )
