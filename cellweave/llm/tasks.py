"""Helpers for running vectorized code over Spark columns in chunks of bounded size."""

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cellweave.bounds import core_count, share
from cellweave.llm.ragged import slices_by_weight, run_offsets

T = TypeVar("T")

CHUNK_BYTES = 1 << 20
# Per-row overhead added to the text size, so that a chunk of empty texts is bounded too.
_ROW_BYTES = 128
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id` and `text`, cast to the types text operators expect, plus `extra_cols`."""
    return docs.select(
        col("doc_id").cast("long"), col("text").cast("string"), *extra_cols
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def text_chunk_slices(
    texts: pa.Array, chunk_size: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Split a text or list column into row slices of about `chunk_size` bytes or elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(texts.type) else pc.binary_length
    )
    sizes = length_fn(texts).fill_null(0).to_numpy().astype(np.int64)
    return slices_by_weight(sizes + _ROW_BYTES, chunk_size)


def rebatch_by_group(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch input sorted by `key` so that no group is split. Group sizes must be bounded."""
    buffered = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(run_offsets(keys)[-2])
        if last_group_start or (buffered and buffered[-1][key][-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the core count, whichever is larger."""
    return max(core_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


def use_small_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size, unless it is explicitly configured.

    The JVM and each Python worker hold several off-heap copies of a batch. At Spark's default of
    64 MB, that exceeds the spare memory of a small executor.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def broadcast_model(spark: SparkSession, model: T, description: str) -> Callable[[], T]:
    """Check a model's size, broadcast it, and return a function that loads it in a task."""
    serialized = cloudpickle.dumps(model)
    broadcast = share(spark, serialized, len(serialized), description)
    return lambda: pickle.loads(broadcast.value)


def make_text_udf(
    spark: SparkSession,
    kernel: Callable[..., pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF from a `kernel` that takes a text column and any additional columns.

    The kernel is broadcast with any model it references, and is called on one chunk at a time.
    """
    use_small_batches(spark)
    load_kernel = broadcast_model(spark, kernel, "text model")
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply_kernel(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        kernel_fn = load_kernel()
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            chunks = [
                kernel_fn(*(column[rows] for column in columns)).cast(arrow_type)
                for rows in text_chunk_slices(columns[0], chunk_bytes)
            ]
            yield pa.chunked_array(chunks, arrow_type).combine_chunks()

    # Mark as nondeterministic so Catalyst does not inline the call into every filter on its result.
    return arrow_udf(apply_kernel, result_type).asNondeterministic()
