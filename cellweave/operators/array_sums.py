"""Distributed summation of per-task arrays, such as Gram matrices, gradients and weights."""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cellweave.bounds import core_count, fetch_parameters, get_max_result_size

Summands = Callable[[Iterator[pa.RecordBatch]], Iterable[tuple[str, np.ndarray]]]

_PIECE_VALUES = 1 << 17
_FAN_IN = 64
# The driver merges the remaining partial sums once their total size is within this limit.
_MAX_BUFFERED_BYTES = 32 << 20
_CHUNK_SCHEMA = "name string, piece long, copy long, dtype string, data binary"


def _build_chunk_row(
    name: str, piece: int, copy: int, values: np.ndarray
) -> pa.RecordBatch:
    row = {"name": name, "piece": piece, "copy": copy, "dtype": values.dtype.name}
    return pa.RecordBatch.from_pylist([{**row, "data": values.tobytes()}])


def _sum_chunks(
    batches: Iterable[pa.RecordBatch], n_partials: int
) -> dict[tuple, np.ndarray]:
    totals = {}
    for batch in batches:
        for row, data in zip(
            batch.drop_columns("data").to_pylist(), batch["data"], strict=True
        ):
            key = (row["name"], row["piece"], row["copy"] % n_partials)
            values = np.frombuffer(data.as_buffer(), row["dtype"])
            total = totals.setdefault(key, np.zeros_like(values))
            if len(values) > len(total):
                total = totals[key] = np.pad(total, (0, len(values) - len(total)))
            total[: len(values)] += values
    return totals


def _tree_reduce(chunks: DataFrame, n_tasks: int, n_partials: int) -> DataFrame:
    """Reduce each chunk to at most `n_partials` partial sums."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_chunk_row(*key, values)
            for key, values in _sum_chunks(batches, n_partials).items()
        )

    repartitioned = chunks.repartition(
        n_tasks, "name", "piece", col("copy") % n_partials
    )
    return repartitioned.sortWithinPartitions("copy").mapInArrow(
        sum_partition, _CHUNK_SCHEMA
    )


def sum_arrays(
    df: DataFrame,
    map_partition: Summands,
    n_partials: int | None = None,
    n_bytes: int | None = None,
) -> dict[str, np.ndarray]:
    """Sum the arrays that `map_partition` yields per partition by name, and return them flattened.

    Arrays are split into chunks and tree-reduced on the executors, so the data received by a task
    or the driver does not grow with the number of tasks. The tree is shallower if `n_partials`
    (partial sums per name) and `n_bytes` (size of one set of sums) are known to be small. Chunks
    are added in task order, which makes the sums deterministic. Shorter arrays are zero-padded.
    """

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for name, array in map_partition(batches):
            flat = np.ravel(array)
            for chunk_id, start in enumerate(
                range(0, max(flat.size, 1), _PIECE_VALUES)
            ):
                yield _build_chunk_row(
                    name, chunk_id, partition_id, flat[start : start + _PIECE_VALUES]
                )

    chunks = df.mapInArrow(split_into_chunks, _CHUNK_SCHEMA)
    cores = core_count(df.sparkSession)
    max_collect_bytes = min(
        _MAX_BUFFERED_BYTES, get_max_result_size(df.sparkSession) / 2
    )
    n_partials = n_partials or max(cores, _FAN_IN)
    while n_partials > 1 and (
        n_bytes is None or n_partials * n_bytes > max_collect_bytes
    ):
        n_tasks = min(cores, n_partials)
        n_partials = math.ceil(n_partials / _FAN_IN)
        chunks = _tree_reduce(chunks, n_tasks, n_partials)
    totals = _sum_chunks(fetch_parameters(chunks, n_bytes or 0, "sums").to_batches(), 1)
    return {
        name: np.concatenate([totals[key] for key in keys])
        for name, keys in groupby(sorted(totals), key=lambda key: key[0])
    }
