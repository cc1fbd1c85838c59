"""Random shards of the training cells, cached on the executors for an entire training run.

Cells are hash-partitioned by id into shards and blocks in a single shuffle, then cached as packed
arrays. Each epoch randomizes their order without moving data: it permutes the blocks across its
rounds, and each shard permutes all cells within a round's blocks (Xu et al., 2022).
"""

import io
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from cellweave.functions.arrays import CHUNK_ROWS, split_batches, to_matrix
from cellweave.workspace import cached

# Spark prunes cached batches for an IN filter on `block` as long as it has at most ten values.
BLOCKS_PER_ROUND = 8

_BLOCKS_SCHEMA = "block int, fold int, cells binary"


@dataclass(frozen=True)
class MiniBatch:
    """A mini-batch containing only training cells or only held-out cells."""

    inputs: np.ndarray
    targets: np.ndarray
    type_codes: np.ndarray
    held_out: bool


def select_training_columns(samples: DataFrame) -> DataFrame:
    """Select the training columns, defaulting a missing `type_code` or `fold` column to 0."""
    defaults = {
        name: lit(0) for name in ("type_code", "fold") if name not in samples.columns
    }
    return samples.withColumns(defaults).select(
        "cell_id", "fold", "inputs", "targets", "type_code"
    )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each run of consecutive cells with the same block and fold into a single row."""
    for batch in split_batches(batches):
        columns = {
            name: to_matrix(batch[name], batch[name].type.value_type.to_pandas_dtype())
            for name in ("inputs", "targets")
        } | {"type_codes": batch["type_code"].to_numpy()}
        cells = np.empty(
            len(batch), [(name, x.dtype, x.shape[1:]) for name, x in columns.items()]
        )
        for name, values in columns.items():
            cells[name] = values
        keys = np.column_stack([batch["block"], batch["fold"]])
        starts = np.flatnonzero(np.r_[True, np.diff(keys, axis=0).any(axis=1)])
        buffers = [io.BytesIO() for _ in starts]
        for buffer, group in zip(buffers, np.split(cells, starts[1:]), strict=True):
            np.save(buffer, group)
        group_keys = batch.select(["block", "fold"]).take(starts)
        yield group_keys.append_column(
            "cells", pa.array([buffer.getvalue() for buffer in buffers])
        )


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the cells of each packed row as a zero-copy view of its Arrow batch."""
    for buffer in (row.as_buffer() for batch in batches for row in batch["cells"]):
        reader = pa.BufferReader(buffer)
        np.lib.format.read_magic(reader)
        *_, dtype = np.lib.format.read_array_header_1_0(reader)
        yield np.frombuffer(buffer, dtype, offset=reader.tell())


@dataclass(frozen=True)
class Shards:
    """Cached `blocks`, with one partition per shard and `BLOCKS_PER_ROUND` blocks per round."""

    blocks: DataFrame
    n_shards: int
    n_rounds: int

    def held_out(self, fold: int) -> DataFrame:
        """Return the packed cells of `fold`, as input for `ordered_batches`."""
        return self.blocks.where(f"fold = {fold}")

    def rounds(self, fold: int, rng: np.random.Generator) -> Iterator[DataFrame]:
        """Randomly split the blocks outside `fold` into an epoch's rounds for `shuffled_batches`."""
        for block_ids in rng.permutation(self.n_rounds * BLOCKS_PER_ROUND).reshape(
            self.n_rounds, -1
        ):
            in_list = ", ".join(map(str, sorted(block_ids)))
            yield self.blocks.where(f"fold != {fold} AND block IN ({in_list})")


@contextmanager
def resident_shards(
    samples: DataFrame, n_shards: int, n_rounds: int, seed: int
) -> Iterator[Shards]:
    """Pack `samples` into shards and cache them on the executors until the context exits.

    A cell's shard and block depend only on its id, and the sort order is total. Shards are thus
    identical on any cluster and are recomputed exactly after an executor is lost.
    """
    bucket_expr = (
        f"pmod(xxhash64({seed}, cell_id), {n_shards * n_rounds * BLOCKS_PER_ROUND})"
    )
    partitioned = select_training_columns(samples).repartitionById(
        n_shards, expr(f"int({bucket_expr} % {n_shards})")
    )
    keys = {
        "block": expr(f"int({bucket_expr} div {n_shards})"),
        "fold": col("fold").cast("int"),
    }
    sorted_cells = partitioned.withColumns(keys).sortWithinPartitions(
        "block", "fold", "cell_id"
    )
    with cached(
        sorted_cells.drop("cell_id").mapInArrow(_pack_blocks, _BLOCKS_SCHEMA)
    ) as blocks:
        blocks.write.format("noop").mode("append").save()
        yield Shards(blocks, n_shards, n_rounds)


def split_into_batches(rows: np.ndarray, batch_size: int) -> list[np.ndarray]:
    """Split rows into batches, including the final partial batch."""
    return [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]


def _to_mini_batch(cells: np.ndarray, held_out: bool) -> MiniBatch:
    return MiniBatch(cells["inputs"], cells["targets"], cells["type_codes"], held_out)


def shuffled_batches(
    batches: Iterator[pa.RecordBatch], batch_size: int, rng: np.random.Generator
) -> Iterator[MiniBatch]:
    """Shuffle the cells of one shard and round, and yield them as training mini-batches."""
    blocks = list(_unpack_blocks(batches))
    offsets = np.cumsum([0, *map(len, blocks)])
    for indices in split_into_batches(
        rng.permutation(offsets[-1]), batch_size * max(1, CHUNK_ROWS // batch_size)
    ):
        cells = np.empty(len(indices), blocks[0].dtype)
        block_indices = np.searchsorted(offsets, indices, "right") - 1
        for block_idx in np.unique(block_indices):
            positions = np.flatnonzero(block_indices == block_idx)
            cells.put(
                positions,
                blocks[block_idx].take(indices[positions] - offsets[block_idx]),
            )
        yield from (
            _to_mini_batch(rows, held_out=False)
            for rows in split_into_batches(cells, batch_size)
        )


def ordered_batches(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[MiniBatch]:
    """Stream blocks into held-out mini-batches in order. The last batch may be partial."""
    pending = []
    for block in _unpack_blocks(batches):
        *full_batches, remainder = split_into_batches(
            np.concatenate([*pending, block]), batch_size
        )
        yield from (_to_mini_batch(cells, held_out=True) for cells in full_batches)
        pending = [remainder]
    yield from (_to_mini_batch(cells, held_out=True) for cells in pending)
