"""Exact top-k inner product search, using branch and bound on vectors stored by dimension.

Scores are accumulated one block of dimensions at a time (de Vries et al., 2002). The remaining
dimensions contribute at most the product of the two residual norms, so candidates that cannot beat
a query's k-th best score are pruned, and the rest are compacted before the next block. Queries and
candidates are both hash-partitioned into blocks of bounded size. A task searches one tile (a query
block paired with a candidate block) at a time, so neither side has to fit in memory.

The same bound reduces shuffle volume. An initial search of the highest-norm candidates gives each
query a score lower bound that seeds all of its tiles. Blocks hold vectors of similar dimension and
norm, and a vector is not sent to a tile where the norms alone rule out reaching a lower bound.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    flatten,
    floor,
    forall,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cellweave.bounds import collect_small, share, task_count
from cellweave.llm.ragged import element_row_indices, concat_ranges, run_offsets
from cellweave.llm.tasks import shuffle_partition_count, rebatch_by_group
from cellweave.workspace import as_table

TOP_K = 10
SCALE = 1024

_TILE_VALUES = 1 << 22
_MIN_TILE_ROWS = 1024
_N_SEEDS = 1024
_DIMENSION_BLOCKS = 8
_QUERIES_AT_ONCE, _MAX_STRIP = 64, 2048
# Below this fraction of active pairs, a sparse pair list is cheaper than dense matrix products.
_SPARSE_FRACTION = 1 / 16
# Residual norms are padded by this fraction of the full norm to cover any rounding error.
_TOLERANCE = 1e-6
_MAX_SCORE = 2**63 - 1


def quantize(vector: Column, scale: int = SCALE) -> Column:
    """Return `floor(scale * x)` per component, or null for any null or non-finite input."""
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


class VerticalVectors:
    """Integer vectors in ascending id order, stored as blocks of shape (dimensions, vectors)."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, dim_order: np.ndarray):
        self.ids, self.values = ids, values
        dim_blocks = np.array_split(dim_order, _DIMENSION_BLOCKS)
        self.blocks = [
            np.ascontiguousarray(values[:, dims].T, np.float64) for dims in dim_blocks
        ]
        squared_norms = np.array(
            [(block**2).sum(axis=0) for block in self.blocks] + [np.zeros(len(ids))]
        )
        norms = np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])
        self.norms = norms[0]
        self.remaining = norms[1:] + _TOLERANCE * norms[0]


def prune_candidate_pairs(
    queries: VerticalVectors,
    query_slice: slice,
    candidates: VerticalVectors,
    candidate_slice: slice,
    lower_bounds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, candidate indices and scores of pairs that may reach `lower_bounds`."""
    partial_scores = 0.0
    columns = np.arange(candidate_slice.start, candidate_slice.stop)
    block_iter = zip(
        queries.blocks,
        queries.remaining,
        candidates.blocks,
        candidates.remaining,
        strict=True,
    )
    for query_block, query_residual, candidate_block, candidate_residual in block_iter:
        partial_scores = (
            partial_scores + query_block[:, query_slice].T @ candidate_block[:, columns]
        )
        active = (
            partial_scores
            + np.outer(query_residual[query_slice], candidate_residual[columns])
            >= lower_bounds[query_slice, None]
        )
        if not (column_mask := active.any(axis=0)).all():
            partial_scores = partial_scores[:, column_mask]
            active = active[:, column_mask]
            columns = columns[column_mask]
        if np.count_nonzero(active) <= _SPARSE_FRACTION * active.size:
            break
    rows, positions = np.nonzero(active)
    rows = rows + query_slice.start
    columns = columns[positions]
    partial_scores = partial_scores[active]
    for query_block, query_residual, candidate_block, candidate_residual in block_iter:
        partial_scores += np.einsum(
            "dp,dp->p", query_block[:, rows], candidate_block[:, columns]
        )
        active = (
            partial_scores + query_residual[rows] * candidate_residual[columns]
            >= lower_bounds[rows]
        )
        rows = rows[active]
        columns = columns[active]
        partial_scores = partial_scores[active]

    # These sums are exact in float64 unless the norms are very large.
    may_lose_precision = queries.norms[rows] * candidates.norms[columns] >= 2**52
    scores = np.where(may_lose_precision, 0, partial_scores).astype(np.int64)
    products = (
        queries.values[rows[may_lose_precision]].astype(object)
        * candidates.values[columns[may_lose_precision]]
    )
    scores[may_lose_precision] = np.clip(products.sum(axis=1), -_MAX_SCORE, _MAX_SCORE)
    return rows, columns, scores


def _search(
    queries: VerticalVectors,
    candidates: VerticalVectors,
    k: int,
    lower_bounds: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top `k` candidates that reach its bound; raise `lower_bounds` in place."""
    for query_start in range(0, len(queries.ids), _QUERIES_AT_ONCE):
        query_slice = slice(query_start, query_start + _QUERIES_AT_ONCE)
        best = np.zeros((3, 0), np.int64)
        start = 0
        while start < len(candidates.ids):
            # Start with small candidate slices to tighten the lower bounds early.
            candidate_slice = slice(
                start, min(start + min(start + 4 * k, _MAX_STRIP), len(candidates.ids))
            )
            matches = np.stack(
                prune_candidate_pairs(
                    queries, query_slice, candidates, candidate_slice, lower_bounds
                )
            )
            best = np.hstack(
                [
                    best,
                    matches[:, queries.ids[matches[0]] != candidates.ids[matches[1]]],
                ]
            )
            best = best[:, np.lexsort([best[1], -best[2], best[0]])]
            ranks = concat_ranges(1, np.diff(run_offsets(best[0])))
            # Later candidates have larger ids and lose ties, so they must score at least one more.
            lower_bounds[best[0, ranks == k]] = best[2, ranks == k] + 0.5
            best = best[:, ranks <= k]
            start = candidate_slice.stop
        ids = {"query_id": queries.ids[best[0]], "vec_id": candidates.ids[best[1]]}
        yield pa.record_batch({**ids, "score": best[2]})


def _to_dense(rows: pa.Table, n_dims: int) -> np.ndarray:
    vectors = rows["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    dim_indices = concat_ranges(0, lengths)
    values = np.zeros((len(rows), n_dims), np.int64)
    in_bounds = dim_indices < n_dims
    values[element_row_indices(lengths)[in_bounds], dim_indices[in_bounds]] = (
        vectors.flatten().to_numpy()[in_bounds]
    )
    return values


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, lower_bounds: np.ndarray
) -> list[pa.RecordBatch]:
    """Search candidates sorted by ascending id. Dimensions missing on either side count as zero."""
    tables = queries, candidates
    n_dims = min(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 0 for table in tables
    )
    query_arrays, candidate_arrays = (
        (table["vec_id"].to_numpy(), _to_dense(table, n_dims)) for table in tables
    )
    # Process dimensions with the largest query magnitude first so the upper bounds shrink fastest.
    dim_order = np.argsort(
        -(query_arrays[1].astype(np.float64) ** 2).sum(axis=0), kind="stable"
    )
    return [
        *_search(
            VerticalVectors(*query_arrays, dim_order),
            VerticalVectors(*candidate_arrays, dim_order),
            k,
            lower_bounds,
        )
    ]


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Keep one valid vector per id; add a rounded-up `norm` and a dimension/norm bucket, `kind`."""
    rows = vectors.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    duplicate_ids = as_table(
        rows.groupBy("vec_id").count().filter("count > 1").select("vec_id")
    )
    rows = rows.filter(
        col("vec_id").isNotNull() & ~exists("vector", lambda x: x.isNull())
    )
    if not duplicate_ids.isEmpty():
        deduplicated = (
            rows.join(duplicate_ids, "vec_id", "left_semi")
            .groupBy("vec_id")
            .agg(F.min("vector"))
        )
        rows = rows.join(duplicate_ids, "vec_id", "left_anti").union(deduplicated)
    norm_expr = f"sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x)) * {1 + _TOLERANCE}"
    bucket_expr = "1000 * ceil(log2(greatest(size(vector), 1))) + ceil(2 * log2(norm))"
    return rows.selectExpr("*", f"greatest({norm_expr}, 1D) AS norm").selectExpr(
        "*", f"{bucket_expr} AS kind"
    )


def _with_score_lower_bounds(
    queries: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Add `floor`, just below each query's `k`-th best score among the highest-norm candidates."""
    max_dims = max(1, _TILE_VALUES // _N_SEEDS)
    eligible = candidates.filter(size("vector") <= max_dims)
    seeds = (
        eligible.orderBy(desc("norm"), "vec_id")
        .limit(_N_SEEDS)
        .toArrow()
        .sort_by("vec_id")
    )
    broadcast_seeds = share(
        queries.sparkSession, seeds, seeds.nbytes, "seed candidates"
    )

    @arrow_udf("double")
    def compute_lower_bounds(ids: pa.Array, vectors: pa.Array) -> pa.Array:
        query_table = pa.table({"vec_id": ids, "vector": vectors})
        lower_bounds = np.full(len(ids), -np.inf)
        for query_slice in (
            slice(start, start + _N_SEEDS) for start in range(0, len(ids), _N_SEEDS)
        ):
            _search_tile(
                query_table[query_slice],
                broadcast_seeds.value,
                k,
                lower_bounds[query_slice],
            )
        return pa.array(lower_bounds - 1)

    return as_table(
        queries.withColumn("floor", compute_lower_bounds("vec_id", "vector"))
    )


@dataclass(frozen=True)
class _Blocks:
    """Hash partitioning of one input: each `kind` bucket maps to blocks `first` through `last`."""

    kinds: list[dict]

    @classmethod
    def of(
        cls,
        vectors: DataFrame,
        pruning_key: Column,
        count_blocks: Callable[[int, int], int],
    ) -> "_Blocks":
        """Size each bucket's blocks by its dimension and store its max `pruning_key` as `reach`."""
        aggregates = count("*").alias("n"), F.max(size("vector")).alias("width")
        bucket_stats = vectors.groupBy("kind").agg(
            *aggregates, F.max(pruning_key).alias("reach")
        )
        buckets = collect_small(bucket_stats, "kinds of vectors")
        offset = 0
        for bucket in buckets:
            n_blocks = count_blocks(
                bucket["n"], max(1, _TILE_VALUES // max(bucket["width"], 1))
            )
            bucket["first"], bucket["last"], offset = (
                offset,
                offset + n_blocks - 1,
                offset + n_blocks,
            )
        return cls(buckets)

    def __len__(self) -> int:
        return self.kinds[-1]["last"] + 1 if self.kinds else 1

    def _listed(self, field: str, element_type: str = "long") -> Column:
        return lit([bucket[field] for bucket in self.kinds]).cast(
            f"array<{element_type}>"
        )

    def own(self) -> Column:
        """Return the block id for each row of this input."""
        bucket_index = array_position(self._listed("kind"), col("kind")).cast("int") - 1
        first, last = (
            get(self._listed(field), bucket_index) for field in ("first", "last")
        )
        return first + pmod(xxhash64("vec_id"), last - first + 1)

    def reaching(self, threshold: Column) -> Column:
        """Return the block ids of all buckets whose max pruning key is at least `threshold`."""
        block_ids = zip_with(
            *map(self._listed, ("first", "last")), lambda a, b: sequence(a, b)
        )
        max_keys = self._listed("reach", "double")
        return flatten(F.filter(block_ids, lambda _, i: get(max_keys, i) >= threshold))


def top_k(queries: DataFrame, candidates: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return each query's top `k` candidates by inner product, or all if there are fewer.

    Both inputs must have `vec_id` and an integer `vector`; other columns are ignored. Returns
    `query_id`, a 1-based `rank`, `vec_id` and the exact `score`, clamped to the range of a long.
    Ties go to the smaller id, and a query never matches its own id. Rows with a null id, vector or
    component are dropped. Duplicate ids keep the lexicographically smallest vector, and shorter
    vectors are zero-padded. Very high-dimensional vectors are bucketed into their own small blocks,
    so they do not reduce the size of other blocks. If either input is empty, no rows are returned.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = queries.sparkSession
    candidates = _prepare_vectors(candidates)
    queries = _with_score_lower_bounds(_prepare_vectors(queries), candidates, k)
    # A candidate needs at least this norm to reach the query's lower bound.
    min_norm = col("floor") / col("norm")
    query_blocks = _Blocks.of(
        queries, -min_norm, lambda n, max_rows: math.ceil(n / max_rows)
    )
    candidate_blocks = _Blocks.of(
        candidates,
        col("norm"),
        lambda n, max_rows: task_count(spark, n, _MIN_TILE_ROWS, max_rows),
    )
    tiled_queries = queries.withColumn("down", query_blocks.own())
    tiled_queries = tiled_queries.withColumn(
        "across", explode(candidate_blocks.reaching(min_norm))
    )
    tiled_candidates = candidates.withColumn("across", candidate_blocks.own())
    tiled_candidates = tiled_candidates.withColumn(
        "down", explode(query_blocks.reaching(-col("norm")))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_group(batches, "tile"):
            tile_offsets = run_offsets(tiles["tile"].to_numpy())
            for tile in (tiles[start:end] for start, end in pairwise(tile_offsets)):
                is_query = tile["floor"].is_valid()
                lower_bounds = tile["floor"].drop_null().to_numpy().copy()
                yield from _search_tile(
                    tile.filter(is_query),
                    tile.filter(pc.invert(is_query)),
                    k,
                    lower_bounds,
                )

    n_partitions = min(
        len(query_blocks) * len(candidate_blocks),
        max(shuffle_partition_count(spark), len(candidate_blocks)),
    )
    matches = (
        tiled_queries.unionByName(tiled_candidates, allowMissingColumns=True)
        .selectExpr(
            f"down * {len(candidate_blocks)} + across AS tile",
            "floor",
            "vec_id",
            "vector",
        )
        .repartitionById(n_partitions, (col("tile") % n_partitions).cast("int"))
        .sortWithinPartitions("tile", "vec_id")
        .mapInArrow(search_partition, "query_id long, vec_id long, score long")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
