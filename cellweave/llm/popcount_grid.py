"""Hamming-distance self-join of 64-bit fingerprints, using a grid index over segment popcounts.

Each fingerprint maps to a point with one axis per segment, whose coordinate is the segment's number
of set bits. Flipping a bit moves the point by one step, so the Manhattan distance between two points
is a lower bound on the Hamming distance between their fingerprints.

A grid over all axes has too many neighboring cells to probe, so the axes are partitioned across a
few grids. The sum of (search radius + 1) over these grids exceeds the maximum distance, so any
matching pair is within the radius on at least one grid. Each point is indexed in one cell per grid
and probes the cells within the radius. Cells grow with the corpus, so a task subdivides large cells
using grids that partition the axes differently. Candidate pairs are filtered by Manhattan distance
and then verified by exact Hamming distance.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cellweave.bounds import broadcast_if_small
from cellweave.llm.components import union_edges
from cellweave.llm.ragged import (
    lengths_to_offsets,
    element_row_indices,
    pairs_in_ranges,
    run_offsets,
)
from cellweave.llm.tasks import shuffle_partition_count, rebatch_by_group
from cellweave.llm.texts import GOLDEN_RATIO_64, mix64
from cellweave.workspace import as_table

SEGMENT_BITS = 2
# Cells with more build or probe rows than this are split into tiles of about this size per side.
_TILE_SIDE = 8192
# Up to this many build rows, brute-force comparison is faster than a grid lookup.
_BRUTE_FORCE_THRESHOLD = 128
# From this row count on, the sparser cells of larger grids outweigh ten times as many probes.
_WIDE_RADIUS_THRESHOLD = 2_000_000_000
# A cell ID is a linear hash of its coordinates. Collisions only add extra candidate pairs.
_STRIDES = mix64(np.arange(1, 65, dtype=np.uint64)).view(np.int64)


def segment_counts(fingerprints: np.ndarray, segment_bits: int) -> np.ndarray:
    """Return the segment popcounts of unsigned fingerprints, with one row per axis."""
    shifts = np.arange(0, 64, segment_bits, dtype=np.uint64)[:, None]
    return np.bitwise_count(
        (fingerprints >> shifts) & ((1 << segment_bits) - 1)
    ).astype(np.int64)


def unary_points(fingerprints: np.ndarray, segment_bits: int) -> np.ndarray:
    """Unary-encode each point as one integer, so an XOR's popcount is the Manhattan distance."""
    counts = segment_counts(fingerprints, segment_bits).astype(np.uint64)
    shifts = np.arange(0, 64, segment_bits, dtype=np.uint64)[:, None]
    return np.bitwise_or.reduce(((np.uint64(1) << counts) - np.uint64(1)) << shifts)


@dataclass(frozen=True)
class Grid:
    """A grid of unit cells over a subset of axes, with search radius `reach`."""

    axes: tuple[int, ...]
    reach: int

    def cells(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the cell containing each point."""
        return _STRIDES[list(self.axes)] @ points[list(self.axes)]

    def moves(self) -> Iterator[tuple[list[int], np.ndarray]]:
        """Yield (axes, steps) offsets to cells within the radius, one per pair of opposite offsets."""
        steps = [step for step in range(-self.reach, self.reach + 1) if step]
        yield [], np.zeros(0, np.int64)
        for n_axes in range(1, self.reach + 1):
            for offset in product(steps, repeat=n_axes):
                if offset[0] > 0 and sum(map(abs, offset)) <= self.reach:
                    for axes in combinations(self.axes, n_axes):
                        yield list(axes), np.array(offset)


def plan_grids(
    max_distance: int, segment_bits: int, reach: int, across: bool = False
) -> list[Grid]:
    """Partition the axes into the fewest grids of radius at most `reach` that find every match.

    Each grid gets consecutive axes or, if `across` is set, axes spread evenly over the full range.
    """
    n_grids = math.ceil((max_distance + 1) / (reach + 1))
    radii = [len(part) - 1 for part in np.array_split(range(max_distance + 1), n_grids)]
    # A grid with a larger radius yields more false positives, so it gets more axes to filter them.
    cum_weights = lengths_to_offsets(np.array(radii) + 2)
    bounds = (cum_weights * (64 // segment_bits) // cum_weights[-1]).tolist()
    axes = np.argsort(
        np.arange(bounds[-1], dtype=np.uint64) * (GOLDEN_RATIO_64 if across else 1)
    ).tolist()
    return [
        Grid(tuple(axes[bounds[i] : bounds[i + 1]]), radii[i]) for i in range(n_grids)
    ]


def _cell_entries(
    fingerprints: DataFrame, grids: list[Grid], segment_bits: int
) -> DataFrame:
    """Emit a build row for each cell containing a fingerprint and a probe row per neighbor probed."""

    def emit_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            points = segment_counts(values.view(np.uint64), segment_bits)
            for grid_id, grid in enumerate(grids):
                cell_ids = grid.cells(points) + grid_id
                for axes, steps in grid.moves():
                    target = points[axes] + steps[:, None]
                    in_bounds = ((target >= 0) & (target <= segment_bits)).all(axis=0)
                    yield pa.record_batch(
                        {
                            "cell": cell_ids[in_bounds] + _STRIDES[axes] @ steps,
                            "fingerprint": values[in_bounds],
                            "resides": np.full(in_bounds.sum(), not axes),
                        }
                    )

    return fingerprints.mapInArrow(
        emit_entries, "cell long, fingerprint long, resides boolean"
    )


def _assign_tiles(entries_df: DataFrame) -> DataFrame:
    """Replace `cell` with a bounded-size `tile` of probe rows (`asks`) and build rows (`hosts`).

    Skewed cells are salted into numbered buckets, with build buckets before probe buckets. Each
    build bucket is paired with itself and every later bucket, one tile per pair. Other cells use a
    single bucket.
    """

    def count_buckets(condition: Column) -> Column:
        return ceil(count_if(condition) / _TILE_SIDE)

    is_build, n_build, n_probe, bucket, other_bucket = map(
        col, ("resides", "r", "v", "own", "other")
    )
    bucket_counts_df = entries_df.groupBy("cell").agg(
        count_buckets(is_build).alias("r"), count_buckets(~is_build).alias("v")
    )
    skewed_df = broadcast_if_small(
        as_table(bucket_counts_df.filter((n_build > 1) | (n_probe > 1)))
    )
    joined_df = (
        entries_df.join(skewed_df, "cell", "left")
        .fillna({"r": 1, "v": 0})
        .filter(n_build > 0)
    )
    row_hash = xxhash64("fingerprint")
    salt = (
        when(is_build, pmod(row_hash, n_build))
        .when(n_probe > 0, n_build + pmod(row_hash, n_probe))
        .otherwise(0)
    )
    other_buckets = sequence(
        lit(0).cast("long"), when(is_build, n_build + n_probe).otherwise(n_build) - 1
    )
    return joined_df.select(
        "*", salt.alias("own"), explode(other_buckets).alias("other")
    ).select(
        xxhash64(
            "cell", least(bucket, other_bucket), greatest(bucket, other_bucket)
        ).alias("tile"),
        "fingerprint",
        (is_build & (bucket <= other_bucket)).alias("hosts"),
        (bucket >= other_bucket).alias("asks"),
    )


def _pairs_within_radius(
    grid: Grid, cells: np.ndarray, probe_rows: np.ndarray, build_rows: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair `probe_rows` with the `build_rows` whose `cells` are within the grid's search radius."""
    probe_rows, build_rows = (
        rows[np.argsort(cells[rows])] for rows in (probe_rows, build_rows)
    )
    probe_cells = cells[probe_rows]
    build_cells = cells[build_rows]
    shifts = np.array([_STRIDES[axes] @ steps for axes, steps in grid.moves()])
    for shift in np.union1d(shifts, -shifts):
        starts, ends = (
            np.searchsorted(build_cells, probe_cells + shift, side)
            for side in ("left", "right")
        )
        for probe_idx, build_idx in pairs_in_ranges(starts, ends - starts):
            yield probe_rows[probe_idx], build_rows[build_idx]


def iter_candidate_pairs(
    tiles: pa.Table, max_distance: int, segment_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate (probe, build) row pairs per tile, including all pairs within `max_distance`.

    Build rows must come first in each tile. If there are few, each probe row is paired with all
    preceding build rows. Otherwise, it is paired with those within the radius on secondary grids,
    which partition the axes differently from the grid that produced the tile.
    """
    tile_ids, is_build, is_probe = (
        tiles[name].to_numpy() for name in ("tile", "hosts", "asks")
    )
    tile_offsets = run_offsets(tile_ids)
    tile_idx = element_row_indices(np.diff(tile_offsets))
    n_build_rows = np.add.reduceat(is_build, tile_offsets[:-1], dtype=np.int64)[
        tile_idx
    ]
    is_large = n_build_rows > _BRUTE_FORCE_THRESHOLD
    n_preceding = np.minimum(
        n_build_rows, np.arange(len(tile_ids)) - tile_offsets[tile_idx]
    )
    yield from pairs_in_ranges(
        tile_offsets[tile_idx], np.where(is_probe & ~is_large, n_preceding, 0)
    )
    if is_large.any():
        points = segment_counts(
            tiles["fingerprint"].to_numpy().view(np.uint64), segment_bits
        )
        sides = np.flatnonzero(is_large & is_probe), np.flatnonzero(is_large & is_build)
        for grid in plan_grids(max_distance, segment_bits, reach=1, across=True):
            yield from _pairs_within_radius(grid, tile_ids + grid.cells(points), *sides)


def _build_spanning_forest(
    tiles: pa.Table, max_distance: int, segment_bits: int
) -> pa.RecordBatch:
    """Return spanning forest edges for the pairs in each tile that are within `max_distance`."""
    values, nodes = np.unique(tiles["fingerprint"].to_numpy(), return_inverse=True)
    bits = values.view(np.uint64)
    points = unary_points(bits, segment_bits)[nodes]
    roots = np.arange(len(values))
    for probe_rows, build_rows in iter_candidate_pairs(
        tiles, max_distance, segment_bits
    ):
        in_range = (
            np.bitwise_count(points[probe_rows] ^ points[build_rows]) <= max_distance
        )
        left = nodes[probe_rows[in_range]]
        right = nodes[build_rows[in_range]]
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        roots = union_edges(roots, left[is_match], right[is_match])
    is_non_root = roots != np.arange(len(values))
    return pa.record_batch({"a": values[roots[is_non_root]], "b": values[is_non_root]})


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segment_bits: int = SEGMENT_BITS,
    reach: int | None = None,
) -> DataFrame:
    """Return edges `a`, `b` with the same connected components as all pairs within `max_distance` bits.

    `fingerprints` must be a materialized table of distinct longs. Each task reduces its pairs to a
    spanning forest, so the edge count of a near-duplicate cluster grows linearly, not quadratically.
    `segment_bits` (a proper divisor of 64) and the search radius `reach` affect only performance,
    never the resulting components.
    """
    if segment_bits not in (1, 2, 4, 8, 16, 32):
        raise ValueError("segment_bits must be a proper divisor of 64")
    if reach is None:
        reach = 1 if fingerprints.count() < _WIDE_RADIUS_THRESHOLD else 2
    grids = plan_grids(max_distance, segment_bits, reach)
    tiles_df = _assign_tiles(
        _cell_entries(fingerprints.select("fingerprint"), grids, segment_bits)
    )

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_group(batches, "tile"):
            yield _build_spanning_forest(table, max_distance, segment_bits)

    partitioned_df = tiles_df.repartition(
        shuffle_partition_count(tiles_df.sparkSession), "tile"
    )
    sorted_df = partitioned_df.sortWithinPartitions("tile", desc("hosts"))
    return sorted_df.mapInArrow(emit_edges, "a long, b long")
