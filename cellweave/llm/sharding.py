"""Size-balanced sharding that co-locates linked documents, using only DataFrame operations.

Uses balanced label propagation (Ugander and Backstrom, 2013). Linked documents start in random
shards. In each round they request a move to the shard with most of their neighbors, and a quota
for each pair of shards accepts as many requests as shard capacity allows. Unlinked documents then
fill the remaining capacity.
"""

import logging
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    max_by,
    md5,
    pmod,
    shiftright,
    struct,
    try_divide,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from cellweave.bounds import MAX_LOOKUP_ROWS, task_count
from cellweave.operators.ordering import with_bucketed_running_total
from cellweave.workspace import as_table, discard

logger = logging.getLogger(__name__)

N_SHARDS = 40
MAX_SHARDS = 100_000
RECORD_OVERHEAD_BYTES = 16

# Move requests of similar priority are hashed into this many buckets, each accepted as a unit.
_N_LOTS = 256
# If any document exceeds this fraction of a shard, assign small documents last to improve balance.
_COARSE_SHARE = 0.01
_MIDPOINT_EXPR = "before + size / 2"
_ROWS_PER_TASK = (10_000, 4_000_000)


@dataclass(frozen=True)
class _Graph:
    """Undirected graph stored as (`doc_id`, `neighbor`) edges in both directions."""

    edges: DataFrame
    n_edges: int

    def stored(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame with at most one row per node to truncate its lineage."""
        return as_table(
            df.coalesce(task_count(df.sparkSession, self.n_edges, *_ROWS_PER_TASK))
        )

    def streamed(self, df: DataFrame) -> DataFrame:
        """Coalesce `df` to one partition if the graph is small, to avoid shuffles in a round."""
        return df.coalesce(1) if self.n_edges <= MAX_LOOKUP_ROWS else df

    def lookup(self, df: DataFrame) -> DataFrame:
        """Broadcast `df` if the graph is small. Otherwise AQE handles the join skew from hubs."""
        return broadcast(df) if self.n_edges <= MAX_LOOKUP_ROWS else df

    def requests(self, assignments: DataFrame) -> DataFrame:
        """Return documents that have `gain` more neighbors in a `target` shard than in their own.

        `crowd` is the floored log2 of the minimum degree among the neighbors in `target`.
        """
        neighbor_shards = assignments.selectExpr(
            "doc_id AS neighbor", "shard AS target", "degree"
        )
        neighbors = self.streamed(self.edges).join(
            self.lookup(neighbor_shards), "neighbor"
        )
        neighbor_counts = neighbors.groupBy("doc_id", "target").agg(
            count("*").alias("count"), floor(log2(F.min("degree"))).alias("crowd")
        )
        local_count = F.sum(
            when(col("target") == col("shard"), col("count")).otherwise(0)
        )
        rank_key = struct("count", xxhash64("doc_id", "target"))
        best_target_aggs = [
            max_by(name, rank_key).alias(name) for name in ("target", "crowd")
        ]
        return (
            neighbor_counts.join(self.lookup(assignments), "doc_id")
            .groupBy(*assignments.columns)
            .agg(*best_target_aggs, (F.max("count") - local_count).alias("gain"))
            .filter("gain > 0")
        )

    def unopposed(self, requests: DataFrame, hubs_first: bool) -> DataFrame:
        """Drop conflicting requests, since two neighbors moving at once might just swap shards."""
        priorities = requests.select("doc_id", struct("degree", "doc_id"))
        doc_priorities = priorities.toDF("doc_id", "own")
        neighbor_priorities = priorities.toDF("neighbor", "other")
        request_edges = self.streamed(self.edges).join(
            self.lookup(doc_priorities), "doc_id"
        )
        conflicts = request_edges.join(self.lookup(neighbor_priorities), "neighbor")
        deferred = conflicts.filter(
            "own < other" if hubs_first else "own > other"
        ).select("doc_id")
        return requests.join(self.lookup(deferred.distinct()), "doc_id", "left_anti")


def _select_moves_within_quota(
    graph: _Graph, requests: DataFrame, assignments: DataFrame, capacity: float
) -> DataFrame:
    """Select the move requests that fit the quotas, prioritizing edge-cut reduction per byte.

    Two shards may swap equal byte counts; a shard's free capacity is split among the other requests.
    Neighbors of hubs go last, as they could fill a shard before a small group is fully co-located.
    """
    requests = graph.streamed(requests).withColumns(
        {
            "cost": floor(log2(greatest("size", lit(1)) / col("gain"))),
            "lot": pmod(xxhash64("doc_id", "shard"), _N_LOTS),
        }
    )
    pair_keys = ["shard", "target"]
    bucket_keys = ["shard", "target", "crowd", "cost", "lot"]
    flows = requests.groupBy(*pair_keys).agg(F.sum("size").alias("asked"))
    pair_total = F.sum("asked").over(
        Window.partitionBy(least(*pair_keys), greatest(*pair_keys))
    )
    flows = flows.withColumn("exchanged", least("asked", pair_total - col("asked")))
    free_bytes = greatest(capacity - F.sum("size"), lit(0.0)).alias("room")
    free_capacity = (
        graph.streamed(assignments)
        .groupBy(col("shard").alias("target"))
        .agg(free_bytes)
    )
    surplus = col("asked") - col("exchanged")
    extra_quota = try_divide(
        col("room") * surplus, F.sum(surplus).over(Window.partitionBy("target"))
    )
    quota = (col("exchanged") + zeroifnull(extra_quota)).alias("quota")
    quotas = flows.join(broadcast(free_capacity), "target").select(*pair_keys, quota)
    running_total = F.sum("bytes").over(
        Window.partitionBy(*pair_keys).orderBy("crowd", "cost", "lot")
    )
    buckets = (
        requests.groupBy(*bucket_keys)
        .agg(F.sum("size").alias("bytes"))
        .withColumn("so_far", running_total)
    )
    accepted = (
        buckets.join(graph.lookup(quotas), pair_keys)
        .filter("so_far <= quota")
        .select(*bucket_keys)
    )
    return requests.join(graph.lookup(accepted), bucket_keys, "left_semi").select(
        "doc_id", "target", "gain"
    )


def propagate_labels(
    df: DataFrame,
    links: DataFrame,
    n_shards: int,
    capacity: float,
    max_rounds: int | None = None,
) -> DataFrame:
    """Assign a `shard` to every linked `doc_id` in `df` by balanced label propagation.

    Every move reduces the edge cut, so the loop converges. Priority alternates between hubs and
    leaves, and iteration stops when neither has a move accepted. Set `max_rounds` to stop earlier.
    """
    both_directions = array(
        *[expr(f"struct({a} AS doc_id, {b} AS neighbor)") for a, b in ("ab", "ba")]
    )
    edges = as_table(links.filter("a != b").select(inline(both_directions)).distinct())
    graph = _Graph(edges, edges.count())
    degrees = edges.groupBy("doc_id").agg(count("*").alias("degree"))
    nodes = df.join(graph.lookup(degrees), "doc_id").groupBy("doc_id", "degree")
    initial_shard = pmod(xxhash64("doc_id"), n_shards).cast("int")
    assignments = graph.stored(
        nodes.agg(F.sum("size").alias("size")).withColumn("shard", initial_shard)
    )
    gains = []
    while len(gains) != max_rounds and gains[-2:] != [0, 0]:
        requests = graph.stored(graph.requests(assignments))
        if requests.isEmpty():
            break
        candidates = graph.stored(
            graph.unopposed(requests, hubs_first=len(gains) % 2 == 1)
        )
        moves = graph.stored(
            _select_moves_within_quota(graph, candidates, assignments, capacity)
        )
        updated = assignments.join(graph.lookup(moves), "doc_id", "left")
        updated = updated.withColumn("shard", coalesce("target", "shard"))
        previous = assignments
        assignments = graph.stored(updated.select(*assignments.columns))
        gains.append(graph.streamed(moves).agg(F.sum("gain")).first()[0] or 0)
        logger.info(
            "round %d mended %d of %d links", len(gains), gains[-1], graph.n_edges // 2
        )
        discard(previous, requests, candidates, moves)
    return assignments.select("doc_id", "shard")


def _with_running_total(
    df: DataFrame, by: list[str], weight: Column, n_rows: int
) -> DataFrame:
    """Add `before`, the running total in hash order, using about sqrt(`n_rows`) buckets."""
    row_hash = xxhash64(*df.columns)
    bucket = shiftright(row_hash, 63 - n_rows.bit_length() // 2)
    return with_bucketed_running_total(
        df, by, [bucket], [row_hash, *df.columns], weight, "before"
    )


def _interval_index(position: Column, starts: list[float]) -> Column:
    """Binary search the ascending `starts` for the index of the last value <= `position`."""
    steps = lit([1 << bit for bit in reversed(range(len(starts).bit_length()))])

    def bisect(index: Column, step: Column) -> Column:
        return when(get(lit(starts), index + step) <= position, index + step).otherwise(
            index
        )

    return aggregate(steps, lit(0), bisect)


def _assign_remaining_rows(
    assigned: DataFrame, unassigned: DataFrame, n_shards: int, capacity: float
) -> DataFrame:
    """Add `unassigned` rows to `assigned`, filling shards in proportion to their free capacity."""
    shard_sizes = dict(assigned.groupBy("shard").agg(F.sum("size")).collect())
    free_bytes = [
        max(capacity - shard_sizes.get(shard, 0), 0.0) for shard in range(n_shards)
    ]
    n_rows, n_bytes = unassigned.agg(count("*"), zeroifnull(F.sum("size"))).first()
    scale = n_bytes / (sum(free_bytes) or 1)
    shard = _interval_index(
        expr(_MIDPOINT_EXPR),
        [scale * offset for offset in accumulate([0.0, *free_bytes[:-1]])],
    )
    newly_assigned = _with_running_total(unassigned, [], col("size"), n_rows).select(
        *unassigned.columns, shard
    )
    return as_table(assigned.union(newly_assigned))


def assign_balanced_shards(
    df: DataFrame,
    links: DataFrame,
    n_shards: int = N_SHARDS,
    max_rounds: int | None = None,
) -> DataFrame:
    """Add `shard` and `slot`, the zero-based index within a shard, to a narrow, materialized table.

    `df` has `doc_id`, a positive `size` and any simple pass-through columns; `links` has id pairs
    in `a` and `b`. Every shard ends up within about one document of the mean size, so a group
    larger than a shard is split. Self-links and links to unknown or null ids are ignored.
    """
    if not 0 < n_shards <= MAX_SHARDS:
        raise ValueError(f"n_shards must be between 1 and {MAX_SHARDS}")
    columns = df.drop("shard", "slot").columns
    df = df.select("doc_id", "size", struct(*columns).alias("carried"))
    stats = df.agg(count("*"), F.sum("size"), F.max("size")).first()
    n_rows, n_bytes, max_size = (value or 0 for value in stats)
    capacity = n_bytes / n_shards
    assignments = propagate_labels(df, links, n_shards, capacity, max_rounds)

    # Rows that overflow a shard's capacity are redistributed along with the unlinked documents.
    linked = _with_running_total(
        df.join(assignments, "doc_id"), ["shard"], col("size"), n_rows
    )
    linked = as_table(linked.withColumn("fits", expr(_MIDPOINT_EXPR) <= capacity))
    assigned = linked.filter("fits").select(*df.columns, "shard")
    unassigned = df.join(assignments, "doc_id", "left_anti").select(*df.columns)
    unassigned = unassigned.union(linked.filter("NOT fits").select(*df.columns))
    if max_size > _COARSE_SHARE * capacity:
        is_large = col("size") > n_bytes / n_rows
        assigned = _assign_remaining_rows(
            assigned, unassigned.filter(is_large), n_shards, capacity
        )
        unassigned = unassigned.filter(~is_large)
    sharded = _assign_remaining_rows(assigned, unassigned, n_shards, capacity)
    numbered = _with_running_total(sharded, ["shard"], lit(1), n_rows // n_shards)
    return numbered.select("carried.*", "shard", col("before").alias("slot"))


def build_duplicate_edges(df: DataFrame, digest_col: str) -> DataFrame:
    """Link each duplicate to the smallest `doc_id` with the same non-null digest.

    Each group forms a star graph, which avoids generating all pairs.
    """
    groups = df.groupBy(digest_col).agg(
        F.min("doc_id").alias("a"), F.max("doc_id").alias("last")
    )
    canonical_ids = as_table(groups.filter("a != last").drop("last"))
    return df.join(canonical_ids, digest_col).select("a", col("doc_id").alias("b"))


def shard_documents(
    docs: DataFrame, n_shards: int = N_SHARDS, links: DataFrame | None = None
) -> DataFrame:
    """Assign documents to byte-balanced shards, co-locating identical texts or the given `links`.

    Returns one row per row of `docs`: `doc_id`, `size` (UTF-8 bytes plus per-record overhead),
    `text_crc32`, `shard` and `slot`. A null text counts as zero bytes and matches no other text.
    Duplicate rows and rows with a null id each get their own slot. Texts are never split, so a very
    long one may push its shard above the mean by its size. Hashes break ties between shards and
    determine slot order. Empty input returns no rows. Other columns are ignored.
    """
    text = col("text").cast("string").cast("binary")
    content = coalesce(text, lit(b""))
    metadata = as_table(
        docs.select(
            col("doc_id").cast("long"),
            (length(content).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
            crc32(content).alias("text_crc32"),
            unhex(md5(text)).alias("digest"),
        )
    )
    links = build_duplicate_edges(metadata, "digest") if links is None else links
    return assign_balanced_shards(metadata.drop("digest"), links, n_shards)
