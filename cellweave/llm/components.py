"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020).

In each round, every task finds the local components of its partition's edges. Each node is merged
into the locally connected node with the lowest random rank, and the remaining edges pass to the
next round. A constant fraction of the nodes is eliminated per round, so the number of rounds is
logarithmic in the size of the largest component, and no component has to fit in a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least, min_by

from cellweave.llm.texts import mix64
from cellweave.workspace import as_table, discard

_EDGES_PER_BATCH = 1 << 20


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to a union-find forest mapping each node to the smallest node in its component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_to_stars(edges: list[pa.RecordBatch], salt: int) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [batch[side].to_numpy() for side in ("a", "b") for batch in edges]
    )
    ranks = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(salt)).view(np.int64)
    ranks, first_indices, node_indices = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    roots = union_edges(np.arange(len(ranks)), *np.split(node_indices, 2))
    return pa.record_batch({"node": nodes, "root": nodes[roots], "rank": ranks[roots]})


def _contract_partitions(edges: DataFrame, salt: int) -> DataFrame:
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _EDGES_PER_BATCH:
                yield _contract_to_stars(buffer, salt)
                buffer = []
        if buffer:
            yield _contract_to_stars(buffer, salt)

    return edges.mapInArrow(contract, "node long, root long, rank long")


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each `node` of the undirected edges `(a, b)` its component representative as `label`.

    Only each round's table of representatives stays materialized, and these shrink every round.
    """
    round_labels, temp_tables = [], []
    while not round_labels or not edges.isEmpty():
        stars = as_table(_contract_partitions(edges, salt=len(round_labels)))
        representatives = as_table(
            stars.groupBy("node").agg(min_by("root", "rank").alias("label"))
        )
        round_labels.append(representatives)
        relabeled = stars.join(representatives.toDF("node", "a"), "node")
        relabeled = relabeled.join(representatives.toDF("root", "b"), "root")
        endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
        edges = as_table(relabeled.filter("a != b").select(*endpoints).distinct())
        discard(stars, *temp_tables)
        temp_tables = [edges]
    discard(*temp_tables)
    labels = round_labels.pop()
    for representatives in reversed(round_labels):
        joined = representatives.join(labels.toDF("label", "final"), "label", "left")
        labels = joined.select("node", coalesce("final", "label").alias("label"))
    return labels
