"""Test that sharding is balanced, co-locates linked documents and needs no Python workers."""

import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa

from cellweave.llm import queries, sharding
from cellweave.llm.sharding import assign_balanced_shards, shard_documents
from cellweave.workspace import as_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    make_random_text,
    load_sample_rows,
)


def assert_balanced_and_contiguous(rows, n_shards):
    loads, slots = Counter(), defaultdict(list)
    for row in rows:
        loads[row.shard] += row.size
        slots[row.shard].append(row.slot)
    mean_load = loads.total() / n_shards
    max_size = max(row.size for row in rows)
    assert set(loads) <= set(range(n_shards))
    assert all(abs(loads[shard] - mean_load) <= max_size for shard in range(n_shards))
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )


def expected_record_metadata(rows):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    return sort_rows(
        (doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in encoded
    )


def test_query_shards_sample_without_python_workers(
    spark, sample_dir, monkeypatch, capsys
):
    monkeypatch.setattr(sharding, "as_table", lambda df: df.explain() or as_table(df))
    result_df = queries.balanced_sharding(spark, sample_dir)
    result_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
    rows = result_df.collect()
    texts = dict(load_sample_rows(sample_dir, "documents", "doc_id", "text"))
    assert sort_rows(row[:3] for row in rows) == expected_record_metadata(texts.items())
    assert {(row.law, row.grown_shard) for row in rows} == {("bytes", None)}
    assert_balanced_and_contiguous(rows, 40)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_splits_oversized_group_and_colocates_small_groups(spark):
    paired_texts = [make_random_text(i, 10) for i in range(100)]
    texts = [
        *paired_texts,
        *paired_texts,
        *[make_random_text("hot", 10)] * 300,
        *(make_random_text(-i, 10) for i in range(101, 500)),
    ]
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS),
        (0, paired_texts[0]),
        (None, paired_texts[1]),
        (None, None),
        (None, None),
    ]
    assignments = shard_documents(documents(spark, rows), 8).collect()
    assert sort_rows(row[:3] for row in assignments) == expected_record_metadata(rows)
    assert_balanced_and_contiguous(assignments, 8)
    shard_by_doc = {row.doc_id: row.shard for row in assignments}
    assert sum(shard_by_doc[i] == shard_by_doc[i + 100] for i in range(100)) >= 95


def test_label_propagation_cuts_far_fewer_edges_than_random_assignment(spark):
    rng = random.Random(0)
    edges = [(a, a // 6 * 6 + b) for a in range(1200) for b in rng.sample(range(6), 3)]
    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edges, strict=True)), ["a", "b"])
    )
    docs_df = spark.range(1200).selectExpr("id AS doc_id", "50 + id % 7 AS size")
    cut_sizes = []
    for max_rounds in (0, 6):
        assignments = assign_balanced_shards(docs_df, edges_df, 4, max_rounds).collect()
        assert_balanced_and_contiguous(assignments, 4)
        shard_by_doc = {row.doc_id: row.shard for row in assignments}
        cut_sizes.append(sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges))
    assert cut_sizes[1] < cut_sizes[0] / 3


def test_colocates_small_groups_despite_hot_key(spark):
    text_expr = "if(id < 900, 'triple ' || (id div 3), if(id < 60900, 'hot', 'own ' || id)) AS text"
    result_df = shard_documents(
        spark.range(180_000).selectExpr("id AS doc_id", text_expr)
    )
    assert (
        result_df.where("doc_id < 900")
        .selectExpr("doc_id div 3", "shard")
        .distinct()
        .count()
        == 300
    )


def get_one_of_two_shards(spark, edges, n_rows):
    """Split equal-sized documents into two balanced shards and return the doc ids in shard 1.

    The input includes columns whose names collide with the operator's intermediate columns.
    """
    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edges, strict=True)), ["a", "b"])
    )
    docs_df = spark.range(n_rows).selectExpr(
        "id doc_id", "1 AS size", "-id AS before", "id AS fits"
    )
    assignments = assign_balanced_shards(docs_df, edges_df, 2).collect()
    assert sorted(row[:4] for row in assignments) == [
        (i, 1, -i, i) for i in range(n_rows)
    ]
    assert sum(row.shard for row in assignments) == n_rows // 2
    return {row.doc_id for row in assignments if row.shard}


def count_cut_edges(shard, edges):
    return sum((a in shard) != (b in shard) for a, b in edges)


def test_oversized_component_gets_minimum_balanced_cut(spark, monkeypatch):
    monkeypatch.setattr(sharding, "MAX_LOOKUP_ROWS", 0)
    edges = [(0, leaf) for leaf in range(1, 11)]
    min_cut = min(count_cut_edges(shard, edges) for shard in combinations(range(16), 8))
    assert (
        count_cut_edges(get_one_of_two_shards(spark, edges, 16), edges) == min_cut == 3
    )


def test_no_move_within_capacity_reduces_edge_cut(spark):
    edges = [*combinations(range(4), 2), *combinations(range(4, 7), 2), (7, 8), (8, 9)]
    shard = get_one_of_two_shards(spark, edges, 18) & set(range(10))
    candidates = [shard ^ {i} for i in range(10) if 1 <= len(shard ^ {i}) <= 9]
    assert count_cut_edges(shard, edges) <= min(
        count_cut_edges(candidate, edges) for candidate in candidates
    )


def test_oversized_document_and_empty_table(spark):
    assignments = shard_documents(
        documents(spark, [(1, "x" * 3_000_000), (2, "y")])
    ).collect()
    assert_balanced_and_contiguous(assignments, 40)
    assert shard_documents(documents(spark, [])).collect() == []
