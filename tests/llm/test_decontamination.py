"""Test multi-pattern search against `startswith` and decontamination against exact n-gram sets."""

import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from cellweave.llm import queries
from cellweave.llm.decontamination import (
    MAX_PASS_BYTES,
    drop_contaminated,
    find_contamination,
)
from cellweave.llm.queries_sql import BENCHMARK_DECONTAMINATION_SQL
from cellweave.llm.texts import Texts, sliding_uint64
from cellweave.llm.wu_manber import PatternSet
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, sort_rows, make_random_text

QUESTION_WORDS = make_random_text("question", 25).split()
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION_WORDS)),
    (10, " ".join(QUESTION_WORDS)),
    (9, " ".join(QUESTION_WORDS[:12])),
    (3, "two, words!"),
    (4, "X"),
    (5, "?!"),
    (6, None),
    (7, ""),
    (None, "an item without any id"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    ",\n".join(QUESTION_WORDS[1:11]).encode().upper().decode(),
    " ".join(QUESTION_WORDS[15:] + ["gap"] + QUESTION_WORDS),
    # Near misses: a 10-gram split across two documents, and one that starts mid-word.
    *(
        " ".join(QUESTION_WORDS[:9]),
        " ".join(QUESTION_WORDS[9:12]),
        "un" + " ".join(QUESTION_WORDS[:10]),
    ),
    "An item without any id.",
    "x " * 3000,
    f"{make_random_text('long', 250_000)} {' '.join(QUESTION_WORDS[-10:])}",
]
ROWS = [*enumerate(TEXTS), (3, "x"), (None, "two words")]


def benchmark(spark, items=BENCHMARK_ITEMS):
    ids = [item_id for item_id, _ in items]
    texts = [text for _, text in items]
    columns = {
        "item_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table({**columns, "doc_id": columns["item_id"]}))


def tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(rows, items):
    ngram_index = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, min(len(words), 1))):
            ngram_index.setdefault(words[start : start + 10], set()).add(item_id)
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        match_mask, matched_ids = bytearray(len(words)), set()
        for width in set(map(len, ngram_index)):
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(words[start : start + width]):
                    match_mask[start : start + width] = b"\1" * width
                    matched_ids |= item_ids
        spans = [run.span() for run in re.finditer(b"\1+", match_mask)]
        yield doc_id, len(words), sum(match_mask), spans, sorted(
            map(str, matched_ids - {None})
        )


@given(
    st.text("ab", max_size=1500),
    st.lists(st.tuples(st.integers(0, 99), st.integers(1, 90))),
)
@examples(deadline=None)
def test_search_matches_brute_force(text, slices):
    data = (text * 12).encode()
    patterns = [
        data[start : start + size] + b"a" * (start % 2) or b"c"
        for start, size in slices
    ]
    packed = Texts.of(patterns)
    matches = PatternSet(packed.data, packed.offsets[:-1], packed.lengths).find(
        Texts.of([data]).data
    )
    pairs = (
        (pos, pattern_id)
        for pos in range(len(data))
        for pattern_id in range(len(patterns))
    )
    assert sorted(zip(*matches, strict=True)) == [
        p for p in pairs if data.startswith(patterns[p[1]], p[0])
    ]


def test_shift_table_prunes_nearly_all_positions():
    packed = Texts.of(make_random_text(i, 12) for i in range(200))
    text = Texts.of([make_random_text("text", 20_000)]).data
    [tables] = PatternSet(packed.data, packed.offsets[:-1], packed.lengths).tables
    assert len(tables.stops(sliding_uint64(text))) < len(text) / 1000


@pytest.mark.parametrize("n_items", [100, 10_000])
def test_candidate_count_does_not_grow_with_items_sharing_a_prefix(n_items):
    prefix = " which of the following statements is true of number"
    packed = Texts.of(f"{prefix} {i} " for i in range(n_items))
    text = Texts.of([f"{prefix} none{prefix} 7x{prefix} 7 " * 500]).data
    [tables] = PatternSet(packed.data, packed.offsets[:-1], packed.lengths).tables
    assert (
        sum(len(positions) for positions, _ in tables.candidates(sliding_uint64(text)))
        == 500
    )


@pytest.mark.parametrize("max_pass_bytes", [MAX_PASS_BYTES, 100])
def test_edge_cases_match_brute_force_in_single_or_multiple_passes(
    spark, max_pass_bytes
):
    result_df = find_contamination(
        documents(spark, ROWS), benchmark(spark), 10, max_pass_bytes
    )
    rows = [
        (*row[:3], list(map(tuple, row.spans)), row.item_ids)
        for row in result_df.collect()
    ]
    assert sort_rows(rows) == sort_rows(
        brute_force_contamination(ROWS, BENCHMARK_ITEMS)
    )


def test_drop_contaminated_keeps_only_clean_documents(spark):
    docs_df = documents(spark, ROWS)
    clean_df = drop_contaminated(docs_df, benchmark(spark))
    assert clean_df.dtypes == docs_df.dtypes
    expected = [
        (row[0], "_found")
        for row in brute_force_contamination(ROWS, BENCHMARK_ITEMS)
        if not row[2]
    ]
    assert sort_rows(clean_df.select("doc_id", "_found").collect()) == sort_rows(
        expected
    )


def test_empty_tables(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).collect() == []
    assert (
        drop_contaminated(documents(spark, ROWS[:12]), benchmark(spark, [])).count()
        == 12
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, BENCHMARK_DECONTAMINATION_SQL)
    assert True in expected["contaminated"].to_pylist()
    assert_same_rows(queries.benchmark_decontamination(spark, sample_dir), expected)
