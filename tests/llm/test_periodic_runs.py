"""Test periodic run detection against a brute-force search. All texts are synthetic."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellweave.llm import periodic_runs
from cellweave.llm.block_matching import occurrences
from cellweave.llm.periodic_runs import RunThresholds, find_runs, find_runs_in_codes
from cellweave.llm.ragged import lengths_to_offsets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    make_random_text,
    load_sample_rows,
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_runs(words, thresholds=RunThresholds()):
    """Return `(start, length, period)` for each maximal run, using its smallest period."""
    vocab = {}
    codes = np.array([vocab.setdefault(word, len(vocab)) for word in words])
    runs = {}
    for period in range(1, len(words) // thresholds.min_repeats + 1):
        edges = np.flatnonzero(
            np.diff(np.r_[False, codes[period:] == codes[:-period], False])
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + period
        is_long_enough = lengths >= max(
            thresholds.min_words, thresholds.min_repeats * period
        )
        for span in zip(
            starts[is_long_enough].tolist(),
            lengths[is_long_enough].tolist(),
            strict=True,
        ):
            runs.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in runs.items()), key=lambda r: (r[0], r[2])
    )


def collapse_runs(words, runs):
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def assert_result_matches_brute_force(spark, rows):
    expected = []
    for doc_id, text in rows:
        runs = brute_force_runs(words := split_words(text))
        expected.append((doc_id, len(words), runs, collapse_runs(words, runs)))
    actual = find_runs(documents(spark, rows)).collect()
    actual = [
        (doc_id, n, list(map(tuple, runs)), text) for doc_id, n, runs, text in actual
    ]
    assert sort_rows(actual) == sort_rows(expected)


def assert_runs_match_brute_force(texts, thresholds):
    offsets = lengths_to_offsets(np.array([len(text) for text in texts], int))
    expected = [
        [offset + start, offset + start + length, period]
        for offset, text in zip(offsets, texts, strict=False)
        for start, length, period in brute_force_runs(text, thresholds)
    ]
    assert (
        find_runs_in_codes(
            np.array(sum(texts, []), np.int32), offsets, thresholds
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("size", "nearest"), [(1, 1), (4, 0), (8, 8), (32, 32), (16, 48)]
)
@pytest.mark.parametrize("alphabet", [(0, 1), (5, 2**31 - 1)])
def test_convolution_search_matches_brute_force(size, nearest, alphabet):
    codes = np.random.default_rng(size).choice(
        np.array(alphabet, np.int32), 3000, p=[0.95, 0.05]
    )
    starts = np.arange(0, 2800, size)
    expected = [
        (block_id, distance)
        for block_id, start in enumerate(starts)
        for distance in range(max(nearest, 1), nearest + size)
        if (codes[start:][:size] == codes[start + distance :][:size]).all()
    ]
    assert (
        list(zip(*occurrences(codes, starts, size, nearest), strict=True)) == expected
    )


def test_collision_modulo_one_prime_is_not_a_match():
    block_ids, _ = occurrences(
        np.array([0, 469_762_049, 469_762_049]), np.arange(2), 1, 1
    )
    assert block_ids.tolist() == [1]


NESTED_REPEATS = st.recursive(
    st.lists(st.integers(0, 2), min_size=1, max_size=5),
    lambda parts: st.lists(
        st.tuples(parts, st.integers(1, 13)), min_size=1, max_size=3
    ).map(lambda repeats: sum((part * count for part, count in repeats), [])[:700]),
)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(NESTED_REPEATS | st.just([]), max_size=3),
    st.sampled_from(
        [
            RunThresholds(),
            RunThresholds(),
            RunThresholds(0, 2),
            RunThresholds(7, 2),
            RunThresholds(50, 5),
        ]
    ),
)
def test_nested_repeats_match_brute_force(texts, thresholds):
    assert_runs_match_brute_force(texts, thresholds)


@pytest.mark.parametrize("largest_block", [periodic_runs.MAX_BLOCK, 8])
def test_finds_minimum_length_runs_at_every_alignment(monkeypatch, largest_block):
    monkeypatch.setattr(periodic_runs, "MAX_BLOCK", largest_block)
    texts = [
        [
            *range(100, 100 + prefix_len),
            *np.resize(np.arange(period), max(24, 3 * period) - n_missing),
        ]
        for period in (1, 7, 8, 9, 15, 16, 17, 31, 32, 33, 64)
        for prefix_len in range(0, 66)
        for n_missing in (0, 1)
    ]
    assert_runs_match_brute_force(texts, RunThresholds())


def test_extension_cost_is_linear_for_long_nested_runs(monkeypatch):
    comparison_counts = []
    original_fn = periodic_runs._agreeing

    def count_comparisons(*args):
        comparison_counts.append((counts := original_fn(*args)).sum())
        return counts

    monkeypatch.setattr(periodic_runs, "_agreeing", count_comparisons)
    codes = np.tile(np.r_[np.zeros(99_999, np.int32), 1], 3)
    assert find_runs_in_codes(codes, np.array([0, 300_000])).tolist() == [
        [0, 99_999, 1],
        [0, 300_000, 100_000],
        [100_000, 199_999, 1],
        [200_000, 299_999, 1],
    ]
    assert sum(comparison_counts) < len(codes)


def test_runs_and_collapsed_text_match_known_example(spark):
    text = "Once\tupon " + "a time " * 12 + "a END\n" + "ha " * 23 + "Ha"
    [row] = find_runs(documents(spark, [(1, text)])).collect()
    assert row.runs == [(2, 25, 2)]
    assert row.collapsed == "Once upon a time END " + "ha " * 23 + "Ha"


def test_edge_case_duplicate_and_very_long_rows(spark):
    periodic_text = "🙂 é\x00 no\xa0break\x0b" * 9
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, periodic_text),
        (50, periodic_text),
        (50, periodic_text),
        (50, "x " * 24),
    ]
    assert_result_matches_brute_force(
        spark,
        [*rows, (60, f"{make_random_text(1, 9_000)} " * 3 + make_random_text(2, 500))],
    )
    [row] = find_runs(
        documents(spark, [(1, f"{make_random_text(3, 70_000)} " * 3)])
    ).collect()
    assert (row.runs, row.collapsed) == (
        [(0, 210_000, 70_000)],
        make_random_text(3, 70_000),
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_table_and_null_text(spark, rows):
    assert_result_matches_brute_force(spark, rows)


def test_sample_documents_match_brute_force_without_shuffle(spark, sample_dir):
    rows = load_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert_result_matches_brute_force(spark, rows)
    plan = (
        find_runs(documents(spark, rows))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Exchange" not in plan
