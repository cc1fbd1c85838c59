"""Test suffix sorting against a naive sort and substring deduplication against brute force."""

import hashlib
import os
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from cellweave.llm import queries, substring_dedup
from cellweave.llm.stretches import WindowPartitioner
from cellweave.llm.substring_dedup import (
    drop_duplicate_substrings,
    deduplicate_substrings,
)
from cellweave.llm.suffix_array import compute_lcp_array, s_type_mask, sort_suffixes
from cellweave.llm.tasks import select_id_and_text
from cellweave.llm.texts import Texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    make_random_text,
    load_sample_rows,
)

SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from([0, 97, 98, 99, 255]), min_size=1, max_size=200
).map(bytes)


def brute_force_dedup(rows, length=50):
    """Yield the `doc_id`, byte size, removed spans and remaining bytes for each row."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_ids.setdefault(data[start : start + length], doc_id)
    for doc_id, data in rows:
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1 if doc_id is not None else 0):
            if first_doc_ids[data[start : start + length]] < doc_id:
                mask[start : start + length] = b"\1" * length
        remaining = bytes(
            byte for byte, removed in zip(data, mask, strict=True) if not removed
        )
        yield doc_id, len(data), [
            run.span() for run in re.finditer(b"\1+", mask)
        ], remaining


def run_substring_dedup(docs, length=50):
    rows = deduplicate_substrings(docs, length).collect()
    return sort_rows(
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept)) for r in rows
    )


def make_edge_case_rows():
    passage = make_random_text("passage", 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        f"{make_random_text(1, 30)} {passage} {make_random_text(2, 30)} {passage}",
        f"{passage}{make_random_text(3, 10)}",
        passage,
        *("0123456789" * 5, "0123456789" * 5, ("0123456789" * 5)[:49]),
        *("ab" * 60_000, "ba" * 40, "\0" * 300, "\0" * 50, "z" * 200 + "a", "z" * 70),
        make_random_text("long", 30_000),
        make_random_text("long", 15_000)
        + " changed "
        + make_random_text("long", 30_000)[-70_000:],
        # These two only match the passage if a window crosses the document boundary.
        *(
            make_random_text(4, 20) + passage[:25],
            passage[25:50] + make_random_text(5, 20),
        ),
    ]
    rows = list(enumerate(texts))
    tied_text = make_random_text("tie", 40)
    return rows + [
        (None, passage),
        (90, tied_text),
        (90, tied_text),
        (90, passage + tied_text),
        (-(2**63), "q" * 60),
    ]


@given(SMALL_ALPHABET_BYTES, st.integers(1, 30), st.integers(0, 99))
@examples(deadline=None, max_examples=300)
def test_suffix_array_is_sorted_with_correct_lcp_array(data, depth, seed):
    text = np.frombuffer(data, np.uint8)
    padded = data + b"\xff" * depth
    mask = np.random.default_rng(seed).random(len(data)) < (1 if seed % 2 else 0.6)
    order = sort_suffixes(text, depth, mask)
    prefixes = [padded[start : start + depth] for start in order]
    assert sorted(order) == np.flatnonzero(mask).tolist()
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair))
        for pair in zip(prefixes, prefixes[1:], strict=False)
    ]
    assert compute_lcp_array(text, order, depth).tolist() == expected_lcp


def test_s_type_mask_marks_suffixes_smaller_than_their_successors():
    mask = s_type_mask(np.frombuffer(b"mississippi", np.uint8))
    assert np.flatnonzero(mask).tolist() == [1, 4, 7, 10]


@given(st.lists(SMALL_ALPHABET_BYTES, max_size=6), st.integers(8, 60))
@examples(deadline=None)
def test_each_window_is_in_one_segment_and_equal_windows_share_a_key(values, length):
    key_by_window, positions = {}, []
    for rows, offsets, block_keys, segments in WindowPartitioner(length).cut(
        Texts.of(values)
    ):
        for i, (row, offset, key) in enumerate(
            zip(rows, offsets, block_keys, strict=True)
        ):
            assert segments[i] == values[row][offset : offset + len(segments[i])]
            for shift in range(len(segments[i]) - length + 1):
                assert (
                    key_by_window.setdefault(segments[i][shift : shift + length], key)
                    == key
                )
                positions.append((row, offset + shift))
    assert positions == [
        (r, s) for r, data in enumerate(values) for s in range(len(data) - length + 1)
    ]


def test_partition_key_is_independent_of_other_texts_in_batch():
    texts = [make_random_text(seed, 30).encode()[:50] for seed in (1, 2)]
    [(_, _, base_keys, _)] = WindowPartitioner(50).cut(Texts.of(texts))
    # Simulate a hash collision between the first text's short anchor and a hot long anchor.
    partitioner = WindowPartitioner(50, (base_keys[1:], base_keys[:1]))
    [(_, _, batch_keys, _)], [(_, _, single_keys, _)] = (
        partitioner.cut(Texts.of(texts[:n])) for n in (2, 1)
    )
    assert batch_keys[0] == single_keys[0]


@pytest.mark.parametrize("length", [50, 12])
def test_edge_cases_match_brute_force(spark, length):
    rows = make_edge_case_rows()
    assert run_substring_dedup(documents(spark, rows), length) == sort_rows(
        brute_force_dedup(rows, length)
    )


def test_hot_keys_are_split_without_changing_the_result(spark, monkeypatch):
    overrides = {
        "_CROWDED_STRETCHES": 20,
        "_SAMPLE_EVERY_DOCUMENT": 1,
        "_SAMPLE_EVERY_STRETCH": 1,
    }
    overrides |= {"_BUCKET_BYTES": 2000, "_SEND_BYTES": 3000, "_THIN_BYTES": 3000}
    for name, value in overrides.items():
        monkeypatch.setattr(substring_dedup, name, value)
    phrase = "a phrase that is shorter than a window"
    passage = make_random_text("hot", 30)
    rows = [
        (
            i,
            f"{make_random_text(i, 9)} {phrase} {make_random_text(-i - 1, 9)} {passage * (i % 3)}",
        )
        for i in range(300)
    ]
    docs = documents(spark, rows)
    assert (
        len(
            substring_dedup._fit_partitioner(
                select_id_and_text(docs), 50, 10**6
            ).crowded
        )
        == 2
    )
    assert run_substring_dedup(docs) == sort_rows(brute_force_dedup(rows))


def test_drop_duplicate_substrings_preserves_schema_and_utf8_boundaries(spark):
    shared = "-" + "0123456789" * 6
    rows = [
        (1, f"é{shared}é"),
        (2, f"a©{shared}èz"),
        (3, shared),
        (4, None),
        (5, ""),
        (6, "own"),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_duplicate_substrings(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert sort_rows(
        deduped_df.select("doc_id", "text", "_spans").collect()
    ) == sort_rows((*row, "_spans") for row in [rows[0], (2, "az"), *rows[3:]])


def test_empty_table(spark):
    assert run_substring_dedup(documents(spark, [])) == []


def test_query_matches_brute_force_on_sample_data(spark, tiny_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in brute_force_dedup(
            load_sample_rows(tiny_dir, "documents", "doc_id", "text")
        )
    ]
    assert sort_rows(
        queries.suffix_array_dedup(spark, tiny_dir).collect()
    ) == sort_rows(expected)
