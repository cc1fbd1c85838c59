"""Test phrase fingerprints against exact phrase sets. All texts are synthetic."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from cellweave.llm.phrase_fingerprints import (
    fingerprint_documents,
    compute_fingerprints,
    fingerprint_similarity,
    estimate_jaccard,
    parse_lz78,
    phrase_hashes,
)
from cellweave.llm.texts import Texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    make_random_text,
    load_sample_rows,
)


def extract_phrases(text):
    """Return the LZ78 phrases of `text` in dictionary insertion order."""
    data = (text or "").encode()
    phrases = {}
    start = 0
    for end in range(1, len(data) + 1):
        if data[start:end] not in phrases:
            phrases[data[start:end]], start = None, end
    return phrases.keys()


def jaccard(left, right):
    left = extract_phrases(left)
    right = extract_phrases(right)
    return len(left & right) / len(left | right) if left or right else 1.0


def estimate_similarities(pairs, size):
    fingerprints = [
        compute_fingerprints(pa.array(texts, pa.string()), size)
        for texts in zip(*pairs, strict=True)
    ]
    return estimate_jaccard(*fingerprints, size).to_numpy()


def test_lz78_parse_matches_known_example():
    prefix_ids, last_bytes = np.divmod(parse_lz78(b"abababaab"), 256)
    assert (prefix_ids.tolist(), bytes(last_bytes.tolist())) == ([0, 0, 1, 3], b"abba")


def test_phrase_hashes_are_consistent_across_texts():
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(1, 900),
        make_random_text(2, 900),
        "a" * 5000,
        "\x00" * 300,
        "ba" * 3000,
    ]
    rows, hashes = phrase_hashes(Texts.of(texts))
    expected = [
        (row, phrase)
        for row, text in enumerate(texts)
        for phrase in extract_phrases(text)
    ]
    assert rows.tolist() == [row for row, _ in expected]
    phrase_hash_pairs = {
        (phrase, value) for (_, phrase), value in zip(expected, hashes, strict=True)
    }
    assert len(phrase_hash_pairs) == len(dict(phrase_hash_pairs)) == len(set(hashes))
    for row, fingerprint in enumerate(
        compute_fingerprints(pa.array(texts), 16).to_pylist()
    ):
        assert (
            np.frombuffer(fingerprint, ">u4").tolist()
            == sorted(hashes[rows == row])[:16]
        )


def test_similarity_is_exact_when_fingerprints_contain_all_phrases():
    pairs = list(
        product(
            [
                *EDGE_CASE_TEXTS,
                make_random_text(1, 200),
                make_random_text(1, 300),
                make_random_text(2, 300),
            ],
            repeat=2,
        )
    )
    assert estimate_similarities(pairs, 4096).tolist() == [
        jaccard(*pair) for pair in pairs
    ]


def test_estimates_are_unbiased_and_within_error_bound(sample_dir):
    texts = [
        text for (text,) in load_sample_rows(sample_dir, "documents", "text")[:400]
    ]
    pairs = [
        (a, a[: i * 5] + b)
        for i, (a, b) in enumerate(zip(texts, texts[1:], strict=False))
    ]
    errors = estimate_similarities(pairs, 128) - [jaccard(*pair) for pair in pairs]
    assert abs(errors.mean()) < 0.02 and errors.std() < 0.5 / 128**0.5


def test_edge_case_duplicate_and_very_long_rows(spark):
    long_text = make_random_text(5, 250_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
        (60, long_text),
    ]
    earlier_texts = [
        None,
        None,
        "other",
        *[text for _, text in rows[3:-1]],
        long_text[: len(long_text) // 2],
    ]
    actual = fingerprint_documents(
        documents(spark, rows, earlier=earlier_texts), ["earlier"]
    )
    actual = actual.withColumn(
        "again", fingerprint_similarity("fingerprint", "earlier_fingerprint")
    ).collect()
    assert sort_rows(row[:2] for row in actual) == sort_rows(rows)
    for row in actual:
        assert [row.fingerprint] == compute_fingerprints(
            pa.array([row.text], pa.string())
        ).to_pylist()
        assert bool(row.fingerprint) == bool(row.text)
        assert row.near_earlier == row.again
        tolerance = 0.15 if row.doc_id == 60 else 0
        assert row.again == pytest.approx(jaccard(row.text, row.earlier), abs=tolerance)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_table_and_null_text(spark, rows):
    assert fingerprint_documents(documents(spark, rows)).collect() == [
        (*row, b"") for row in rows
    ]
