"""Test language filters against exact n-gram sets and check accuracy on held-out documents."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cellweave.llm import language, queries
from cellweave.llm.language import GRAM_BYTES, fit_filters, identify_languages
from tests.llm.corpora import documents, sort_rows, load_sample_rows

# Ten synthetic languages with different alphabets, more than fit in a single filter plane.
ALPHABETS = {
    f"l{i}": letters
    for i, letters in enumerate(
        "abcd cdef efgh ijkl mnop qrst uvwx éèàç абвг 日本語字".split()
    )
}


def make_language_text(lang, seed, n_words=30):
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(ALPHABETS[lang], k=rng.randint(2, 7)))
        for _ in range(n_words)
    )


def extract_byte_ngrams(text):
    data = f" {text} ".encode()
    return [
        data[i : i + size] for size in GRAM_BYTES for i in range(len(data) - size + 1)
    ]


def make_training_docs(spark, pairs):
    return documents(
        spark, [(0, text) for _, text in pairs], lang=[lang for lang, _ in pairs]
    )


def test_false_positive_correction_recovers_hit_rates_from_overloaded_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(language, "_COUNTS_HELD", 50)
    seen = make_language_text("l0", 0, 500)
    filters = fit_filters(make_training_docs(spark, [("l0", seen)]), bits=12)
    assert filters.false_rates[0] > 0.15
    unseen = " ".join(make_language_text(lang, 1, 300) for lang in list(ALPHABETS)[3:])
    texts = [seen, unseen, f"{seen} {seen} {seen} {unseen}"]
    train_ngrams = set(extract_byte_ngrams(seen))
    expected = [
        np.mean([ngram in train_ngrams for ngram in extract_byte_ngrams(text)])
        for text in texts
    ]
    assert filters.shares(pa.array(texts))[:, 0] == pytest.approx(expected, abs=0.06)


def test_identifies_languages_in_edge_case_corpus(spark):
    pairs = [
        (lang, make_language_text(lang, i)) for lang in ALPHABETS for i in range(12)
    ]
    # Add a few mislabelled or empty training examples, which also make l4 the most common language.
    pairs += [
        ("l4", make_language_text("l9", 99, 3)),
        ("l4", None),
        ("l4", ""),
        (None, make_language_text("l0", 0)),
    ]
    cases = [(make_language_text(lang, "new").upper(), lang) for lang in ALPHABETS]
    cases += [(text, "und") for text in (None, "", " \n", "123 !?", "🙂 ½")]
    cases += [
        ("zzzz", "l4"),
        (
            f"{make_language_text('l0', 1, 3000)} {make_language_text('l8', 1, 150_000)}",
            "l8",
        ),
    ]
    rows = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    docs_df = documents(spark, [(doc_id, text) for doc_id, (text, _) in rows])
    predictions = identify_languages(
        docs_df, fit_filters(make_training_docs(spark, pairs))
    ).collect()
    assert sort_rows(row[:2] for row in predictions) == sort_rows(
        (i, lang) for i, (_, lang) in rows
    )
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in predictions)


def test_predictions_match_exact_sets_and_ignore_held_out_labels(spark, tmp_path):
    langs = [("l0", "l1", "l2")[i % 3] for i in range(120)]
    texts = [
        f"{make_language_text(lang, i)} {make_language_text('l1', -i, i % 20 + 1)}"
        for i, lang in enumerate(langs)
    ]
    held_out = [zlib.crc32(b"%d" % i) % 4 == 2 for i in range(120)]
    counts = {lang: Counter() for lang in langs}
    for lang, text, is_held_out in zip(langs, texts, held_out, strict=True):
        counts[lang].update([] if is_held_out else extract_byte_ngrams(text))
    freqs = {}
    for lang, lang_counts in counts.items():
        total = lang_counts.total()
        freqs[lang] = {
            g: n / total
            for g, n in lang_counts.items()
            if n / total >= language.MIN_SHARE
        }

    def is_in_profile(ngram, lang):
        max_freq = max(lang_freqs.get(ngram, 0) for lang_freqs in freqs.values())
        return (
            ngram in freqs[lang]
            and freqs[lang][ngram] >= language.MIN_RELATIVE_SHARE * max_freq
        )

    labels = [
        "wrong" if is_held_out else lang
        for lang, is_held_out in zip(langs, held_out, strict=True)
    ]
    docs_df = documents(spark, list(enumerate(texts)), lang=labels)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    for row in queries.language_id(spark, str(tmp_path)).collect():
        hits = {
            lang: sum(
                is_in_profile(g, lang) for g in extract_byte_ngrams(texts[row.doc_id])
            )
            for lang in freqs
        }
        assert hits[row.lang_pred] == max(hits.values())
        assert row.score == pytest.approx(
            max(hits.values()) / sum(hits.values()), abs=1e-4
        )


def test_empty_tables(spark):
    empty_filters = fit_filters(make_training_docs(spark, []))
    assert sort_rows(
        identify_languages(documents(spark, [(1, "abc")]), empty_filters).collect()
    ) == [(1, "und", 0)]
    assert identify_languages(documents(spark, []), empty_filters).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = dict(load_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = queries.language_id(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
