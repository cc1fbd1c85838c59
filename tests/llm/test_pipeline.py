"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cellweave.llm.tokenization import load_vocabulary
from tests.llm.corpora import documents, sort_rows, make_random_text

PASSAGE = make_random_text("passage", 60)
QUESTION = make_random_text("question", 15)
ORIGINAL = make_random_text("original", 3000)
CLEAN_ROWS = [(i, make_random_text(i, 40)) for i in range(0, 200, 2)]
# 'grolk' is a made-up toxic term.
TOXIC_ROWS = [
    (i, f"{make_random_text(i, 20)} grolk {make_random_text(-i, 20)} grolk")
    for i in range(1, 200, 2)
]
INJECTED_ROWS = [
    (300, ORIGINAL),
    (300, ORIGINAL),
    (301, ORIGINAL),
    (302, f"{ORIGINAL} more"),
    (303, f"{make_random_text(303, 80)}:{PASSAGE}"),
    (304, f"{make_random_text(304, 80)};{PASSAGE}"),
    (305, f"{make_random_text(305, 80)} {QUESTION}"),
    (306, None),
    (307, ""),
    (None, "no id"),
]


def write_corpus(spark, output_dir, rows):
    docs_df = documents(spark, rows, lang=["aa"] * len(rows)).selectExpr(
        "*", "7L AS n_chars"
    )
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    labels = pa.table({"doc_id": range(160), "toxic": [0, 1] * 80})
    pq.write_table(labels, f"{output_dir}/labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}),
        f"{output_dir}/benchmark.parquet",
    )
    return docs_df


@pytest.fixture
def stored(monkeypatch):
    """Capture the materialized output of each stage and disable its cleanup."""
    monkeypatch.setattr(corpus_pipeline, "discard", lambda *_: None)
    tables, materialize = [], corpus_pipeline.as_table
    monkeypatch.setattr(
        corpus_pipeline,
        "as_table",
        lambda df: tables.append(materialize(df)) or tables[-1],
    )
    return tables


def test_applies_every_stage(spark, tmp_path, stored):
    docs_df = write_corpus(spark, tmp_path, CLEAN_ROWS + TOXIC_ROWS + INJECTED_ROWS)
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert [table.dtypes for table in stored[:-1]] == [docs_df.dtypes] * 4
    assert [table.count() for table in stored] == [110, 106, 106, 105, 105]
    assert stored[2].filter("n_chars != length(text)").isEmpty()
    expected = [
        *CLEAN_ROWS,
        INJECTED_ROWS[0],
        INJECTED_ROWS[4],
        (304, f"{make_random_text(304, 80)};"),
        (306, ""),
        INJECTED_ROWS[-1],
    ]
    decode = load_vocabulary().processor.decode
    assert sort_rows((row.doc_id, decode(row.token_ids)) for row in rows) == sort_rows(
        expected
    )
    assert all(row.round_trip for row in rows)


def test_preserves_very_long_text_and_cleans_up_intermediate_tables(
    spark, tmp_path, monkeypatch
):
    files = []
    materialize = corpus_pipeline.as_table
    text = make_random_text("long", 60_000)

    def as_table_spy(df):
        files.append((table := materialize(df)).inputFiles()[0].removeprefix("file:"))
        return table

    monkeypatch.setattr(corpus_pipeline, "as_table", as_table_spy)
    write_corpus(spark, tmp_path, [(500, text)])
    [row] = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert load_vocabulary().processor.decode(row.token_ids) == text
    assert [Path(file).exists() for file in files] == [False] * 4 + [True]


def test_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
