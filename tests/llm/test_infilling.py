"""Test fill-in-the-middle samples and round trips against string slicing. Texts are synthetic."""

import hashlib

import pytest
from pyspark.sql.functions import spark_partition_id

from cellweave.llm import queries, queries_sql
from cellweave.llm.infilling import InfillConfig, fill_in_middle, restore, round_trip
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, sort_rows, make_random_text

SENTINEL_EDGE_CASES = [
    "has <P> inside",
    "<S>",
    "ends <M>",
    "<<<<<<",
    "<P<S<M<P<S<M",
    "P>S>M>P>S>M>",
]
ROWS = [
    *enumerate(6 * (EDGE_CASE_TEXTS + SENTINEL_EDGE_CASES)),
    *[
        (None, "no id"),
        (None, "no id either"),
        (-7, "negative"),
        (2**63 - 1, "largest id"),
    ],
    *[(500, "the same row"), (500, "the same row"), (500, "only the same id")],
]


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def build_expected_sample(doc_id, text):
    """Return the expected `(doc_id, n, form, prefix_chars, middle_chars)` and output text."""
    text, digest = text or "", sha256_hex(f"1:{doc_id}")
    draws = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    ineligible = (
        doc_id is None
        or not text
        or any(sentinel in text for sentinel in ("<P>", "<S>", "<M>"))
    )
    if ineligible or draws[2] % 100 >= 90:
        return (doc_id, len(text), "plain", None, None), text
    start, end = sorted(draw % (len(text) + 1) for draw in draws[:2])
    prefix = f"<P>{text[:start]}"
    middle = f"<M>{text[start:end]}"
    suffix = f"<S>{text[end:]}"
    if draws[3] % 100 < 20:
        return (doc_id, len(text), "spm", start, end - start), suffix + prefix + middle
    return (doc_id, len(text), "psm", start, end - start), prefix + suffix + middle


def assert_samples_and_round_trip(spark, rows, config):
    docs_df = documents(spark, rows).repartition(3)
    expected = [build_expected_sample(*row) for row in rows]
    samples_df = fill_in_middle(docs_df, config)
    assert sort_rows(samples_df.collect()) == sort_rows(
        (*metadata, sha256_hex(o), o) for metadata, o in expected
    )
    originals = [(doc_id, sha256_hex(text or ""), text or "") for doc_id, text in rows]
    assert sort_rows(restore(samples_df, config).collect()) == sort_rows(originals)
    assert sort_rows(round_trip(docs_df, config).collect()) == sort_rows(
        (*metadata, sha256_hex(output), digest)
        for (metadata, output), (_, digest, _) in zip(expected, originals, strict=True)
    )


@pytest.mark.parametrize("chunk_chars", [1, 2, InfillConfig().chunk_chars])
def test_edge_case_and_duplicate_rows_across_chunk_sizes(spark, chunk_chars):
    assert {build_expected_sample(*row)[0][2] for row in ROWS} == {
        "plain",
        "psm",
        "spm",
    }
    assert_samples_and_round_trip(spark, ROWS, InfillConfig(chunk_chars=chunk_chars))


@pytest.mark.parametrize(
    "rows", [[], [(1, make_random_text(1, 1000) * 600), (2, "🙂" * 100_000)]], ids=len
)
def test_empty_table_and_very_long_texts(spark, rows):
    assert_samples_and_round_trip(spark, rows, InfillConfig())


def test_custom_sentinels_and_rates(spark):
    config = InfillConfig(
        7, 100, 100, ("<|prefix|>", "<|middle|>", "⟨suffix⟩"), chunk_chars=4
    )
    rows = [(i, f"<P> {make_random_text(i, 8)}") for i in range(20)]
    samples_df = fill_in_middle(documents(spark, rows), config)
    assert all(row.text.startswith("⟨suffix⟩") for row in samples_df.collect())
    assert (
        sorted(restore(samples_df, config).select("doc_id", "text").collect()) == rows
    )


@pytest.mark.parametrize(
    "sentinels", [("a", "a", "b"), ("##", "b", "c"), ("ab", "bc", "d")]
)
def test_rejects_overlapping_sentinels(sentinels):
    with pytest.raises(ValueError, match="overlap"):
        InfillConfig(sentinels=sentinels)


def test_single_shuffle_distributes_hot_key_across_partitions(spark):
    docs_df = spark.range(16_000, numPartitions=16).selectExpr(
        "1 AS doc_id", "'same' AS text"
    )
    result_df = round_trip(docs_df)
    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    sizes = [n for _, n in result_df.groupBy(spark_partition_id()).count().collect()]
    assert sum(sizes) == 16_000 and (
        len(sizes) > 1 or spark.sparkContext.defaultParallelism == 1
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries_sql.FILL_IN_MIDDLE_SQL)
    assert_same_rows(queries.fill_in_middle(spark, sample_dir), expected)
