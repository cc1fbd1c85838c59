"""Convert raw documents to token ids, with toxicity filtering, deduplication and decontamination.

Each stage takes `(spark, docs, sf_dir)` and processes the previous stage's full output. Its result
is materialized before the next stage starts, and the previous intermediate table is then deleted.
All stages but the last return the columns of `documents`. Null and empty texts have no words, so
they count as duplicates of each other: the first passes all stages and the rest are dropped as near
duplicates. Very long texts are not truncated, and empty input produces empty output. See the
operators' docstrings for other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from cellweave.llm.decontamination import drop_contaminated
from cellweave.llm.queries import read_corpus_table
from cellweave.llm.simhash import drop_near_duplicates
from cellweave.llm.substring_dedup import drop_duplicate_substrings
from cellweave.llm.tokenization import encode, load_vocabulary
from cellweave.llm.toxicity import drop_toxic
from cellweave.workspace import as_table, discard


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained and calibrated on `labels`."""
    return drop_toxic(docs, read_corpus_table(spark, sf_dir, "labels"))


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings that also occur in an earlier document, and recompute `n_chars`."""
    deduplicated = drop_duplicate_substrings(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduplicated.withColumn("n_chars", coalesce(length, "n_chars"))


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain text from the `benchmark` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def sentencepiece(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and verify its token ids with a round-trip decode."""
    return encode(docs, load_vocabulary())


STAGES = [
    ("toxicity", toxicity),
    ("simhash_near_dedup", simhash_near_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("sentencepiece", sentencepiece),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    to_discard = []
    for _, stage in STAGES:
        docs = as_table(stage(spark, docs, sf_dir))
        discard(*to_discard)
        to_discard = [docs]
    return docs
