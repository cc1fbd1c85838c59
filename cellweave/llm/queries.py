"""Queries that run each corpus operator with default parameters on the tables in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from cellweave.llm import (
    capture_index,
    decontamination,
    infilling,
    language,
    licenses,
    sharding,
    simhash,
    substring_dedup,
    tokenization,
    toxicity,
    vector_search,
    warc,
    warc_scan,
)
from cellweave.workspace import join_path, make_unique_path

QUERY_STRIDE = 100


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether `doc_id` hashes to `fold`, using the CRC-32 of its string form.

    A null id belongs to no fold.
    """
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license texts and notices in each document, with their coverage and spans."""
    return licenses.scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def balanced_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of nearly equal byte size, co-locating identical texts.

    `law` names the balancing metric. `grown_shard`, a row's shard after adding one more shard, is
    null because this algorithm cannot derive it from the row alone.
    """
    return sharding.shard_documents(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids and verify them by decoding."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return tokenization.encode(docs, tokenization.load_vocabulary())


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched item ids."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other embeddings by integer inner product for every 100th embedding."""
    vector = vector_search.quantize(col("embedding")).alias("vector")
    vectors = read_corpus_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return vector_search.top_k(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier ones, and a digest of the remainder."""
    deduped = substring_dedup.deduplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of labels from training and calibration.

    `predicted` uses the default threshold; `rejected` uses the language-specific threshold.
    """
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(0, 5)
    predicted = (
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted")
    )
    return toxicity.score_toxicity(docs, labels.filter(~held_out)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive and index all pages, then look up each by URL and return its WARC record metadata."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archive_dir = out_dir or make_unique_path(spark, "warc")
    capture_index.build_index(warc.write_archives(pages, archive_dir), archive_dir)
    captures = capture_index.look_up_captures(
        pages.select(warc.target_uri().alias("url")), archive_dir
    )
    payload_bytes = length("payload").cast("long").alias("payload_bytes")
    records = warc.read_records(captures, archive_dir)
    return records.select(
        "page_id", payload_bytes, "payload_digest", "record_type", "refers_to"
    )


def rescan_archives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive all pages, then rebuild the capture list from the WARC files alone.

    `stored_bytes` is the record's compressed size. `has_payload` indicates whether the archives
    contain its payload, either in the record itself or in the original that a revisit refers to.
    """
    archive_dir = out_dir or make_unique_path(spark, "warc")
    written = warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), archive_dir
    )
    return warc_scan.scan_archives(
        written.select("record.archive"), archive_dir
    ).select(
        *("page_id", "url", "record_type", "digest"),
        col("record.length").alias("stored_bytes"),
        expr("record_type = 'response' OR original IS NOT NULL").alias("has_payload"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = language.identify_languages(
        docs, language.fit_filters(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's FIM split and format, with digests of the sample and restored text."""
    return infilling.round_trip(read_corpus_table(spark, data_dir, "documents"))
