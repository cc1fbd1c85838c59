"""Toxicity scoring with a convolutional classifier, and filtering by per-language thresholds."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    lead,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from cellweave.bounds import broadcast_if_small, prefilter
from cellweave.llm import text_cnn
from cellweave.llm.tasks import (
    select_id_and_text,
    make_text_udf,
    text_chunk_slices,
    unique_column_name,
)
from cellweave.llm.text_cnn import TextCnnConfig, TextCnn
from cellweave.workspace import as_table

DEFAULT_THRESHOLD = 0.5
# Minimum number of labelled documents per class for a language to get its own threshold.
MIN_CALIBRATION_DOCUMENTS = 20
# One in this many labelled documents is held out from training for threshold calibration.
CALIBRATE_EVERY = 5
_SCORE_BINS = 100


@dataclass(frozen=True)
class SampleLimits:
    """Per-class size limits for the training sample. Sampled texts are never truncated."""

    max_documents: int = 3000
    max_bytes: int = 24 << 20


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 `toxic` label per labelled id, resolving conflicts to 1."""
    toxic = (col("toxic").cast("int") > 0).cast("int").alias("toxic")
    valid_labels = labels.select(col("doc_id").cast("long"), toxic).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def _sample_documents(
    labelled: DataFrame, toxic: int, sample: SampleLimits
) -> pa.Table:
    """Sample documents of one class in hash order, up to the `sample` limits."""
    eligible = labelled.filter(
        (col("toxic") == toxic) & (col("size") <= sample.max_bytes)
    )
    sampled = (
        eligible.orderBy(xxhash64("doc_id", "variant"))
        .limit(sample.max_documents)
        .toArrow()
    )
    return sampled[
        : int(np.sum(np.cumsum(sampled["size"].to_numpy()) <= sample.max_bytes))
    ]


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample: SampleLimits = SampleLimits(),
    design: TextCnnConfig = TextCnnConfig(),
) -> TextCnn:
    """Train a classifier on a bounded `sample` of the documents with a `toxic` label in `labels`.

    Text is the only input feature. Null labels and labels for unknown documents are ignored. With
    no labels, the classifier predicts every text as non-toxic.
    """
    texts = (
        select_id_and_text(docs)
        .fillna("", ["text"])
        .withColumn("variant", xxhash64("text"))
    )
    sizes = texts.select(
        "doc_id", "variant", octet_length("text").cast("long").alias("size")
    )
    labelled = as_table(sizes.join(_deduplicate_labels(labels), "doc_id").distinct())
    class_counts = dict(labelled.groupBy("toxic").count().collect())
    class_samples = [_sample_documents(labelled, toxic, sample) for toxic in (0, 1)]
    sampled_labels = broadcast(
        docs.sparkSession.createDataFrame(pa.concat_tables(class_samples))
    )
    train_rows = texts.join(sampled_labels, ["doc_id", "variant"]).distinct().toArrow()
    train_rows = train_rows.sort_by([("doc_id", "ascending"), ("variant", "ascending")])
    train_texts = train_rows["text"].combine_chunks()
    features = [
        text
        for chunk in text_chunk_slices(train_texts)
        for text in design.table_rows(train_texts[chunk])
    ]
    model = text_cnn.train(features, train_rows["toxic"].to_numpy(), design)
    # The classes were sampled at different rates, so correct the bias to match the corpus prior.
    clean_rate, toxic_rate = (
        (len(class_samples[label]) + 1) / (class_counts.get(label, 0) + 1)
        for label in (0, 1)
    )
    model.offset += math.log(clean_rate / toxic_rate)
    return model


def calibrate(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the `threshold` for each `lang` that maximizes F1 over all its labelled documents.

    `scored` must have `doc_id`, `lang` and `score`. Scores are aggregated into bins before the
    shuffle by language. Ties go to the threshold closest to the default.
    """
    score_bin = least(floor(col("score") * _SCORE_BINS), lit(_SCORE_BINS - 1)).alias(
        "step"
    )
    bin_counts = (
        scored.join(_deduplicate_labels(labels), "doc_id")
        .groupBy("lang", score_bin)
        .agg(F.sum("toxic").alias("n_toxic"), count("*").alias("n"))
    )
    lang_window = Window.partitionBy("lang")
    cumulative_window = lang_window.orderBy(desc("step"))
    n_toxic = F.sum("n_toxic").over(lang_window)
    n_total = F.sum("n").over(lang_window)
    # Thresholds from the next non-empty bin's upper edge to this bin's lower edge are equivalent.
    min_threshold = (lead("step", 1, 0).over(cumulative_window) + 1) / _SCORE_BINS
    max_threshold = col("step") / _SCORE_BINS
    candidates = bin_counts.select(
        "lang",
        least(max_threshold, greatest(min_threshold, lit(DEFAULT_THRESHOLD))).alias(
            "threshold"
        ),
        (
            2
            * F.sum("n_toxic").over(cumulative_window)
            / (F.sum("n").over(cumulative_window) + n_toxic)
        ).alias("f1"),
        least(n_toxic, n_total - n_toxic).alias("n_rarer"),
    )
    ranking_key = struct(
        "f1", -F.abs(col("threshold") - DEFAULT_THRESHOLD), "threshold"
    )
    eligible = candidates.filter(
        (col("n_rarer") >= MIN_CALIBRATION_DOCUMENTS) & (col("threshold") > 0)
    )
    return eligible.groupBy("lang").agg(
        max_by("threshold", ranking_key).alias("threshold")
    )


def split_labels(labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split labels into a training set and a held-out calibration set.

    If the holdout would be too small to calibrate any language, all labels are used for training.
    """
    unique_labels = _deduplicate_labels(labels)
    is_holdout = pmod(xxhash64(lit("calibration"), "doc_id"), CALIBRATE_EVERY) == 0
    class_counts = (
        unique_labels.filter(is_holdout)
        .agg(*[count_if(col("toxic") == y) for y in (0, 1)])
        .first()
    )
    is_holdout &= lit(min(class_counts) >= MIN_CALIBRATION_DOCUMENTS)
    return unique_labels.filter(~is_holdout), unique_labels.filter(is_holdout)


def _language_column(docs: DataFrame) -> Column:
    return (
        (col("lang") if "lang" in docs.columns else lit(None))
        .cast("string")
        .alias("lang")
    )


def _with_score_and_threshold(
    docs: DataFrame, labels: DataFrame, model: TextCnn | None
) -> tuple[DataFrame, Column, Column]:
    """Add score and threshold columns to `docs` without shuffling or materializing the text."""
    score_col, lang_col, threshold_col = (
        unique_column_name(docs, name) for name in ("_score", "_lang", "_threshold")
    )
    if model is None:
        train_labels, labels = split_labels(labels)
        model = fit_classifier(docs, train_labels)
    score_udf = make_text_udf(docs.sparkSession, model, "double")
    labelled = prefilter(
        select_id_and_text(docs, _language_column(docs)),
        _deduplicate_labels(labels).select("doc_id"),
    )
    thresholds = calibrate(labelled.withColumn("score", score_udf("text")), labels)
    thresholds = broadcast_if_small(as_table(thresholds.toDF(lang_col, threshold_col)))
    scored = docs.withColumn(score_col, score_udf(col("text").cast("string")))
    joined = scored.join(
        thresholds, _language_column(docs) == col(lang_col), "left"
    ).drop(lang_col)
    threshold_or_default = coalesce(threshold_col, lit(DEFAULT_THRESHOLD))
    return (
        joined.withColumn(threshold_col, threshold_or_default),
        col(score_col),
        col(threshold_col),
    )


def score_toxicity(
    docs: DataFrame, labels: DataFrame, model: TextCnn | None = None
) -> DataFrame:
    """Score each text for toxicity, by default training a classifier on a subset of `labels`.

    The remaining labels calibrate the thresholds. If `model` is provided, all labels are used for
    calibration, so it should not have been trained on them.

    Returns one row per row of `docs` with `doc_id`, `score` (0 to 1, based only on the text), the
    `threshold` for its `lang`, and `rejected` (`score >= threshold`). Null and empty texts are
    scored as having no words, and long texts are not truncated. The default threshold applies when
    the language is null, missing or has too few labels. Ids may be null or duplicated, and empty
    input returns no rows. Other columns are ignored.
    """
    scored, score, threshold = _with_score_and_threshold(
        select_id_and_text(docs, _language_column(docs)), labels, model
    )
    rejected = (score >= threshold).alias("rejected")
    return scored.select(
        "doc_id", score.alias("score"), threshold.alias("threshold"), rejected
    )


def drop_toxic(
    docs: DataFrame, labels: DataFrame, model: TextCnn | None = None
) -> DataFrame:
    """Drop the rows of `docs` that `score_toxicity` rejects, preserving all input columns."""
    scored, score, threshold = _with_score_and_threshold(docs, labels, model)
    return scored.filter(score < threshold).drop(score, threshold)
