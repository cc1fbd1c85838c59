"""Blend the predictions of multiple models for the same cell."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    collect_set,
    count,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from cellweave.bounds import broadcast_if_small
from cellweave.functions.metrics import correlation
from cellweave.functions.vectors import weighted_z_mean
from cellweave.operators.evaluation import explode_vectors

# Variances and score differences below this are floating-point noise.
_VARIANCE_EPSILON = 1e-13


def blend_predictions(
    predictions: DataFrame,
    scores: DataFrame,
    *extra_aggs: Column,
    cells: DataFrame | None = None,
) -> DataFrame:
    """Blend each cell's valid predictions as the mean of model `score` times z-scores.

    Only models listed in `scores` are included, which bounds the group size per cell. Rows are
    deduplicated. Returns `cell_id`, `n_models`, `blend` and any `extra_aggs`; supports streaming
    input. Joining to `cells` here rather than afterwards avoids shuffling the blended vectors.
    """
    members = sort_array(collect_set(struct("run_name", "fold", "score", "pred")))
    grouped = (
        predictions.join(broadcast_if_small(scores), ["run_name", "fold"])
        .groupBy("cell_id")
        .agg(members.alias("members"), *extra_aggs)
    )
    if cells is not None:
        grouped = grouped.join(cells, "cell_id")
    blend = weighted_z_mean("members.pred", "members.score")
    return grouped.withColumns({"n_models": size("members"), "blend": blend}).drop(
        "members"
    )


def pivot_predictions_by_run(predictions: DataFrame, runs: Sequence[str]) -> DataFrame:
    """Pivot each run's lowest fold to `<run>` and `<run>_fold`, for cells all `runs` predict."""
    lowest_fold_aggs = [
        F.min(when(col("run_name") == run, struct("fold", "pred"))).alias(run)
        for run in runs
    ]
    pivoted = (
        predictions.filter(col("run_name").isin(*runs))
        .groupBy("cell_id")
        .agg(*lowest_fold_aggs)
    )
    return pivoted.dropna().select(
        "cell_id",
        *[col(run)["fold"].alias(f"{run}_fold") for run in runs],
        *[col(run)["pred"].alias(run) for run in runs],
    )


def compute_run_correlations(
    cells: DataFrame, first_run: str, second_run: str
) -> DataFrame:
    """Compute per-cell correlations of each run with `targets` and between the two runs."""
    y_true = col("targets")
    first_pred = col(first_run)
    second_pred = col(second_run)
    return (
        explode_vectors(cells, ["targets", first_run, second_run])
        .groupBy("cell_id")
        .agg(
            correlation(y_true, first_pred).alias("with_first"),
            correlation(y_true, second_pred).alias("with_second"),
            correlation(first_pred, second_pred).alias("between"),
        )
    )


def score_blend_weights(correlations: DataFrame, n_steps: int) -> DataFrame:
    """Score every blend `w * z(first) + (1 - w) * z(second)` with `w = step / n_steps`.

    Scores are derived from the output of `compute_run_correlations`, so one pass covers all
    weights. `is_best` marks the highest `mean_pearson`, with ties broken by the lowest step.
    """
    means = [avg(_blend_correlation(step / n_steps)) for step in range(n_steps + 1)]
    curve = correlations.agg(count("*").alias("n_cells"), array(*means).alias("means"))
    near_best = transform(
        "means", lambda mean: mean >= array_max("means") - _VARIANCE_EPSILON
    )
    return (
        curve.filter(col("n_cells") > 0)
        .select("*", posexplode("means").alias("step", "mean_pearson"))
        .withColumn("is_best", col("step") == array_position(near_best, True) - 1)
        .select("step", "n_cells", "mean_pearson", "is_best")
    )


def _blend_correlation(weight: float) -> Column:
    second_weight = 1 - weight
    variance = (
        weight**2 + second_weight**2 + 2 * weight * second_weight * col("between")
    )
    covariance = weight * col("with_first") + second_weight * col("with_second")
    return when(variance > _VARIANCE_EPSILON, covariance / sqrt(variance)).otherwise(
        0.0
    )
