"""Closed-form baseline models, cross-validated on the same folds as the network."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    try_divide,
)

from cellweave.bounds import create_local_df
from cellweave.functions.vectors import pearson
from cellweave.learning.models import Linear
from cellweave.learning.moments import fold_moments
from cellweave.learning.scoring import predict_held_out
from cellweave.operators.evaluation import explode_vectors, compute_error_metrics
from cellweave.sources.model_store import SavedModel
from cellweave.workspace import as_table


def ridge_scores(samples: DataFrame, n_inputs: int, penalty: float) -> DataFrame:
    """Cross-validate ridge regression and return `n_train`, `n_val`, `mse` and `score` per fold.

    Moments are aggregated in a single pass. Each fold's model is fit from the other folds' moments.
    """
    moments = fold_moments(samples, n_inputs)
    train_moments = {fold: moments.training(fold) for fold in moments.held_out}
    models = [
        SavedModel("ridge", fold, 0.0, "{}", Linear.tensors_of(*stats.ridge(penalty)))
        for fold, stats in train_moments.items()
        if stats.n_cells
    ]
    predictions = predict_held_out(samples, models).select(
        "fold", "cell_id", "targets", "pred"
    )
    scores = (
        compute_error_metrics(predictions, ["fold", "cell_id"])
        .groupBy("fold")
        .agg(
            count("*").alias("n_val"),
            avg("mse").alias("mse"),
            _mean_or_zero(col("pearson")).alias("score"),
        )
    )
    sizes = [(fold, stats.n_cells) for fold, stats in train_moments.items()]
    return create_local_df(samples.sparkSession, sizes, "fold int, n_train long").join(
        scores, "fold"
    )


def _mean_or_zero(correlation: Column) -> Column:
    return avg(coalesce(correlation, lit(0.0)))


def _out_of_fold_mean(*keys: str) -> Column:
    """Compute the mean over all other folds from `(fold, total, n)` rows partitioned by `keys`."""
    fold_window = Window.partitionBy(*keys).orderBy("fold")
    frames = [
        fold_window.rangeBetween(Window.unboundedPreceding, -1),
        fold_window.rangeBetween(1, Window.unboundedFollowing),
    ]
    total, n = (
        sum(coalesce(F.sum(name).over(frame), lit(0)) for frame in frames)
        for name in ("total", "n")
    )
    return try_divide(total, n)


def group_mean_scores(samples: DataFrame, group_col: str) -> DataFrame:
    """Score the out-of-fold overall-mean and group-mean baselines per fold and `group_col`.

    A group missing from the other folds falls back to the overall mean.
    """
    sums = (
        explode_vectors(samples.select("fold", group_col, "targets"), ["targets"])
        .groupBy("fold", group_col, "target_pos")
        .agg(F.sum("targets").alias("total"), count("*").alias("n"))
    )
    overall_means = (
        sums.groupBy("fold", "target_pos")
        .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        .select("fold", "target_pos", _out_of_fold_mean("target_pos").alias("overall"))
        .fillna({"overall": 0.0})
    )
    means_struct = struct(
        "target_pos", "overall", coalesce("own", "overall").alias("own")
    )
    means = (
        sums.withColumn("own", _out_of_fold_mean(group_col, "target_pos"))
        .join(overall_means, ["fold", "target_pos"])
        .groupBy("fold", group_col)
        .agg(sort_array(collect_list(means_struct)).alias("means"))
    )
    return (
        samples.join(as_table(means), ["fold", group_col])
        .groupBy("fold", group_col)
        .agg(
            count("*").alias("n_cells"),
            _mean_or_zero(pearson("targets", "means.overall")).alias("overall_pearson"),
            _mean_or_zero(pearson("targets", "means.own")).alias("group_pearson"),
        )
    )
