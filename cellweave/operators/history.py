"""Training log analysis: epoch scores, early stopping and run rankings.

A log has `run_id`, `fold`, `epoch`, `tag`, `step`, `metric_value` and `logged_at`. It is first
reduced to one row per epoch, and a window partition holds at most one bucket of a fold's epochs.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    lit,
    shiftright,
    struct,
    substring_index,
    when,
)

from cellweave.assay import MIN_EPOCH, EARLY_STOPPING_PATIENCE
from cellweave.functions.vectors import is_finite
from cellweave.operators.ordering import rank_rows

SCORE_TAG = "val/pearson"
RATE_TAG = "val/learning_rate"
PHASES = ("train", "val")
STEP_METRICS = ("loss", "mae", "mse")
FOLD_KEY = ("run_id", "fold")

# Epochs that differ only in these low bits share a bucket (the `stretch` column).
# A fold has at most 2^16 buckets.
_EPOCH_BUCKET_BITS = 16
_EPOCH_BUCKET_KEY = [*FOLD_KEY, "stretch"]


def _latest_value() -> Column:
    """Return the latest logged value, or the highest on a tie. Non-finite values count as null."""
    value = when(is_finite("metric_value"), col("metric_value").cast("double"))
    return F.max(struct("logged_at", value.alias("value")))["value"]


def epoch_scores(log: DataFrame) -> DataFrame:
    """Return one validation `score` per run, fold and epoch. Supports streaming input."""
    scores = log.filter(col("tag") == SCORE_TAG)
    return scores.groupBy(*FOLD_KEY, "epoch").agg(_latest_value().alias("score"))


def _epoch_sort_key() -> Column:
    """Return a sort key whose maximum is the best-scoring epoch, or the earliest on a tie."""
    sort_key = struct("score", (-col("epoch").cast("long")).alias("earliness"), "epoch")
    return when(col("score").isNotNull(), sort_key)


def _should_stop_early(epoch_col: str, patience: int, min_epoch: int) -> Column:
    patience_exceeded = col(epoch_col) - col("best_epoch") > patience
    return coalesce((col(epoch_col) >= min_epoch) & patience_exceeded, lit(False))


def _aggregate_across_buckets(
    epochs: DataFrame,
    output_col: str,
    agg_func: Callable[..., Column],
    value: Column,
    up_to: int,
) -> DataFrame:
    """Add the min or max of `value` over the fold's buckets, through relative offset `up_to`."""
    window = Window.partitionBy(*FOLD_KEY).orderBy("stretch")
    window_agg = agg_func(output_col).over(
        window.rowsBetween(Window.unboundedPreceding, up_to)
    )
    buckets = epochs.groupBy(_EPOCH_BUCKET_KEY).agg(agg_func(value).alias(output_col))
    return epochs.join(
        buckets.withColumn(output_col, window_agg).hint("merge"), _EPOCH_BUCKET_KEY
    )


def _with_early_stopping(scores: DataFrame, patience: int, min_epoch: int) -> DataFrame:
    """Add the running `best` epoch, the fold's `stop_epoch`, and `too_late` for epochs after it."""
    epochs = scores.withColumn("stretch", shiftright("epoch", _EPOCH_BUCKET_BITS))
    is_single_bucket = scores.filter(
        ~col("epoch").between(0, 2**_EPOCH_BUCKET_BITS - 1)
    ).isEmpty()
    bucket_window = Window.partitionBy(_EPOCH_BUCKET_KEY)
    best = F.max(_epoch_sort_key()).over(bucket_window.orderBy("epoch"))
    if not is_single_bucket:
        epochs = _aggregate_across_buckets(
            epochs, "earlier_best", F.max, _epoch_sort_key(), up_to=-1
        )
        best = greatest("earlier_best", best)
    with_best = epochs.withColumn("best", best).withColumns(
        {"best_epoch": col("best.epoch"), "best_score": col("best.score")}
    )
    stop_candidate = when(
        _should_stop_early("epoch", patience, min_epoch), col("epoch")
    )
    if is_single_bucket:
        with_stop = with_best.withColumn(
            "stop_epoch", F.min(stop_candidate).over(bucket_window)
        )
    else:
        with_stop = _aggregate_across_buckets(
            with_best, "stop_epoch", F.min, stop_candidate, Window.unboundedFollowing
        )
    is_after_stop = coalesce(col("epoch") > col("stop_epoch"), lit(False))
    return with_stop.withColumn("too_late", is_after_stop)


def trace_early_stopping(
    scores: DataFrame,
    patience: int = EARLY_STOPPING_PATIENCE,
    min_epoch: int = MIN_EPOCH,
) -> DataFrame:
    """Return each fold's `epoch_scores` through its stop epoch, with the running best epoch."""
    return (
        _with_early_stopping(scores, patience, min_epoch)
        .filter(~col("too_late"))
        .select(
            *scores.columns,
            "best_epoch",
            "best_score",
            (col("epoch") - col("best_epoch")).alias("since_best"),
            col("epoch").eqNullSafe(col("stop_epoch")).alias("stops"),
        )
    )


def select_best_epochs(
    scores: DataFrame,
    patience: int = EARLY_STOPPING_PATIENCE,
    min_epoch: int = MIN_EPOCH,
) -> DataFrame:
    """Return each fold's best epoch through its stop epoch, and the count of epochs after it."""
    best = F.max(when(~col("too_late"), col("best")))
    return (
        _with_early_stopping(scores, patience, min_epoch)
        .groupBy(*FOLD_KEY)
        .agg(
            best["epoch"].alias("best_epoch"),
            best["score"].alias("best_score"),
            F.min("stop_epoch").alias("stop_epoch"),
            count_if("too_late").alias("epochs_after_stop"),
        )
    )


def fold_status(
    scores: DataFrame,
    patience: int = EARLY_STOPPING_PATIENCE,
    min_epoch: int = MIN_EPOCH,
) -> DataFrame:
    """Return each fold's best epoch and whether patience is exceeded as of its last epoch."""
    best = F.max(_epoch_sort_key())
    status = scores.groupBy(*FOLD_KEY).agg(
        count("*").alias("n_epochs"),
        F.max("epoch").alias("last_epoch"),
        best["epoch"].alias("best_epoch"),
        best["score"].alias("best_score"),
    )
    return status.withColumn(
        "out_of_patience", _should_stop_early("last_epoch", patience, min_epoch)
    )


def rank_runs(best_epochs: DataFrame) -> DataFrame:
    """Rank runs from 1 by the unweighted mean of their folds' `best_score`, then by `run_id`."""
    runs = (
        best_epochs.filter(col("best_score").isNotNull())
        .groupBy("run_id")
        .agg(
            count("*").alias("n_folds"),
            avg("best_score").alias("mean_score"),
            F.min("best_score").alias("min_score"),
            F.max("best_score").alias("max_score"),
        )
    )
    ranked = rank_rows(runs, [desc("mean_score"), asc("run_id")], "place")
    return ranked.withColumn("place", col("place") + 1)


def compute_epoch_means(log: DataFrame) -> DataFrame:
    """Average the per-batch loss, MAE and MSE of a log by run, fold, epoch and phase."""
    tags = [f"{phase}/{metric}_step" for phase in PHASES for metric in STEP_METRICS]
    steps = (
        log.filter(col("tag").isin(tags))
        .groupBy(*FOLD_KEY, "epoch", "tag", "step")
        .agg(_latest_value().alias("value"))
    )
    phase = substring_index("tag", "/", 1).alias("phase")
    return steps.groupBy(*FOLD_KEY, "epoch", phase).agg(
        count_distinct("step").alias("n_steps"),
        count_if(col("value").isNull()).alias("n_missing"),
        *[
            avg(when(col("tag").endswith(f"/{metric}_step"), col("value"))).alias(
                metric
            )
            for metric in STEP_METRICS
        ],
    )
