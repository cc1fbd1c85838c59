"""Queries on the logs of past training runs."""

from pyspark.sql import DataFrame, SparkSession

from cellweave.operators import history
from cellweave.sources.tables import read_input


def _read_epoch_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.epoch_scores(read_input(spark, data_dir, "training_log"))


def epoch_means_from_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the per-batch logs into mean loss, MAE and MSE per epoch."""
    return history.compute_epoch_means(read_input(spark, data_dir, "training_log"))


def early_stop_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay early stopping per fold: running best score, epochs since the best, and stop flag."""
    return history.trace_early_stopping(_read_epoch_scores(spark, data_dir))


def best_epoch_per_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each fold's best checkpoint and count the epochs run past its early-stopping point."""
    return history.select_best_epochs(_read_epoch_scores(spark, data_dir))


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the runs by the unweighted mean of their folds' best validation scores."""
    return history.rank_runs(best_epoch_per_fold(spark, data_dir))
