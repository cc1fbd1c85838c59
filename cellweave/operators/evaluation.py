"""Evaluate predicted vectors against measured targets per cell, batch and model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    when,
)

from cellweave.functions import metrics
from cellweave.functions.vectors import (
    count_non_finite,
    has_width,
    is_valid_vector,
    is_non_constant,
)
from cellweave.operators.batches import assign_ordered_batches
from cellweave.workspace import materialize


def explode_vectors(df: DataFrame, vector_cols: Sequence[str]) -> DataFrame:
    """Explode equal-length `vector_cols` together into one row of doubles per `target_pos`."""
    first_col, *other_cols = vector_cols
    exploded = df.select("*", posexplode(first_col).alias("target_pos", "_value"))
    values = {
        first_col: col("_value"),
        **{name: get(name, "target_pos") for name in other_cols},
    }
    return exploded.withColumns({k: v.cast("double") for k, v in values.items()}).drop(
        "_value"
    )


def _error_aggregates() -> list[Column]:
    y_true, y_pred = col("targets"), col("pred")
    return [
        count("*").alias("n_values"),
        count_if(y_true == 0).alias("n_zero"),
        metrics.correlation(y_true, y_pred).alias("pearson"),
        metrics.mean_absolute_error(y_true, y_pred).alias("mae"),
        metrics.mean_squared_error(y_true, y_pred).alias("mse"),
        metrics.percentage_error(y_true, y_pred).alias("mape_term"),
    ]


def compute_error_metrics(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compare the valid vectors `targets` and `pred` over all positions of each `by` group.

    Returns `n_values`, `n_zero`, `pearson`, `mae`, `mse` and `mape_term`; Spark prunes any that
    are unused. Group by a pair's key for per-cell metrics, by model for pooled metrics, or by
    `target_pos` for per-output metrics. The exploded values are aggregated in the same codegen
    stage, so they are never shuffled.
    """
    return (
        explode_vectors(pairs, ["targets", "pred"])
        .groupBy(*by)
        .agg(*_error_aggregates())
    )


def score_pairs(pairs: DataFrame) -> DataFrame:
    """Replace `targets` and `pred` with their metrics. The other columns must form a unique key."""
    return compute_error_metrics(
        pairs, [name for name in pairs.columns if name not in ("targets", "pred")]
    )


def compute_mean_scores(cell_metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Average per-cell `pearson`: `score` propagates nulls, while `defined_score` ignores them."""
    return cell_metrics.groupBy(*by).agg(
        count("*").alias("n_cells"),
        metrics.count_undefined("pearson").alias("n_undefined"),
        metrics.strict_mean("pearson").alias("score"),
        avg("pearson").alias("defined_score"),
    )


def compute_batch_metrics(
    cell_metrics: DataFrame, by: Sequence[str], batch_size: int
) -> DataFrame:
    """Batch each group's cells in `line_no` order and compute loss, MAE and MSE per batch."""
    cells = materialize(cell_metrics.select(*by, "line_no", "pearson", "mae", "mse"))
    return (
        assign_ordered_batches(cells, "line_no", batch_size, by)
        .groupBy(*by, "batch_id")
        .agg(
            count("*").cast("int").alias("n_cells"),
            metrics.count_undefined("pearson").cast("int").alias("n_undefined"),
            (-metrics.strict_mean("pearson")).alias("loss"),
            avg("mae").alias("mae"),
            avg("mse").alias("mse"),
        )
    )


def compute_epoch_metrics(batch_metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate the output of `compute_batch_metrics` for each `by` group.

    Loss, MAE and MSE weight batches equally; `score` weights cells equally.
    """
    return batch_metrics.groupBy(*by).agg(
        F.sum("n_cells").alias("n_cells"),
        count("*").alias("n_batches"),
        *[metrics.strict_mean(name).alias(name) for name in ("loss", "mae", "mse")],
        when(
            F.sum("n_undefined") == 0,
            -F.sum(col("loss") * col("n_cells")) / F.sum("n_cells"),
        ).alias("score"),
    )


def find_shape_mismatches(targets: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the cells for which `(cell_id, target_width)` and `(cell_id, pred_width)` disagree."""
    joined = targets.withColumn("has_target", lit(True)).join(
        predictions.withColumn("has_prediction", lit(True)), "cell_id", "full"
    )
    same_width = col("target_width") == col("pred_width")
    problem = (
        when(col("has_prediction").isNull(), "no_prediction")
        .when(col("has_target").isNull(), "no_target")
        .when(same_width.isNull(), "null_vector")
        .when(~same_width, "width")
    )
    validated = joined.select(
        "cell_id", problem.alias("problem"), "target_width", "pred_width"
    )
    return validated.filter(col("problem").isNotNull())


def find_invalid_predictions(
    expected: DataFrame, predictions: DataFrame, width: int
) -> DataFrame:
    """Return the `expected` keys whose `pred` is missing or would make blend values undefined."""
    is_valid = is_valid_vector("pred", width)
    problem = (
        when(col("pred").isNull(), "null")
        .when(~has_width("pred", width), "width")
        .when(~is_valid, "non_finite")
        .when(~is_non_constant("pred"), "constant")
        .otherwise("none")
    )
    validated = predictions.select(
        *expected.columns,
        problem.alias("problem"),
        array_size("pred").alias("n_values"),
        when(is_valid, 0).otherwise(count_non_finite("pred")).alias("n_bad"),
    )
    joined = expected.join(validated.distinct(), expected.columns, "left")
    return joined.fillna({"problem": "absent"}).filter(col("problem") != "none")
