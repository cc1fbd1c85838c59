"""Queries that evaluate input predictions against the measured targets."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, percentile_approx, row_number

from cellweave.assay import BATCH_SIZE, N_LATENT, TRAIN
from cellweave.functions.vectors import multiply_by_matrix
from cellweave.operators.blending import (
    blend_predictions,
    score_blend_weights,
    compute_run_correlations,
    pivot_predictions_by_run,
)
from cellweave.operators.evaluation import (
    compute_batch_metrics,
    compute_error_metrics,
    compute_epoch_metrics,
    compute_mean_scores,
    score_pairs,
)
from cellweave.operators.profiles import QUANTILE_ACCURACY
from cellweave.plans.inputs import (
    ALPHA,
    BETA,
    LATENT,
    MODEL_KEY,
    PREDICTION_KEY,
    Inputs,
    in_run,
)
from cellweave.sources.tables import write_table
from cellweave.workspace import materialize, make_unique_path

METRIC_HISTORY = "metric_history"


def row_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between each prediction vector and its cell's targets."""
    return score_pairs(Inputs(spark, data_dir).pairs()).select(
        *PREDICTION_KEY, "pearson"
    )


def mean_pearson_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fold model's primary metric, the mean per-cell correlation."""
    return compute_mean_scores(row_pearson(spark, data_dir), MODEL_KEY)


def approx_pearson_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each model's per-cell correlation to reveal poor tail performance."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    estimates = percentile_approx(
        "pearson", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        score_pairs(Inputs(spark, data_dir).pairs(varying=True))
        .groupBy(*MODEL_KEY)
        .agg(
            F.count("*").alias("n_cells"),
            *[estimates[i].alias(name) for i, name in enumerate(quantiles)],
        )
    )


def adjusted_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the zero-safe MAPE, the MSE and their sum for each fold model."""
    metrics = compute_error_metrics(Inputs(spark, data_dir).pairs(), MODEL_KEY)
    loss = (col("mape_term") + col("mse")).alias("loss")
    return metrics.select(*MODEL_KEY, "n_values", "n_zero", "mape_term", "mse", loss)


def mae_mse_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE and MSE per fold model and per run. Run-level rows have a null `fold`."""
    scored = score_pairs(Inputs(spark, data_dir).pairs())
    return scored.groupingSets([MODEL_KEY, ["run_name"]], *MODEL_KEY).agg(
        F.count("*").alias("n_pairs"), avg("mae").alias("mae"), avg("mse").alias("mse")
    )


def errors_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, MSE and correlation across cells for each run and target."""
    metrics = compute_error_metrics(
        Inputs(spark, data_dir).pairs(), ["run_name", "target_pos"]
    )
    n_pairs = col("n_values").alias("n_pairs")
    return metrics.select("run_name", "target_pos", n_pairs, "mae", "mse", "pearson")


def _compute_validation_batch_metrics(inputs: Inputs, varying: bool) -> DataFrame:
    targets = inputs.targets(varying).join(inputs.cells(TRAIN).drop("split"), "cell_id")
    scored = score_pairs(inputs.predictions(varying).join(targets, "cell_id"))
    return compute_batch_metrics(scored, MODEL_KEY, BATCH_SIZE)


def batch_pearson_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training objective (negative mean correlation) for each validation batch."""
    return _compute_validation_batch_metrics(
        Inputs(spark, data_dir), varying=False
    ).drop("mae", "mse")


def validation_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each fold model's batch-averaged loss, MAE and MSE, and its mean per-cell score.

    Also writes per-batch and summary metrics to `metric_history`. Summary rows have a null `batch_id`.
    """
    batch_metrics = materialize(
        _compute_validation_batch_metrics(Inputs(spark, data_dir), varying=True)
    )
    report = compute_epoch_metrics(batch_metrics, MODEL_KEY)
    history = batch_metrics.unionByName(report, allowMissingColumns=True).unpivot(
        [*MODEL_KEY, "batch_id", "n_cells"],
        ["loss", "mae", "mse", "score"],
        "metric",
        "value",
    )
    out_dir = out_dir or make_unique_path(spark, "validation")
    write_table(history.dropna(subset="value"), out_dir, METRIC_HISTORY)
    return report


def decoded_latent_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each latent model by correlating its decoded predictions with the full targets."""
    inputs = Inputs(spark, data_dir)
    latent_predictions = inputs.predictions(width=N_LATENT).filter(in_run(LATENT))
    pairs = latent_predictions.join(inputs.targets(), "cell_id")
    decoded = pairs.withColumn("pred", multiply_by_matrix("pred", inputs.decoder()))
    scores = compute_mean_scores(score_pairs(decoded), ["fold"])
    return scores.select(
        "fold", "n_cells", "n_undefined", col("defined_score").alias("score")
    )


def worst_cells_per_donor(
    spark: SparkSession, data_dir: str, run: str = ALPHA, count: int = 10
) -> DataFrame:
    """Return each donor's lowest-scoring cells. Each task applies the limit before the shuffle."""
    inputs = Inputs(spark, data_dir)
    scored = score_pairs(inputs.pairs(varying=True).filter(in_run(run)))
    enriched = scored.join(inputs.cohort().dropna(subset="donor"), "cell_id")
    rank = row_number().over(
        Window.partitionBy("donor").orderBy("pearson", "cell_id", "fold")
    )
    worst_cells = enriched.withColumn("place", rank).filter(col("place") <= count)
    return worst_cells.select(
        "donor", "place", "cell_id", "fold", "cell_type", "pearson"
    )


def blended_score_by_donor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean per-cell correlation by donor for the score-weighted blend of all models."""
    inputs = Inputs(spark, data_dir)
    targets = inputs.targets(varying=True).join(
        inputs.cohort().select("cell_id", "donor"), "cell_id"
    )
    predictions = inputs.delivered_predictions(varying=True)
    blends = blend_predictions(predictions, inputs.model_scores(), cells=targets)
    pairs = blends.select("cell_id", "donor", "targets", col("blend").alias("pred"))
    return (
        score_pairs(pairs)
        .filter(col("pearson").isNotNull())
        .groupBy("donor")
        .agg(F.count("*").alias("n_cells"), avg("pearson").alias("mean_pearson"))
    )


def _correlate_alpha_and_beta(inputs: Inputs) -> DataFrame:
    pivoted = pivot_predictions_by_run(
        inputs.delivered_predictions(varying=True), (ALPHA, BETA)
    )
    return compute_run_correlations(
        pivoted.join(inputs.targets(varying=True), "cell_id"), ALPHA, BETA
    )


def blend_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search the weight of run 'alpha' in a blend with run 'beta', in steps of 0.1."""
    weight_scores = score_blend_weights(
        _correlate_alpha_and_beta(Inputs(spark, data_dir)), n_steps=10
    )
    return weight_scores.withColumnRenamed("step", "alpha_tenths")


def compare_runs_by_cell_type(
    spark: SparkSession, data_dir: str, margin: float = 1e-9
) -> DataFrame:
    """Compare runs 'alpha' and 'beta' on shared cells by cell type. A win must exceed `margin`."""
    inputs = Inputs(spark, data_dir)
    alpha_corr = col("with_first")
    beta_corr = col("with_second")
    return (
        _correlate_alpha_and_beta(inputs)
        .join(inputs.cohort(), "cell_id")
        .groupBy("cell_type")
        .agg(
            F.count("*").alias("n_cells"),
            avg(alpha_corr).alias("alpha_pearson"),
            avg(beta_corr).alias("beta_pearson"),
            count_if(alpha_corr - beta_corr > margin).alias("alpha_wins"),
        )
    )
