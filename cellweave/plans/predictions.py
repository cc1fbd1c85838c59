"""Queries that generate, transform, blend and validate predictions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    explode,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
)

from cellweave.assay import N_LATENT, TEST
from cellweave.bounds import collect_small, repartition_across_cores
from cellweave.functions.vectors import multiply_by_matrix, z_scores
from cellweave.learning.scoring import predict, prepare_scoring_inputs
from cellweave.operators.blending import blend_predictions
from cellweave.operators.evaluation import (
    find_invalid_predictions,
    find_shape_mismatches,
)
from cellweave.plans.inputs import (
    ALPHA,
    BETA,
    LATENT,
    MODEL_KEY,
    PREDICTION_KEY,
    Inputs,
    in_run,
)
from cellweave.sources import model_store
from cellweave.sources.tables import write_table
from cellweave.workspace import materialize, make_unique_path

logger = logging.getLogger(__name__)

UNSCORABLE_CELLS = "unscorable_cells"


def store_fold_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the fold models that have weights and return a summary of each stored tensor."""
    out_dir = out_dir or make_unique_path(spark, "models")
    raw_models = Inputs(spark, data_dir).table("fold_models")
    model_store.write_models(model_store.explode_tensors(raw_models), out_dir)
    return model_store.read_models(spark, out_dir).select(
        *MODEL_KEY,
        "tensor_name",
        "score",
        model_store.get_int_setting("layers").alias("layers"),
        "shape",
        array_size("weights").cast("long").alias("n_weights"),
        aggregate("weights", lit(0.0), lambda acc, w: acc + F.abs(w)).alias("abs_sum"),
    )


def score_with_fold_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score cells with each saved network, writing unscorable ones to `unscorable_cells`."""
    inputs = Inputs(spark, data_dir)
    models = inputs.networks()
    cells = prepare_scoring_inputs(
        inputs.delivered_features(), inputs.coded_cohort(), models
    )
    cells = materialize(repartition_across_cores(cells, "cell_id"))
    unscorable = cells.select("cell_id", "obstacle").dropna()
    stored = write_table(
        unscorable, out_dir or make_unique_path(spark, "scoring"), UNSCORABLE_CELLS
    )
    logger.info("%d cells cannot be scored", stored.count())
    scored = predict(cells.filter(col("obstacle").isNull()), models)
    return scored.select(
        *PREDICTION_KEY, posexplode("pred").alias("target_pos", "predicted")
    )


def standardize_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-score each prediction vector so that models with different scales can be blended."""
    values = posexplode(z_scores("pred")).alias("target_pos", "z_score")
    return Inputs(spark, data_dir).predictions().select(*PREDICTION_KEY, values)


def blend_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend all models' standardized predictions per cell, weighted by validation score."""
    inputs = Inputs(spark, data_dir)
    blends = blend_predictions(
        inputs.delivered_predictions(varying=True), inputs.model_scores()
    )
    values = posexplode_outer("blend").alias("target_pos", "value")
    return blends.select("*", values).select(
        "cell_id", "target_pos", "n_models", col("value").alias("blend")
    )


def decode_latent_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the latent run's predictions into the full target space using the target basis."""
    inputs = Inputs(spark, data_dir)
    values = posexplode(multiply_by_matrix("pred", inputs.decoder())).alias(
        "target_pos", "decoded"
    )
    latent_predictions = inputs.predictions(width=N_LATENT).filter(in_run(LATENT))
    return latent_predictions.select("cell_id", "fold", values)


def check_predictions_complete(
    spark: SparkSession, data_dir: str, run: str = ALPHA
) -> DataFrame:
    """Find a run's missing or invalid test predictions. An empty result means the check passed."""
    inputs = Inputs(spark, data_dir)
    models = collect_small(inputs.model_scores().filter(in_run(run)), "folds")
    fold = explode(lit([model["fold"] for model in models]).cast("array<int>")).alias(
        "fold"
    )
    predictions = inputs.table("fold_predictions").filter(in_run(run))
    expected_keys = inputs.cells(TEST).select("cell_id", fold)
    return find_invalid_predictions(expected_keys, predictions, inputs.n_targets)


def check_conformable(spark: SparkSession, data_dir: str, run: str = BETA) -> DataFrame:
    """Find cells where the targets or a run's predictions are missing, or their widths differ."""
    inputs = Inputs(spark, data_dir)
    width = array_size("targets").alias("target_width")
    target_widths = inputs.table("cell_targets").select("cell_id", width).distinct()
    preds_by_cell = (
        inputs.table("fold_predictions").filter(in_run(run)).groupBy("cell_id")
    )
    pred_widths = preds_by_cell.agg(
        min_by(array_size("pred"), "fold").alias("pred_width")
    )
    return find_shape_mismatches(target_widths, pred_widths)
