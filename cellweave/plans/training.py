"""Training jobs. Each writes its models, metric history and fold scores to its output folder."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, size, when

from cellweave.assay import N_LATENT, TEST
from cellweave.bounds import create_local_df
from cellweave.functions.arrays import CHUNK_ROWS
from cellweave.functions.vectors import pearson, multiply_by_matrix, z_scores
from cellweave.learning.baselines import group_mean_scores, ridge_scores
from cellweave.learning.descent import DescentHistory, run_gradient_descent
from cellweave.learning.models import (
    FULL_WIDTHS,
    ConvNet,
    Linear,
    Model,
    count_parameters,
)
from cellweave.learning.records import Run, epochs_of
from cellweave.learning.scoring import (
    obstacle,
    predict_blend,
    predict_from_state,
    predict_held_out,
    prepare_scoring_inputs,
)
from cellweave.learning.settings import Settings
from cellweave.learning.training import Recipe, cross_validate, fit, train_session
from cellweave.operators.blending import pivot_predictions_by_run
from cellweave.operators.evaluation import compute_error_metrics
from cellweave.operators.folds import hold_out_largest, with_folds
from cellweave.operators.metadata import encode_cohort
from cellweave.plans.features import fit_target_basis
from cellweave.plans.inputs import ALPHA, BETA, Inputs
from cellweave.sources.model_store import SavedModel, save_models
from cellweave.sources.tables import read_table, write_table
from cellweave.workspace import (
    as_table,
    limit_arrow_batch_size,
    materialize,
    make_unique_path,
)

NETWORK_RUN = "network"
FULL_SIZE_RUN = "full_size"
TYPE_CODES = "type_codes"

# Linear models start from a ridge fit in target units; higher learning rates refine it quickly.
LINEAR_SETTINGS = Settings(learning_rate=5e-4, milestones=(10, 20), rate_cut=0.5)
LATENT_SETTINGS = replace(LINEAR_SETTINGS, learning_rate=4e-3)

_SESSION_REPORT_SCHEMA = (
    "cell_id string, epochs_done int, donor long, n_parameters long, "
    "pred array<double>, pearson double"
)


def _join_targets(inputs: Inputs, features: DataFrame | None = None) -> DataFrame:
    features = inputs.features() if features is None else features
    renamed = features.select("cell_id", col("features").alias("inputs"))
    return renamed.join(inputs.targets(varying=True), "cell_id")


def _encode_cell_types(inputs: Inputs) -> tuple[DataFrame, int]:
    """Return the cohort with a `type_code` column, and the number of cell types."""
    type_codes = as_table(inputs.type_codes())
    return encode_cohort(inputs.cohort(), type_codes), type_codes.count()


def _predict_out_of_fold(samples: DataFrame, models: Sequence[SavedModel]) -> DataFrame:
    """Add each cell's out-of-fold `pred`, and its fold's `best_epoch` and `last_epoch`."""
    epochs = lit(None).cast("array<int>")
    for model in models:
        epochs = when(col("fold") == model.fold, lit([*epochs_of(model)])).otherwise(
            epochs
        )
    predictions = predict_held_out(samples, models)
    return predictions.withColumns({"best_epoch": epochs[0], "last_epoch": epochs[1]})


def _build_report(held_out: DataFrame, *extra_columns: str) -> DataFrame:
    score = pearson("targets", "pred").alias("pearson")
    return held_out.select(
        "cell_id", *extra_columns, "best_epoch", "last_epoch", "pred", score
    )


def _prepare_samples_and_network(
    inputs: Inputs,
    features: DataFrame,
    type_codes: DataFrame,
    n_folds: int,
    widths: Mapping,
) -> tuple[DataFrame, ConvNet]:
    """Return the valid cells with their donor folds, and a network sized to their vectors."""
    cohort = encode_cohort(inputs.cohort().dropna(), type_codes)
    samples = with_folds(
        _join_targets(inputs, features).join(cohort, "cell_id"), "donor", n_folds
    )
    [n_inputs] = samples.select(size("inputs")).first() or [0]
    return samples, ConvNet(n_inputs, inputs.n_targets, type_codes.count(), **widths)


def train_networks(
    inputs: Inputs,
    features: DataFrame,
    out_dir: str,
    settings: Settings = Settings(),
    widths: Mapping[str, object] | None = None,
    folds: Sequence[int] | None = None,
    type_codes: DataFrame | None = None,
) -> tuple[DataFrame, list[SavedModel]]:
    """Train a `ConvNet(**widths)` per donor fold on valid `features`; return samples and models.

    The network's input and output widths are inferred from the data. By default, `type_codes`
    covers the whole cohort.
    """
    type_codes = inputs.type_codes() if type_codes is None else type_codes
    type_codes = write_table(type_codes, out_dir, TYPE_CODES)
    widths = widths or {}
    samples, network = _prepare_samples_and_network(
        inputs, features, type_codes, settings.n_folds, widths
    )
    run = Run(inputs.spark, NETWORK_RUN, out_dir)
    return samples, cross_validate(samples, Recipe(network, settings), run, folds)


def read_type_codes(spark: SparkSession, model_dir: str) -> DataFrame:
    """Read the cell type encoding used to train the networks in `model_dir`."""
    return read_table(spark, model_dir, TYPE_CODES, "cell_type string, type_code int")


def cross_validate_network(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
    widths: Mapping[str, object] | None = None,
    folds: Sequence[int] | None = None,
) -> DataFrame:
    """Train one convolutional network per donor fold and return the out-of-fold predictions.

    Given the `out_dir` of an interrupted run, each fold resumes after its last saved epoch. If
    `folds` is set, only those are trained, and the run's other completed folds are preserved.
    """
    inputs = Inputs(spark, data_dir)
    out_dir = out_dir or make_unique_path(spark, "network")
    samples, models = train_networks(
        inputs, inputs.features(), out_dir, settings, widths, folds
    )
    return _build_report(_predict_out_of_fold(samples, models), "donor", "fold")


def train_full_size_network(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fold: int = 0,
    epochs_per_session: int = 1,
    n_sessions: int = 2,
    settings: Settings = Settings(),
    widths: Mapping[str, object] = FULL_WIDTHS,
) -> DataFrame:
    """Train the 61-million-parameter network from random weights, in resumable sessions.

    The donors of `fold` are held out. Each session starts from the checkpoint in `out_dir`, so
    later calls resume training until the stopping criterion is met. The held-out cells get a
    `pred` and `pearson`, keyed by `epochs_done`, before the first session and after each one.
    `n_parameters` excludes the cell type embedding, whose size depends on the data.
    """
    inputs = Inputs(spark, data_dir)
    out_dir = out_dir or make_unique_path(spark, "full-size")
    type_codes = inputs.type_codes()
    run = Run(spark, FULL_SIZE_RUN, out_dir)
    samples, network = _prepare_samples_and_network(
        inputs, inputs.features(), type_codes, settings.n_folds, widths
    )
    recipe = Recipe(network, settings, from_scratch=True)
    n_parameters = lit(count_parameters(replace(network, n_types=0)))
    report = create_local_df(spark, [], _SESSION_REPORT_SCHEMA)
    for n_epochs in [0] + n_sessions * [epochs_per_session]:
        if not (
            checkpoint := train_session(samples, recipe, run, [fold], n_epochs).get(
                fold
            )
        ):
            break
        cells = predict_from_state(
            samples.filter(col("fold") == fold), network, checkpoint.path
        )
        epochs_done = lit(checkpoint.standing.epochs_done)
        score = pearson("targets", "pred")
        rows = cells.select(
            "cell_id", epochs_done, "donor", n_parameters, "pred", score
        ).toDF(*report.columns)
        report = report.union(as_table(rows))
        if checkpoint.standing.stopped:
            break
    write_table(type_codes, out_dir, TYPE_CODES)
    return report


def _train_latent(
    inputs: Inputs, decoder: np.ndarray, settings: Settings, out_dir: str
) -> tuple[DataFrame, list[SavedModel]]:
    """Return each training cell's out-of-fold `pred` and decoded `pearson`, and the fold models."""
    cohort, n_types = _encode_cell_types(inputs)
    cells = _join_targets(inputs).join(cohort.dropna(), "cell_id")
    samples = with_folds(cells, "donor", settings.n_folds)
    recipe = Recipe(Linear(inputs.n_features, len(decoder), n_types), settings, decoder)
    models = cross_validate(samples, recipe, Run(inputs.spark, "latent", out_dir))
    score = pearson("targets", "pred", decoder)
    return _predict_out_of_fold(samples, models).withColumn("pearson", score), models


def cross_validate_latent(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = LATENT_SETTINGS,
    basis_dir: str | None = None,
) -> DataFrame:
    """Train fold models that predict latent vectors, scored by Pearson correlation after decoding.

    The basis and latent width come from the `target_basis` table in `basis_dir`, which defaults
    to `data_dir`.
    """
    decoder = Inputs(spark, basis_dir or data_dir).decoder()
    out_dir = out_dir or make_unique_path(spark, "latent")
    held_out, _ = _train_latent(Inputs(spark, data_dir), decoder, settings, out_dir)
    latent = col("pred").alias("latent")
    return held_out.select(
        "cell_id", "fold", "best_epoch", "last_epoch", latent, "pearson"
    )


def latent_train_and_predict(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = LATENT_SETTINGS,
    k: int = N_LATENT,
) -> DataFrame:
    """Fit and save a target basis, train latent fold models on it, and predict on the test cells.

    Training cells have the `role` 'held_out', a decoded `pred` and a `pearson`. Test cells have
    the role 'test' and the score-weighted blend of the folds' decoded, standardized outputs.
    """
    inputs = Inputs(spark, data_dir)
    out_dir = out_dir or make_unique_path(spark, "latent")
    fit_target_basis(spark, data_dir, out_dir, k)
    decoder = Inputs(spark, out_dir).decoder()
    held_out, models = _train_latent(inputs, decoder, settings, out_dir)
    decoded = multiply_by_matrix("pred", decoder).alias("pred")
    oof_predictions = held_out.select(
        "cell_id", lit("held_out").alias("role"), "fold", decoded, "pearson"
    )

    features = inputs.features().join(inputs.cells(TEST), "cell_id", "left_semi")
    cells = prepare_scoring_inputs(features, inputs.coded_cohort(), models).filter(
        "obstacle IS NULL"
    )
    blends = predict_blend(cells, models, decoder)
    test_predictions = blends.select(
        "cell_id", lit(TEST).alias("role"), col("blend").alias("pred")
    )
    # Each task runs one worker for scoring and one for decoding; both hold full batches in memory.
    with limit_arrow_batch_size(spark, CHUNK_ROWS):
        return as_table(
            oof_predictions.unionByName(test_predictions, allowMissingColumns=True)
        )


def cross_validate_stacker(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = LINEAR_SETTINGS,
    runs: Sequence[str] = (ALPHA, BETA),
) -> DataFrame:
    """Train a stacking model per fold on the out-of-fold predictions of the base `runs`.

    Each base prediction is standardized first, because fold models differ in scale.
    """
    inputs = Inputs(spark, data_dir)
    cohort, n_types = _encode_cell_types(inputs)
    cells = (
        pivot_predictions_by_run(inputs.delivered_predictions(), runs)
        .join(inputs.targets(varying=True), "cell_id")
        .join(cohort.dropna(subset="donor").fillna({"type_code": n_types}), "cell_id")
    )
    stacked = concat(*[z_scores(run, constant=0.0) for run in runs]).cast(
        "array<float>"
    )
    samples = with_folds(
        cells.withColumn("inputs", stacked).drop(*runs), "donor", settings.n_folds
    )
    model = Linear(len(runs) * inputs.n_targets, inputs.n_targets, n_types + 1)
    run = Run(spark, "stacker", out_dir or make_unique_path(spark, "stacker"))
    models = cross_validate(samples, Recipe(model, settings), run)
    return _build_report(_predict_out_of_fold(samples, models), "fold")


def _fit_without_largest_donor(
    inputs: Inputs, run: Run, settings: Settings, model: Model | None = None
) -> DataFrame:
    cohort, n_types = _encode_cell_types(inputs)
    recipe = Recipe(
        model or Linear(inputs.n_features, inputs.n_targets, n_types), settings
    )
    samples = _join_targets(inputs).join(cohort.dropna(), "cell_id")
    train, validation = hold_out_largest(samples, "donor")
    return _predict_out_of_fold(
        validation.withColumn("fold", lit(0)), fit(train, validation, recipe, run)
    )


def fit_with_holdout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = LINEAR_SETTINGS,
    model: Model | None = None,
) -> DataFrame:
    """Hold out the largest donor, train one model (linear by default) and score the holdout set."""
    run = Run(spark, "holdout", out_dir or make_unique_path(spark, "holdout"))
    held_out = _fit_without_largest_donor(Inputs(spark, data_dir), run, settings, model)
    return _build_report(held_out, "donor")


def fit_with_adjusted_mape(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = LINEAR_SETTINGS,
) -> DataFrame:
    """Train in target units with the zero-safe MAPE loss, holding out the largest donor."""
    run = Run(
        spark, "adjusted_mape", out_dir or make_unique_path(spark, "adjusted-mape")
    )
    settings = replace(settings, loss="adjusted_mape")
    held_out = _fit_without_largest_donor(Inputs(spark, data_dir), run, settings)
    cells = materialize(held_out.select("cell_id", "donor", "targets", "pred"))
    loss = (col("mape_term") + col("mse")).alias("loss")
    cells_with_metrics = cells.join(
        compute_error_metrics(cells, ["cell_id"]), "cell_id"
    )
    return cells_with_metrics.select("cell_id", "donor", "pred", loss)


def linear_pearson_descent(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_epochs: int = 12
) -> DataFrame:
    """Train a linear model by full-batch gradient descent, giving a reproducible loss curve."""
    inputs = Inputs(spark, data_dir)
    settings = Settings()
    # A constant output has no gradient, so initialize the biases to small, increasing values.
    initial_bias = np.arange(inputs.n_targets) / 10_000
    initial_tensors = Linear.tensors_of(
        np.zeros((inputs.n_targets, inputs.n_features)), initial_bias
    )
    samples = materialize(_join_targets(inputs))
    [history] = run_gradient_descent(samples, [initial_tensors], n_epochs, settings)
    model = _descent_to_saved_model(history, "linear_descent", 0, settings)
    save_models(spark, [model], out_dir or make_unique_path(spark, "linear-descent"))
    loss_curve = [
        (epoch, settings.rate(epoch), history.losses[epoch], history.norms[epoch + 1])
        for epoch in range(n_epochs)
    ]
    schema = "epoch int, learning_rate double, loss double, weight_norm double"
    return create_local_df(spark, loss_curve, schema)


def _descent_to_saved_model(
    history: DescentHistory, run_name: str, fold: int, settings: Settings
) -> SavedModel:
    """Build a `SavedModel` from `history`. With no holdout set, its score is the training score."""
    config = {"model": repr(history.model), **settings.describe()}
    config["n_updates"] = len(history.losses) - 1
    score = -(history.losses[-1] or 0.0)
    return SavedModel(run_name, fold, score, json.dumps(config), history.tensors)


def continue_stored_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_updates: int = 3
) -> DataFrame:
    """Fine-tune the saved networks on all labeled cells and save them as new runs."""
    inputs = Inputs(spark, data_dir)
    settings = Settings()
    models = inputs.networks()
    cells = _join_targets(inputs).join(
        inputs.coded_cohort().select("cell_id", "type_code"), "cell_id"
    )
    samples = materialize(cells.filter(obstacle(models).isNull()))
    histories = run_gradient_descent(
        samples, [model.tensors for model in models], n_updates, settings
    )
    fine_tuned_models, loss_curves = [], []
    for model, history in zip(models, histories, strict=True):
        key, new_run_name = (model.run_name, model.fold), f"{model.run_name}_continued"
        fine_tuned_models.append(
            _descent_to_saved_model(history, new_run_name, model.fold, settings)
        )
        loss_curves += [
            (*key, step, history.n_cells, loss)
            for step, loss in enumerate(history.losses)
        ]
    save_models(
        spark, fine_tuned_models, out_dir or make_unique_path(spark, "continued")
    )
    schema = "run_name string, fold int, n_updates int, n_cells long, loss double"
    return create_local_df(spark, loss_curves, schema)


def linear_cross_validation(
    spark: SparkSession, data_dir: str, penalty: float = 0.1
) -> DataFrame:
    """Cross-validate ridge regression by donor fold, as a baseline for the networks."""
    inputs = Inputs(spark, data_dir)
    samples = with_folds(
        _join_targets(inputs).join(inputs.cohort().dropna(), "cell_id"), "donor"
    )
    return ridge_scores(samples, inputs.n_features, penalty)


def cell_type_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare two baseline predictors: the mean targets per cell type and the overall mean."""
    inputs = Inputs(spark, data_dir)
    cells = inputs.targets(varying=True).join(inputs.cohort().dropna(), "cell_id")
    scores = group_mean_scores(with_folds(cells, "donor"), "cell_type")
    return scores.withColumnRenamed("group_pearson", "type_pearson")
