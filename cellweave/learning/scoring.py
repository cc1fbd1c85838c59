"""Score cells with saved models in double precision. Loaded models can also score streams.

Each task holds one model at a time. Large models are reloaded from the model store for each batch,
which is cheap relative to inference and keeps task memory independent of the number of folds.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, when

from cellweave.assay import N_FEATURES
from cellweave.bounds import share, task_count
from cellweave.functions.arrays import (
    blend_rows,
    apply_in_chunks,
    to_matrix,
    to_vectors,
)
from cellweave.functions.vectors import is_valid_vector
from cellweave.learning.layers import Tensors, to_double_precision
from cellweave.learning.models import (
    Model,
    model_of,
    infer_model_from_shapes,
    compute_outputs,
    unflatten,
)
from cellweave.learning.shards import split_into_batches
from cellweave.learning.state import table_loader
from cellweave.sources.model_store import SavedModel

ModelFactory = Callable[[Tensors], Model]

# Small enough for a batch's activations to fit in the CPU cache.
_INFERENCE_BATCH_SIZE = 64
_MAX_TASK_CELLS = 65_536


def _broadcast_models(
    spark: SparkSession, models: Sequence[SavedModel]
) -> Callable[[], list[SavedModel]]:
    """Broadcast in-memory weights as plain arrays and return a task-side loader for `models`."""
    weights = [model.tensors if model.held_bytes else None for model in models]
    broadcast = share(
        spark, weights, sum(model.held_bytes for model in models), "model weights"
    )
    model_stubs = [
        replace(model, tensors={}) if model.held_bytes else model for model in models
    ]
    return lambda: [
        replace(model, tensors=tensors or model.tensors)
        for model, tensors in zip(model_stubs, broadcast.value, strict=True)
    ]


def _predict_in_batches(
    model: Model, tensors: Tensors, inputs: pa.Array, type_codes: np.ndarray
) -> np.ndarray:
    chunks = zip(
        split_into_batches(inputs, _INFERENCE_BATCH_SIZE),
        split_into_batches(type_codes, _INFERENCE_BATCH_SIZE),
        strict=True,
    )
    return np.concatenate(
        [compute_outputs(model, tensors, to_matrix(x), codes) for x, codes in chunks]
    )


def _predict_saved_model(
    kind: ModelFactory,
    saved_model: SavedModel,
    inputs: pa.Array,
    type_codes: np.ndarray,
) -> np.ndarray:
    tensors = saved_model.arrays(np.float64)
    return _predict_in_batches(kind(tensors), tensors, inputs, type_codes)


def obstacle(models: Sequence[SavedModel]) -> Column:
    """Return a cell's rejection reason, or null if all `models` can score its inputs and type."""
    n_inputs = (
        infer_model_from_shapes(models[0].shapes).n_inputs if models else N_FEATURES
    )
    type_counts = [
        model.shapes["embed"][0] for model in models if "embed" in model.shapes
    ]
    return (
        when(~is_valid_vector("inputs", n_inputs), "damaged_features")
        .when(col("type_code").isNull(), "no_cell_type")
        .when(
            col("type_code") >= lit(min(type_counts, default=None)), "unknown_cell_type"
        )
        .when(lit(not models), "no_model")
    )


def prepare_scoring_inputs(
    features: DataFrame, cohort: DataFrame, models: Sequence[SavedModel]
) -> DataFrame:
    """Join features to the encoded `cohort`, returning `(cell_id, inputs, type_code, obstacle)`."""
    cells = features.select("cell_id", col("features").alias("inputs"))
    cells_with_types = cells.join(
        cohort.select("cell_id", "type_code"), "cell_id", "left"
    )
    return cells_with_types.withColumn("obstacle", obstacle(models))


def predict(
    cells: DataFrame, models: Sequence[SavedModel], kind: ModelFactory = model_of
) -> DataFrame:
    """Score `inputs` and `type_code` with every model; return `(cell_id, run_name, fold, pred)`."""
    load_models = _broadcast_models(cells.sparkSession, models)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = batch["inputs"]
            codes = batch["type_code"].to_numpy()
            for model in load_models():
                yield pa.record_batch(
                    {
                        "cell_id": batch["cell_id"],
                        "run_name": pa.repeat(model.run_name, batch.num_rows),
                        "fold": np.full(batch.num_rows, model.fold, np.int32),
                        "pred": to_vectors(
                            _predict_saved_model(kind, model, inputs, codes)
                        ),
                    }
                )

    schema = "cell_id string, run_name string, fold int, pred array<double>"
    return cells.select("cell_id", "inputs", "type_code").mapInArrow(
        score_partition, schema
    )


def predict_blend(
    cells: DataFrame,
    models: Sequence[SavedModel],
    decoder: np.ndarray | None = None,
    kind: ModelFactory = model_of,
) -> DataFrame:
    """Add `blend`, the mean of score times z-scored outputs across `models`, without a shuffle.

    The result is null if the cell's `obstacle` is set or any model's outputs for it are constant.
    Latent outputs are multiplied by `decoder` first.
    """
    load_models = _broadcast_models(cells.sparkSession, models)
    scores = np.array([model.score for model in models])

    def blend_chunk(outputs: np.ndarray) -> pa.Array:
        outputs = outputs if decoder is None else outputs @ decoder
        counts = np.full(len(outputs), len(scores))
        return blend_rows(
            np.concatenate(outputs), np.tile(scores, len(outputs)), counts
        )

    @arrow_udf("array<double>")
    def blend(inputs: pa.Array, type_codes: pa.Array, is_valid: pa.Array) -> pa.Array:
        if not is_valid.true_count:
            return pa.nulls(len(is_valid), pa.list_(pa.float64()))
        valid_inputs = inputs.filter(is_valid)
        codes = type_codes.filter(is_valid).to_numpy()
        outputs = np.stack(
            [
                _predict_saved_model(kind, model, valid_inputs, codes)
                for model in load_models()
            ],
            axis=1,
        )
        blends = apply_in_chunks(blend_chunk, outputs)
        valid_mask = is_valid.to_numpy(zero_copy_only=False)
        return blends.take(pa.array(np.cumsum(valid_mask) - 1, mask=~valid_mask))

    return cells.withColumn(
        "blend", blend("inputs", "type_code", col("obstacle").isNull())
    )


def predict_held_out(
    samples: DataFrame, models: Sequence[SavedModel], kind: ModelFactory = model_of
) -> DataFrame:
    """Add out-of-fold predictions as `pred`, dropping cells whose `fold` has no model."""
    load_models = _broadcast_models(samples.sparkSession, models)
    model_folds = [model.fold for model in models]

    @arrow_udf("array<double>")
    def score(inputs: pa.Array, type_codes: pa.Array, folds: pa.Array) -> pa.Array:
        codes = type_codes.to_numpy()
        fold_indices = [
            np.flatnonzero(folds.to_numpy() == fold) for fold in model_folds
        ]
        outputs = [
            _predict_saved_model(kind, model, inputs.take(indices), codes[indices])
            for model, indices in zip(load_models(), fold_indices, strict=True)
            if len(indices)
        ]
        return to_vectors(
            np.concatenate(outputs)[np.argsort(np.concatenate(fold_indices))]
        )

    type_code_col = col("type_code") if "type_code" in samples.columns else lit(0)
    held_out_samples = samples.filter(col("fold").isin(model_folds))
    return held_out_samples.withColumn("pred", score("inputs", type_code_col, "fold"))


def predict_from_state(cells: DataFrame, model: Model, path: str) -> DataFrame:
    """Add `pred` using the weights in the state table at `path`, read only on the executors."""
    spark = cells.sparkSession
    load_state = table_loader(spark, model, path)

    @arrow_udf("array<double>")
    def score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        tensors = to_double_precision(unflatten(model, load_state()[0]))
        for inputs, type_codes in batches:
            yield to_vectors(
                _predict_in_batches(model, tensors, inputs, type_codes.to_numpy())
            )

    n_tasks = task_count(
        spark, cells.count(), _INFERENCE_BATCH_SIZE // 2, _MAX_TASK_CELLS
    )
    # Mark the UDF nondeterministic so Catalyst does not rerun inference for each use of its output.
    pred = score.asNondeterministic()("inputs", "type_code")
    return cells.repartition(n_tasks, "cell_id").withColumn("pred", pred)
