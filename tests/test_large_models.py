"""Test per-tensor updates and scoring with lazily loaded weights, using synthetic cells."""

import tracemalloc

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.sql.functions import col

from cellweave.bounds import create_local_df
from cellweave.learning.layers import to_double_precision
from cellweave.learning.models import ConvNet, Linear, compute_outputs
from cellweave.learning.scoring import (
    obstacle,
    predict,
    predict_blend,
    predict_held_out,
)
from cellweave.learning.shards import MiniBatch
from cellweave.sources import model_store
from cellweave.sources.model_store import (
    SavedModel,
    open_models,
    save_models,
    write_models,
)
from tests import brute_force
from tests.comparing import align_by_cell_id

NARROW_NETWORK = ConvNet(n_types=3, channels=2, stage_channels=3, head=(7, 4))
WIDE_NETWORK = ConvNet(n_types=3, channels=64, stage_channels=128, head=(512, 128))
CELL_IDS = [f"c{i:02}" for i in range(12)]
INPUTS = np.random.default_rng(0).normal(size=(12, 256)).astype("f4")
TYPE_CODES = np.arange(12) % 3
BATCH = MiniBatch(INPUTS, INPUTS[:, :140], TYPE_CODES, held_out=False)
TENSOR_CHUNK_SCHEMA = (
    "tensor_name string, shape array<int>, weights array<float>, piece long"
)


@pytest.fixture(scope="module")
def cells(spark):
    rows = [(cell_id, i % 2, INPUTS[i], i % 3) for i, cell_id in enumerate(CELL_IDS)]
    return create_local_df(
        spark, rows, "cell_id string, fold int, inputs array<float>, type_code int"
    )


def make_fold_models(network, run_name):
    fold_params = [
        network.random_start(np.random.default_rng(fold)) for fold in range(3)
    ]
    return [
        SavedModel(run_name, fold, 0.5 + fold / 8, "{}", params)
        for fold, params in enumerate(fold_params)
    ]


def test_scoring_does_not_copy_kernels_per_batch():
    params = WIDE_NETWORK.random_start(np.random.default_rng(0))
    batch = (INPUTS.astype(float), TYPE_CODES)
    tensors = to_double_precision(params)
    tracemalloc.start()
    outputs = compute_outputs(WIDE_NETWORK, tensors, *batch)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    reference_params = {name: tensor.astype(float) for name, tensor in params.items()}
    assert_array_equal(outputs, WIDE_NETWORK.forward(reference_params, *batch)[0])
    assert peak_bytes < tensors["stage1.branch2.conv0.weight"].nbytes


def test_large_models_are_blended_without_collecting_weights(
    spark, cells, out_dir, monkeypatch
):
    saved = make_fold_models(WIDE_NETWORK, "wide")
    save_models(spark, saved, out_dir)
    monkeypatch.delattr(model_store, "fetch_parameters")
    models = open_models(spark, out_dir)
    blended_df = predict_blend(cells.withColumn("obstacle", obstacle(models)), models)
    outputs = [
        brute_force.network(m.arrays(float), INPUTS.astype(float), TYPE_CODES)
        for m in saved
    ]
    weighted = [
        m.score * brute_force.standardize(output)
        for m, output in zip(saved, outputs, strict=True)
    ]
    assert_allclose(
        np.stack(align_by_cell_id(blended_df, CELL_IDS)["blend"]),
        np.mean(weighted, axis=0),
        atol=1e-9,
    )


@pytest.mark.parametrize("score", [predict, predict_held_out])
def test_lazy_and_eager_loading_give_identical_predictions(
    spark, cells, tmp_path, monkeypatch, score
):
    model_dir = str(tmp_path / "100% ä+b")
    run_name = "a/b c=50%"
    assert open_models(spark, model_dir) == []
    save_models(
        spark,
        make_fold_models(NARROW_NETWORK, run_name)
        + make_fold_models(Linear(), "other"),
        model_dir,
    )
    eager_models = open_models(spark, model_dir, run_name)
    monkeypatch.setattr(model_store, "MAX_FETCHED_BYTES", 0)
    lazy_models = open_models(spark, model_dir, run_name)
    assert [model.held_bytes > 0 for model in eager_models + lazy_models] == 3 * [
        True
    ] + 3 * [False]
    assert (
        sorted(score(cells, lazy_models).collect())
        == sorted(score(cells, eager_models).collect())
        != []
    )


def test_tensor_chunks_are_ordered_and_missing_chunk_raises(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(model_store, "MAX_FETCHED_BYTES", 0)
    chunks = {70: [5.0], 7: [0.0, 1.0, 2.0], 30: [3.0, 4.0]}
    chunks_df = create_local_df(
        spark,
        [("w", (2, 3), chunks[chunk_id], chunk_id) for chunk_id in chunks],
        TENSOR_CHUNK_SCHEMA,
    )
    chunks_df = SavedModel("cut", 0, 1.0, "{}", {}).label(chunks_df.repartition(2))
    write_models(chunks_df, out_dir)
    [model] = open_models(spark, out_dir)
    assert_array_equal(model.arrays(float)["w"], np.arange(6).reshape(2, 3))
    write_models(chunks_df.filter(col("piece") != 30), out_dir)
    with pytest.raises(FileNotFoundError):
        model.arrays(float)
    with pytest.raises(ValueError, match="do not make up"):
        open_models(spark, out_dir)
