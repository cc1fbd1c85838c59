"""Tests for the numerical routines used in training and scoring tasks."""

import math
import subprocess
import sys
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from cellweave.learning.layers import convolution, mish, mish_with_slope
from cellweave.learning.models import (
    FULL_WIDTHS,
    ConvNet,
    Linear,
    model_of,
    compute_outputs,
)
from tests import brute_force

SMALL_NETWORK = ConvNet(
    6, 5, n_types=3, channels=2, stage_channels=3, head=(7, 4), n_residual=2
)
Y_TRUE = np.array([[1.0, 2, 3, 4], [0, 2, 0, 6], [4, 3, 2, 1]])
Y_PRED = np.array([[2.0, 4, 6, 8], [1, 1, 2, 4], [1, 2, 3, 4]])


def make_random_tensors(model, rng: np.random.Generator) -> dict[str, np.ndarray]:
    return {name: rng.normal(0, 0.3, shape) for name, shape in model.shapes().items()}


def test_mish_matches_known_values_including_extremes():
    values, _ = mish(np.array([-2.0, -1, 0, 1, 2, -1e4, 1e4]))
    assert_allclose(
        values, [-0.252501, -0.303401, 0, 0.865098, 1.943959, 0, 1e4], atol=1e-6
    )


@pytest.mark.parametrize("n_cells", [1, 9])
def test_network_matches_reference_implementation(n_cells):
    rng = np.random.default_rng(0)
    tensors = make_random_tensors(SMALL_NETWORK, rng)
    inputs = rng.normal(size=(n_cells, 6))
    codes = rng.integers(3, size=n_cells)
    outputs, _ = SMALL_NETWORK.forward(tensors, inputs, codes)
    assert_allclose(outputs, brute_force.network(tensors, inputs, codes), atol=1e-12)


@pytest.mark.parametrize(
    ("places", "taps", "n_calls"), [(16, 3, 3), (8, 5, 5), (8, 15, 1)]
)
def test_convolution_batches_matmul_calls_across_positions(
    monkeypatch, places, taps, n_calls
):
    rng = np.random.default_rng(0)
    calls = []
    matmul = np.matmul
    weight = rng.normal(size=(4, 3, taps))
    x = rng.normal(size=(places, 3, 9))
    grad_out = rng.normal(size=(places, 4, 9))
    monkeypatch.setattr(
        np, "matmul", lambda *args, **kw: calls.append(1) or matmul(*args, **kw)
    )
    output, backward = convolution({"c.weight": weight, "c.bias": np.zeros(4)}, "c")(x)
    grad_in = backward(grad_out, grads := {})
    assert len(calls) == 3 * n_calls

    padded = np.pad(x, [(taps // 2, taps // 2), (0, 0), (0, 0)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, taps, axis=0)
    assert_allclose(output, np.einsum("oit,pict->poc", weight, windows), atol=1e-12)
    assert_allclose(
        grads["c.weight"], np.einsum("poc,pict->oit", grad_out, windows), atol=1e-12
    )
    assert (grad_in * x).sum() == pytest.approx((output * grad_out).sum(), rel=1e-10)


def test_mish_with_slope_backward_does_not_recompute_exp(monkeypatch):
    x = np.array([-1e4, -2, 0, 0.3, 19, 21, 1e4], "f4")
    (baseline, baseline_backward), (cached, cached_backward) = mish(x), mish_with_slope(
        x
    )
    expected = baseline_backward(x, {})
    monkeypatch.delattr(np, "exp")
    assert (cached == baseline).all() and (cached_backward(x, {}) == expected).all()


def test_inference_matches_forward_without_retaining_activations():
    network, rng = ConvNet(), np.random.default_rng(0)
    batch = (
        make_random_tensors(network, rng),
        rng.normal(size=(64, 256)),
        rng.integers(7, size=64),
    )
    tracemalloc.start()
    actual = compute_outputs(network, *batch)
    inference_peak = tracemalloc.get_traced_memory()[1]
    expected = network.forward(*batch)[0]
    forward_peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (actual == expected).all() and inference_peak < forward_peak / 3


@pytest.mark.parametrize(
    "model", [SMALL_NETWORK, Linear(6, 5)], ids=["network", "linear"]
)
def test_gradient_of_every_tensor_matches_finite_differences(model):
    rng = np.random.default_rng(1)
    tensors = make_random_tensors(model, rng)
    inputs = rng.normal(size=(9, 6))
    codes = rng.integers(3, size=9)
    grad_out = rng.normal(size=(9, 5))
    grads = model.forward(tensors, inputs, codes)[1](grad_out)
    for name, tensor in tensors.items():
        delta = 1e-6 * rng.normal(size=tensor.shape)
        output_plus, output_minus = (
            model.forward({**tensors, name: perturbed}, inputs, codes)[0]
            for perturbed in (tensor + delta, tensor - delta)
        )
        central_diff = ((output_plus - output_minus) * grad_out).sum() / 2
        assert (grads[name] * delta).sum() == pytest.approx(
            central_diff, rel=1e-5
        ), name


def test_random_init_is_reproducible_regardless_of_type_count():
    few, many = (
        ConvNet(n_types=n).random_start(np.random.default_rng(1)) for n in (3, 9)
    )
    assert all(
        (tensor == many[name][: len(tensor)]).all() for name, tensor in few.items()
    )


def test_ridge_fit_does_not_hang_after_a_fork():
    script = """
import subprocess
import numpy as np
from cellweave.learning.moments import Moments
subprocess.run("true", preexec_fn=lambda: None)
Moments(np.eye(257, 397)).ridge(0.1)
"""
    root = Path(__file__).parents[1]
    subprocess.run([sys.executable, "-c", script], cwd=root, check=True, timeout=60)


def test_full_size_network_has_61_million_parameters():
    assert sum(map(math.prod, ConvNet(**FULL_WIDTHS).shapes().values())) == 61_047_180


def test_model_architecture_is_inferred_from_tensors():
    tensors = make_random_tensors(SMALL_NETWORK, np.random.default_rng(4))
    assert model_of(tensors) == SMALL_NETWORK
    del tensors["stage1.branch2.conv1.weight"]
    with pytest.raises(ValueError, match="complete"):
        model_of(tensors)
