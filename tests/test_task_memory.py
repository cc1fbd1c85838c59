"""Tests for task memory overhead beyond the input Arrow batch, using synthetic cells."""

import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.testing import assert_allclose, assert_array_equal

from cellweave.functions import vectors
from cellweave.functions.arrays import to_vectors
from cellweave.learning import shards
from tests import brute_force

VALUES = np.random.default_rng(0).normal(size=(20_000, 140)).astype("f4")


def measure_peak_memory(func: Callable[[], object]) -> tuple[object, int]:
    """Call `func` and return its result and peak traced memory (Python and NumPy) in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_shard_shuffle_does_not_copy_the_shard():
    row_ids = np.arange(len(VALUES))
    arrays = to_vectors(VALUES)
    metadata = {"block": row_ids // 2500, "fold": 0 * row_ids, "type_code": row_ids}
    blocks = list(
        shards._pack_blocks(
            [pa.record_batch(metadata | {"inputs": arrays, "targets": arrays})]
        )
    )

    def run_epoch() -> np.ndarray:
        order = []
        for batch in shards.shuffled_batches(blocks, 100, np.random.default_rng(1)):
            assert_array_equal(batch.inputs, VALUES[batch.type_codes])
            order.append(batch.type_codes.copy())
        return np.array(order)

    order, peak = measure_peak_memory(run_epoch)
    assert_array_equal(
        order, np.random.default_rng(1).permutation(len(VALUES)).reshape(-1, 100)
    )
    assert peak < VALUES.nbytes / 2


def test_pearson_with_decoder_does_not_copy_the_batch(monkeypatch):
    monkeypatch.setattr(vectors.F, "arrow_udf", lambda _: lambda kernel: kernel)
    latent = VALUES[:, :16].astype(float)
    decoder = VALUES[:16].astype(float)
    columns = to_vectors(VALUES), to_vectors(latent)
    actual, peak = measure_peak_memory(lambda: vectors.pearson(*columns, decoder))
    assert_allclose(
        actual, brute_force.pearson(latent @ decoder, VALUES.astype(float)), atol=1e-12
    )
    assert peak < VALUES.nbytes
