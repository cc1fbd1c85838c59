"""Tests for scoring with saved networks against a NumPy reference implementation."""

from dataclasses import replace

import numpy as np
from numpy.testing import assert_allclose

from cellweave.learning.scoring import predict_blend, prepare_scoring_inputs
from cellweave.plans import predictions
from cellweave.plans.inputs import Inputs
from cellweave.sources.tables import read_table
from cellweave.streaming import jobs
from tests import brute_force
from tests.comparing import as_tuples


def unscorable_cells(data_dir: str) -> list[tuple[str]]:
    input_ids = {row["cell_id"] for row in brute_force.table(data_dir, "cell_features")}
    return [
        (cell,)
        for cell in sorted(
            input_ids - set(brute_force.load_scorable_cells(data_dir)[0])
        )
    ]


def test_every_network_scores_every_scorable_cell(spark, data_dir, out_dir):
    cells, features, codes = brute_force.load_scorable_cells(data_dir)
    networks = brute_force.load_saved_models(data_dir)
    result = (
        predictions.score_with_fold_models(spark, data_dir, out_dir)
        .toArrow()
        .to_pandas()
    )
    rows_by_model = result.sort_values(["cell_id", "target_pos"]).groupby(
        ["run_name", "fold"]
    )
    assert set(rows_by_model.groups) == set(networks)
    for key, rows in rows_by_model:
        expected = brute_force.network(networks[key][1], features, codes)
        assert list(rows["cell_id"][::140]) == cells
        assert_allclose(rows["predicted"], expected.ravel(), atol=1e-11)
    reported = read_table(spark, out_dir, predictions.UNSCORABLE_CELLS)
    assert as_tuples(reported, "cell_id") == unscorable_cells(data_dir)


def test_streamed_cells_are_blended_once_or_marked_unscorable(spark, data_dir, out_dir):
    blends = brute_force.network_blends(data_dir)
    result = jobs.stream_score_cells(spark, data_dir, out_dir).toArrow().to_pandas()
    rows = result.sort_values(["cell_id", "target_pos"])
    assert list(rows["cell_id"][::140]) == list(blends)
    assert_allclose(rows["blend"], np.concatenate(list(blends.values())), atol=1e-10)
    unscored = read_table(spark, out_dir, jobs.SCORED_CELLS).where("status <> 'scored'")
    assert as_tuples(unscored, "cell_id") == unscorable_cells(data_dir)


def test_blend_is_null_with_no_models_or_a_constant_model(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    valid, other, _ = inputs.networks()
    zeroed_head = {
        name: 0 * tensor
        for name, tensor in other.tensors.items()
        if name.startswith("head2")
    }
    for models in ([], [valid, replace(other, tensors=other.tensors | zeroed_head)]):
        cells = prepare_scoring_inputs(inputs.features(), inputs.coded_cohort(), models)
        assert predict_blend(cells, models).where("blend IS NOT NULL").isEmpty()
