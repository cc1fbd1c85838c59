"""Tests for operators on small inputs and their distributed fallbacks above the lookup limit."""

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import count_distinct

from cellweave.bounds import (
    TooLargeError,
    collect_small,
    check_broadcast_size,
    create_local_df,
)
from cellweave.operators import history
from cellweave.operators.blending import (
    blend_predictions,
    score_blend_weights,
    compute_run_correlations,
)
from cellweave.operators.evaluation import (
    compute_batch_metrics,
    compute_epoch_metrics,
    score_pairs,
)
from cellweave.operators.folds import assign_group_folds
from cellweave.operators.matrix import (
    index_stacked_rows,
    slice_rows,
    split_stacked_rows,
)
from cellweave.operators.metadata import build_label_codes
from cellweave.operators.ordering import number_rows, rank_rows
from cellweave.operators.pruning import filter_genes_by_rule, select_genes
from cellweave.plans import evaluation, matrix, samples
from cellweave.plans.inputs import Inputs
from tests import brute_force
from tests.comparing import as_tuples, assert_same_rows, run_sql


def test_rows_are_numbered_across_the_whole_key_range(spark, uncoalesced):
    keys = [-(2**63), -(2**40), -1, 0, 1, 2**16 - 1, 2**16, 2**40, 2**63 - 1]
    df = create_local_df(
        spark, [(g, key) for key in keys[::-1] for g in "ab"], "g string, key long"
    )
    expected = [(g, key, pos) for g in "ab" for pos, key in enumerate(keys)]
    assert (
        as_tuples(number_rows(df, "key", "at", by=["g"]), "g", "key", "at") == expected
    )
    ranked = as_tuples(rank_rows(df, ["g", "key"], "at"), "g", "key", "at")
    assert [pos for *_, pos in ranked] == list(range(len(expected)))


def test_stacked_rows_are_sliced_and_split_into_train_and_test(spark):
    rows = [("a", "test", 1), ("b", "train", 9), ("c", "train", 4), ("d", "test", 0)]
    stacked = index_stacked_rows(
        create_local_df(spark, rows, "cell_id string, split string, line_no long")
    )
    train, test = (
        as_tuples(df, "row_pos", "cell_id") for df in split_stacked_rows(stacked, 2)
    )
    assert (train, test) == ([(0, "c"), (1, "b")], [(2, "d"), (3, "a")])
    assert as_tuples(slice_rows(stacked, 3, 9), "out_row", "cell_id") == [(0, "a")]


@pytest.mark.parametrize("n_folds", [1, 3, 5])
@pytest.mark.parametrize("max_lookup", [1000, 0], ids=["looked_up", "distributed"])
def test_groups_are_assigned_to_smallest_fold(spark, n_folds, max_lookup):
    sizes = [150, 70, 70, *np.random.default_rng(n_folds).integers(1, 6, 200)]
    donors = [donor - 50 for donor, size in enumerate(sizes) for _ in range(size)]
    cells = create_local_df(spark, [(donor,) for donor in donors], "donor long")
    folds = assign_group_folds(cells, "donor", n_folds, max_lookup).toPandas()
    assert folds.set_index("donor")["fold"].to_dict() == brute_force.deal(
        donors, n_folds
    )
    assert folds["fold_cells"].equals(folds.groupby("fold")["n_cells"].transform("sum"))


def test_distributed_label_encoding_and_gene_selection_match_lookup(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    ranked = build_label_codes(inputs.cohort(), "cell_type", "type_code", max_lookup=2)
    assert_same_rows(ranked, inputs.type_codes().toArrow())
    raw = inputs.matrix().materialized()
    via_lookup, via_join = (
        select_genes(raw, filter_genes_by_rule(raw), limit) for limit in (1000, 2)
    )
    assert_same_rows(via_join.rows, via_lookup.rows.toArrow())
    assert_same_rows(via_join.genes, via_lookup.genes.toArrow())


def test_oversized_collect_and_broadcast_raise(spark):
    with pytest.raises(TooLargeError):
        collect_small(spark.range(4), "rows", max_rows=3)
    with pytest.raises(TooLargeError):
        check_broadcast_size(1 << 40, "weights")


def test_partial_batch_has_full_weight_in_loss_but_not_in_score(spark):
    y_true = [[1, 2, 3, 4], [0, 2, 0, 6], [4, 3, 2, 1]]
    y_pred = [[2, 4, 6, 8], [1, 1, 2, 4], [1, 2, 3, 4]]
    schema = "line_no long, targets array<float>, pred array<float>"
    scored = score_pairs(
        create_local_df(spark, zip(range(3), y_true, y_pred, strict=True), schema)
    )
    report = compute_epoch_metrics(
        compute_batch_metrics(scored, [], batch_size=2), []
    ).first()
    assert_allclose([report.loss, report.score], [0.041667, 0.277778], atol=1e-6)


def test_blend_divides_by_the_number_of_models(spark):
    rows = [("c", "r", 0, [2, 4, 6, 8]), *[("c", "r", 1, [1, 1, 2, 4])] * 2]
    schema = "cell_id string, run_name string, fold int, pred array<float>"
    predictions = create_local_df(spark, rows, schema)
    weights = [("r", 1, 0.6), ("r", 0, 0.9)]
    scores = create_local_df(spark, weights, "run_name string, fold int, score double")
    blend = blend_predictions(predictions, scores).first().blend
    assert_allclose(blend, [-0.848687, -0.446195, 0.201246, 1.093636], atol=1e-6)


def test_constant_blend_of_anticorrelated_runs_scores_zero(spark):
    schema = "cell_id string, targets array<float>, a array<float>, b array<float>"
    cells = create_local_df(spark, [("c", [1, 2, 4], [1, 2, 4], [-3, -6, -12])], schema)
    curve = score_blend_weights(compute_run_correlations(cells, "a", "b"), n_steps=4)
    expected = [
        (0, -1, False),
        (1, -1, False),
        (2, 0, False),
        (3, 1, True),
        (4, 1, False),
    ]
    assert_allclose(as_tuples(curve, "step", "mean_pearson", "is_best"), expected)


def test_early_stopping_triggers_six_epochs_after_best_but_not_before_epoch_eleven(
    spark,
):
    curves = {
        0: lambda e: -abs(e - 6),
        1: lambda e: -abs(e - 9),
        2: lambda e: 0.5,
        3: lambda e: e,
    }
    rows = [(1, fold, e, curve(e)) for fold, curve in curves.items() for e in range(20)]
    scores = create_local_df(
        spark, rows, "run_id long, fold int, epoch int, score double"
    )
    best = as_tuples(
        history.select_best_epochs(scores), "fold", "best_epoch", "stop_epoch"
    )
    assert best == [(0, 6, 12), (1, 9, 15), (2, 0, 11), (3, 19, None)]


def test_epoch_shuffles_are_uncorrelated_reproducible_permutations(
    spark, sample_dir, uncoalesced
):
    cells = brute_force.load_ordered_cell_ids(sample_dir, "train")
    result = samples.shuffle_epoch_batches(spark, sample_dir).toPandas()
    assert result["shuffled_pos"].equals(128 * result["batch_id"] + result["batch_row"])
    orders = result.pivot(index="cell_id", columns="epoch", values="shuffled_pos").loc[
        cells
    ]
    assert (np.sort(orders.T) == np.arange(len(cells))).all()
    ranks = [*orders.T.to_numpy(), np.arange(len(cells)), np.argsort(np.argsort(cells))]
    assert np.abs(np.corrcoef(ranks) - np.eye(5))[:3].max() < 5 / np.sqrt(len(cells))
    single_epoch = samples.shuffle_epoch_batches(spark, sample_dir, epochs=[2])
    assert (
        dict(as_tuples(single_epoch, "cell_id", "shuffled_pos")) == orders[2].to_dict()
    )


def test_shuffled_fold_batches_preserve_training_cell_values(spark, awkward_dir):
    columns = ["cell_id", "side", "col_pos", "amount"]
    train_cells = samples.fold_roles(spark, awkward_dir).where(
        "fold = 1 AND phase = 'train'"
    )
    unshuffled = samples.sparse_training_batches(spark, awkward_dir)
    shuffled = samples.shuffled_fold_batches(spark, awkward_dir, fold=1, batch_size=16)
    expected = unshuffled.join(train_cells, "cell_id", "left_semi").select(columns)
    assert_same_rows(shuffled.select(columns), expected.toArrow())
    counts = shuffled.groupBy("batch_id", "batch_row").agg(
        count_distinct("cell_id").alias("n")
    )
    assert counts.where("n > 1 OR batch_row >= 16").isEmpty()


def assert_near_rank(values: list[float], estimate: float, quantile: float) -> None:
    ranks = (
        np.flatnonzero(np.isclose(np.sort(values), estimate, rtol=1e-12, atol=0)) + 1
    )
    assert np.abs(ranks - quantile * len(values)).min() <= 0.01 * len(values) + 1


def test_approx_donor_profile_is_within_tolerance(spark, data_dir):
    sql = """SELECT donor, count(DISTINCT cell_id) AS n_cells, count(DISTINCT gene_id) AS n_genes,
                    list(reading) AS readings
             FROM matrix_entries WHERE isfinite(reading) AND reading <> 0 GROUP BY 1 ORDER BY 1"""
    estimates = (
        matrix.approx_donor_matrix_profile(spark, data_dir).orderBy("donor").collect()
    )
    for row, exact in zip(estimates, run_sql(data_dir, sql).to_pylist(), strict=True):
        assert (row.donor, row.n_rows) == (exact["donor"], len(exact["readings"]))
        for name in ("n_cells", "n_genes"):
            assert row[name] == pytest.approx(exact[name], rel=0.05, abs=2)
        for percentile in (50, 90, 99):
            assert_near_rank(exact["readings"], row[f"p{percentile}"], percentile / 100)


def test_approx_pearson_quantiles_are_within_tolerance(spark, data_dir):
    scores = evaluation.row_pearson(spark, data_dir).dropna().toPandas()
    exact = scores.groupby(["run_name", "fold"])["pearson"].agg(list)
    estimates = evaluation.approx_pearson_quantiles(spark, data_dir).orderBy(
        "run_name", "fold"
    )
    for row, (key, values) in zip(estimates.collect(), exact.items(), strict=True):
        assert (row.run_name, row.fold, row.n_cells) == (*key, len(values))
        for percentile in (5, 50, 95):
            assert_near_rank(values, row[f"p{percentile:02d}"], percentile / 100)
