"""Test queries against hand-computed results for five synthetic cells and a four-protein panel."""

from datetime import timedelta

import pytest

from cellweave.plans import evaluation, history, matrix, predictions, samples
from cellweave.sources.tables import read_input, write_input
from cellweave.sources.widths import declare_width
from tests.datasets import TABLE_SCHEMAS, BASE_TIMESTAMP, NAN, write_tables

LATER_TIMESTAMP = BASE_TIMESTAMP + timedelta(hours=1)
CURVE = [0.25, 0.25, 0.5, *[0.25] * 10, 0.75]
TABLES = {
    "genes": [
        (10, 0, "kept"),
        (11, 1, "cancels"),
        (12, 2, "test"),
        (13, 3, "kept"),
        (14, 4, None),
    ],
    "matrix_rows": [
        *[("a", "train", 5), ("b", "train", 20), ("c", "train", 7)],
        *[("x", "test", 9), ("y", "test", 1)],
    ],
    "matrix_entries": [
        *[("a", 10, 1, 1), ("a", 10, 1, 1), ("a", 11, 2, 1)],
        *[("b", 10, NAN, 1), ("b", 11, -2, 1), ("b", 13, 3, 1)],
        *[
            ("x", 10, 1, 1),
            ("x", 12, 2, 1),
            ("y", 13, 0, 1),
            ("y", 99, 5, 1),
            ("stray", 14, 1, 1),
        ],
    ],
    "row_picks": [(1, 0, "x"), (1, 5, None), (1, 9, "x")],
    "cell_metadata": [
        *[("a", 13176, "T", "citeseq")] * 2,
        *[
            ("b", 7, "B", "citeseq"),
            ("c", 7, None, "citeseq"),
            ("x", 8, "A", "CiteSeq"),
        ],
    ],
    "cell_targets": [
        ("a", [1, 2, 3, 4]),
        ("b", [0, 2, 0, 6]),
        ("c", [4, 3, 2, 1]),
        ("x", [1, 2]),
    ],
    "fold_predictions": [
        *[("a", "beta", 0, [2, 4, 6, 8], BASE_TIMESTAMP)] * 2,
        ("b", "beta", 0, [1, 1, 2, 4], BASE_TIMESTAMP),
        ("c", "beta", 1, [1, 1, 1, 1], BASE_TIMESTAMP),
        ("x", "alpha", 0, [0, 0, 2, 2], BASE_TIMESTAMP),
        ("x", "alpha", 1, [9, 3, 9, 3], BASE_TIMESTAMP),
    ],
    "fold_models": [("alpha", 0, 0.9, "{}", None), ("alpha", 1, 0.5, "{}", None)],
    "training_log": [
        *[
            (1, 0, epoch, "val/pearson", epoch + 1, score, BASE_TIMESTAMP)
            for epoch, score in enumerate(CURVE)
        ],
        (1, 1, 0, "val/pearson", 1, 0.75, BASE_TIMESTAMP),
        (1, 1, 0, "val/pearson", 1, 0.25, LATER_TIMESTAMP),
        (2, 0, 0, "val/pearson", 1, 0.5, BASE_TIMESTAMP),
    ],
}
EXPECTED = {
    matrix.stacked_row_index: [
        *[("a", "train", 0, 0), ("c", "train", 1, 1), ("b", "train", 2, 2)],
        *[("y", "test", 0, 3), ("x", "test", 1, 4)],
    ],
    matrix.zero_sum_genes: [
        (11, "cancels", 1, 2, 0),
        (12, "test", 2, 0, 1),
        (14, None, 4, 0, 0),
    ],
    matrix.kept_gene_columns: [
        *[(10, 0, 0, 0), (11, 1, None, 1), (13, 3, 1, 2)],
        *[(12, 2, None, None), (14, 4, None, None)],
    ],
    matrix.preprocess_matrix: [
        (0, 0, "a", 10, "train", 1),
        (2, 1, "b", 13, "train", 3),
        (4, 0, "x", 10, "test", 1),
    ],
    matrix.matrix_profile: [
        ("train", 3, 5, 2, 4, 2, 1, 2 / 6),
        ("test", 2, 5, 2, 2, 1, 1, 1 / 4),
        ("all", 5, 5, 2, 6, 3, 2, 3 / 10),
    ],
    matrix.store_sparse_rows: [
        ("a", 0, 0, 2, [0, 1], [1, 2]),
        ("c", 1, 2, 0, [], []),
        ("b", 2, 2, 2, [1, 3], [-2, 3]),
        ("y", 3, 4, 0, [], []),
        ("x", 4, 4, 2, [0, 2], [1, 2]),
    ],
    matrix.gather_matrix_rows: [
        *[(1, 0, 0, "x", 1), (1, 0, 2, "x", 2)],
        *[(1, 2, 0, "x", 1), (1, 2, 2, "x", 2)],
    ],
    matrix.duplicate_matrix_rows: [
        *[("a", "train", "a", 2, 1), ("x", "test", "a", 2, 1)],
        *[("c", "train", "c", 2, 1), ("y", "test", "c", 2, 1)],
    ],
    matrix.pruning_loss_by_cell: [("x", 2, 1, 4 / 5), ("y", 0, 0, None)],
    samples.encode_cohort_metadata: [
        ("a", 13176, "T", 1, 0),
        ("b", 7, "B", 0, 1),
        ("c", 7, None, None, 1),
    ],
    samples.attach_metadata: [
        ("a", "train", 13176, "T", "ok"),
        ("b", "train", 7, "B", "ok"),
        ("c", "train", 7, None, "incomplete"),
        ("x", "test", None, None, "other_technology"),
        ("y", "test", None, None, "absent"),
    ],
    samples.donor_group_folds: [(7, 2, 0, 2), (13176, 1, 1, 1)],
    evaluation.row_pearson: [
        ("a", "beta", 0, 1),
        ("b", "beta", 0, 5 / 6),
        ("c", "beta", 1, None),
    ],
    evaluation.mean_pearson_by_model: [
        ("beta", 0, 2, 0, 11 / 12, 11 / 12),
        ("beta", 1, 1, 1, None, None),
    ],
    evaluation.batch_pearson_loss: [
        ("beta", 0, 0, 2, 0, -11 / 12),
        ("beta", 1, 0, 1, 1, None),
    ],
    evaluation.mae_mse_by_model: [
        ("beta", 0, 2, 16 / 8, 40 / 8),
        ("beta", 1, 1, 6 / 4, 14 / 4),
        ("beta", None, 3, 22 / 12, 54 / 12),
    ],
    evaluation.adjusted_mape: [
        ("beta", 0, 8, 2, 2900 / 48, 5, 2900 / 48 + 5),
        ("beta", 1, 4, 0, 2300 / 48, 3.5, 2300 / 48 + 3.5),
    ],
    predictions.blend_fold_predictions: [
        *[("x", 0, 2, -0.2), ("x", 1, 2, -0.7)],
        *[("x", 2, 2, 0.7), ("x", 3, 2, 0.2)],
    ],
    history.best_epoch_per_fold: [
        (1, 0, 2, 0.5, 11, 2),
        (1, 1, 0, 0.25, None, 0),
        (2, 0, 0, 0.5, None, 0),
    ],
    history.cv_summary: [(2, 1, 0.5, 0.5, 0.5, 1), (1, 2, 0.375, 0.25, 0.5, 2)],
}


@pytest.fixture(scope="module")
def hand_dir(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("by_hand"), dict.fromkeys(TABLE_SCHEMAS, []) | TABLES
    )
    targets_df = declare_width(
        read_input(spark, data_dir, "cell_targets"), "targets", 4
    )
    write_input(targets_df, data_dir, "cell_targets")
    return data_dir


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_rows(spark, hand_dir, query):
    actual = sorted(map(tuple, query(spark, hand_dir).collect()), key=repr)
    assert actual == [
        tuple(map(pytest.approx, row)) for row in sorted(EXPECTED[query], key=repr)
    ]
