"""Tests for table and model store round trips and overwrite behavior on reruns."""

from pathlib import Path

import numpy as np
import pytest
from numpy.testing import assert_array_equal
from pyspark.errors import SparkRuntimeException
from cellweave.plans import evaluation, matrix, samples
from cellweave.sources.folders import BACKUP_DIR
from cellweave.sources.model_store import (
    SavedModel,
    load_models,
    read_models,
    save_models,
)
from cellweave.sources.tables import read_table, write_table
from tests import brute_force
from tests.comparing import as_tuples


def test_overwrite_replaces_table_and_backs_up_existing_files(spark, out_dir):
    unrelated_file = Path(out_dir, "numbers", "notes.txt")
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("not a table")
    write_table(spark.range(5), out_dir, "numbers")
    assert as_tuples(write_table(spark.range(2), out_dir, "numbers"), "id") == [
        (0,),
        (1,),
    ]
    [backup_file] = Path(out_dir, BACKUP_DIR).glob("*/numbers/notes.txt")
    assert backup_file.read_text() == "not a table"
    assert (
        spark.read.parquet(f"{out_dir}/{BACKUP_DIR}/*/numbers/*.parquet").count() == 5
    )


def test_failed_overwrite_preserves_existing_table(spark, out_dir):
    write_table(spark.range(2), out_dir, "numbers")
    with pytest.raises(SparkRuntimeException, match="made up"):
        failing_df = spark.range(1).selectExpr(
            "bigint(raise_error('a made up failure')) AS id"
        )
        write_table(failing_df, out_dir, "numbers")
    assert as_tuples(read_table(spark, out_dir, "numbers"), "id") == [(0,), (1,)]
    assert [path.name for path in Path(out_dir).iterdir()] == ["numbers"]


def test_saving_a_fold_again_overwrites_only_that_fold(spark, out_dir):
    def make_model(run_name: str, fold: int, score: float) -> SavedModel:
        return SavedModel(
            run_name, fold, score, "{}", {f"w{score}": np.full((2, 3), score)}
        )

    special_name = "a/b=c: [1]*%20"
    assert load_models(read_models(spark, out_dir)) == []
    save_models(
        spark,
        [
            make_model("007", 0, 1),
            make_model(special_name, 0, 2),
            make_model(special_name, 1, 3),
        ],
        out_dir,
    )
    save_models(spark, [make_model(special_name, 1, 4)], out_dir)
    loaded = load_models(read_models(spark, out_dir))
    keys = [(m.run_name, m.fold, m.score, list(m.tensors)) for m in loaded]
    assert keys == [
        ("007", 0, 1, ["w1"]),
        (special_name, 0, 2, ["w2"]),
        (special_name, 1, 4, ["w4"]),
    ]
    assert_array_equal(loaded[2].tensors["w4"], np.full((2, 3), 4))
    assert [m.fold for m in load_models(read_models(spark, out_dir, special_name))] == [
        0,
        1,
    ]


def test_unpaired_train_cells_are_reported(spark, awkward_dir, out_dir):
    paired = samples.pair_inputs_with_targets(spark, awkward_dir, out_dir).select(
        "cell_id"
    )
    unpaired = read_table(spark, out_dir, samples.UNPAIRED_CELLS).select("cell_id")
    expected = sorted(
        (cell,) for cell in brute_force.load_ordered_cell_ids(awkward_dir, "train")
    )
    assert as_tuples(paired.union(unpaired), "cell_id") == expected


def test_validation_report_writes_batch_and_overall_metrics(
    spark, awkward_dir, out_dir
):
    report = evaluation.validation_report(spark, awkward_dir, out_dir)
    losses = read_table(spark, out_dir, evaluation.METRIC_HISTORY).filter(
        "metric = 'loss'"
    )
    assert losses.filter("batch_id IS NULL").count() == report.count()
    assert losses.dropna().count() == sum(row.n_batches for row in report.collect())
