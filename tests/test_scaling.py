"""Tests for cluster scalability: physical plans, key skew, and the shared directory."""

import re
import subprocess
import sys
from types import SimpleNamespace

import numpy as np
import pytest
from numpy.testing import assert_array_equal
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, spark_partition_id

from cellweave.bounds import broadcast_if_small, prefilter
from cellweave.operators import array_sums
from cellweave.operators.ordering import number_rows
from cellweave.plans import evaluation, history, matrix, predictions, samples, training
from cellweave.workspace import get_shared_dir

N_ROWS = 600_000


@pytest.fixture
def plan_of(capsys):
    """Provide a function that returns a DataFrame's physical plan."""

    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def lopsided(spark, settings, uncoalesced):
    """Disable auto-broadcast and return skewed rows with a unique `id`, half with `key` 0."""
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    return spark.range(N_ROWS).withColumn("key", col("id") % 2 * (col("id") % 1000))


def get_max_partition_share(df: DataFrame) -> float:
    """Return the largest fraction of the hot key's rows in any one partition."""
    counts = df.groupBy(spark_partition_id()).agg(count_if(col("key") == 0).alias("n"))
    return counts.agg(F.max("n") / F.sum("n")).first()[0]


@pytest.mark.parametrize(
    "query",
    [
        matrix.slice_matrix_rows,
        matrix.gather_matrix_rows,
        matrix.gene_variance_by_split,
        samples.assign_batches,
        samples.shuffle_epoch_batches,
        samples.zero_duplicate_test_features,
        predictions.blend_fold_predictions,
        predictions.check_predictions_complete,
        evaluation.blend_weight_search,
        history.best_epoch_per_fold,
    ],
)
def test_plan_has_no_cross_join_row_udf_or_global_window(
    spark, tiny_dir, plan_of, query
):
    plan = plan_of(query(spark, tiny_dir))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert "SinglePartition" not in plan or "Window" not in plan


def test_entries_are_scanned_once_with_column_pruning_and_filter_pushdown(
    spark, tiny_dir, plan_of
):
    nodes = plan_of(matrix.zero_sum_genes(spark, tiny_dir)).split("\n\n")
    [scan] = [node for node in nodes if "matrix_entries.parquet" in node]
    assert "ReadSchema: struct<cell_id:string,gene_id:bigint,reading:float>" in scan
    assert "Not(EqualTo(reading,0.0))" in scan


def test_worst_cells_query_applies_partial_limit_before_shuffle(
    spark, tiny_dir, plan_of
):
    assert "row_number(), 10, Partial" in plan_of(
        evaluation.worst_cells_per_donor(spark, tiny_dir)
    )


def test_table_is_broadcast_only_within_row_limit(spark, lopsided, plan_of):
    ids = spark.range(100)
    for max_rows, expected in ((100, True), (99, False)):
        joined = lopsided.join(broadcast_if_small(ids, max_rows), "id")
        for df in (joined, prefilter(lopsided, ids, max_rows).join(ids, "id")):
            assert ("BroadcastHashJoin" in plan_of(df)) == expected
            assert df.count() == 100


def test_row_numbering_spreads_hot_key_across_partitions(lopsided):
    numbered = number_rows(lopsided, "id", "at", by=["key"])
    assert numbered.filter("key = 0 AND at <> id div 2").isEmpty()
    assert get_max_partition_share(numbered) < 0.5


@pytest.mark.parametrize("n_partitions", [2, 20])
def test_arrays_are_summed_with_tree_aggregation(spark, monkeypatch, n_partitions):
    monkeypatch.setattr(array_sums, "_FAN_IN", 3)
    monkeypatch.setattr(array_sums, "_PIECE_VALUES", 8)

    def generate_arrays(batches):
        for batch in batches:
            yield from (("ones", np.ones(length)) for length in batch["id"].to_pylist())

    lengths = spark.range(31, numPartitions=n_partitions)
    sums = array_sums.sum_arrays(lengths, generate_arrays, n_partitions)
    assert_array_equal(sums["ones"], np.arange(30, 0, -1))


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    dirs = [None]
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_dir(session) == "hdfs:///shared"
