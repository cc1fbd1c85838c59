"""Test bucketing (fewer shuffles), clustering (fewer reads) and declared widths (no inference)."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from cellweave.plans import matrix, samples
from cellweave.plans.inputs import Inputs
from cellweave.sources.widths import WIDTH_CONF_KEY
from tests import brute_force
from tests.comparing import as_tuples
from tests.datasets import to_arrow, write_tables

N_ROWS = 140_000
# A synthetic 60-protein panel, and one invalid row with the default width.
PANEL = [
    (f"c{i}", np.random.default_rng(i).normal(size=60).tolist()) for i in range(500)
]
NAN_ROW = [("odd", [float("nan")] * 140)]


def block(spark, factor: int) -> DataFrame:
    label_exprs = "string(id) AS cell_id", "if(id % 3 = 0, 'test', 'train') AS split"
    return spark.range(500, numPartitions=factor).selectExpr(
        *label_exprs, f"array(id * {factor}) vec"
    )


def get_scan_metric(df: DataFrame, metric: str) -> int:
    """Return a metric from the scan of the `readings` column. `df` must have been collected."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    [scan] = [scan for scan in scans if "readings" in scan.schema().fieldNames()]
    return scan.metrics().apply(metric).value()


def test_pruned_matrix_can_be_clustered(spark, awkward_dir, out_dir):
    matrix.preprocess_matrix(spark, awkward_dir, out_dir, clustered=True)
    entries_df = matrix.slice_stored_rows(spark, awkward_dir, out_dir, 100, 400)
    dense = brute_force.pruned_matrix(awkward_dir)[2][100:400]
    expected = [(*index, value) for index, value in np.ndenumerate(dense) if value]
    assert as_tuples(entries_df, "out_row", "col_pos", "reading") == expected


def test_undeclared_panel_width_is_logged_and_can_be_set_in_spark_conf(
    spark, tmp_path, caplog
):
    data_dir = write_tables(tmp_path, {"cell_targets": NAN_ROW + PANEL})
    (tmp_path / "cell_features.parquet").mkdir()
    audit_df = samples.audit_vector_widths(spark, data_dir)
    assert as_tuples(audit_df, "width", "n_cells", "accepted") == [
        (60, 500, False),
        (140, 1, True),
    ]
    assert WIDTH_CONF_KEY.format("targets") in caplog.text
    session = spark.newSession()
    session.conf.set(WIDTH_CONF_KEY.format("targets"), 60)
    assert Inputs(session, data_dir).targets().count() == 500
