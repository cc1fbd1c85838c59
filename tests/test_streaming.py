"""Tests for streaming jobs with incremental input, restarts, and micro-batch replay."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose

from cellweave.bounds import create_local_df
from cellweave.plans.inputs import Inputs
from cellweave.streaming import jobs, jobs_sql
from cellweave.streaming.sinks import STREAM_STATE, KeyedTable
from tests import brute_force
from tests.comparing import as_tuples, assert_same_rows, run_sql
from tests.datasets import make_edge_case_tables, to_arrow, write_tables


def run_incrementally_with_replay(spark, query, name: str, base_dir: Path):
    """Run `query` after each half of table `name` arrives, then replay the last micro-batch.

    Deleting the last commit log entry simulates a crash before that batch was committed.
    """
    tables = make_edge_case_tables()
    rows = tables.pop(name)
    data_dir = write_tables(base_dir / "in", tables)
    out_dir = str(base_dir / "out")
    source_dir = Path(data_dir, f"{name}.parquet")
    source_dir.mkdir()
    for half in range(2):
        pq.write_table(to_arrow(name, rows[half::2]), source_dir / f"{half}.parquet")
        query(spark, data_dir, out_dir)
    for commit_file in ("1", ".1.crc"):
        Path(out_dir, STREAM_STATE, "commits", commit_file).unlink()
    return query(spark, data_dir, out_dir)


@pytest.mark.parametrize(
    ("query", "name", "sql"),
    [
        (
            jobs.stream_blend_predictions,
            "fold_predictions",
            jobs_sql.STREAM_BLEND_PREDICTIONS_SQL,
        ),
        (
            jobs.stream_daily_pearson,
            "fold_predictions",
            jobs_sql.STREAM_DAILY_PEARSON_SQL,
        ),
        (jobs.stream_gene_totals, "matrix_entries", jobs_sql.STREAM_GENE_TOTALS_SQL),
        (jobs.stream_best_epoch, "training_log", jobs_sql.STREAM_BEST_EPOCH_SQL),
    ],
    ids=["blends", "daily_scores", "gene_totals", "training_logs"],
)
def test_incremental_result_matches_batch_query(
    spark, awkward_dir, tmp_path, query, name, sql
):
    result = run_incrementally_with_replay(spark, query, name, tmp_path)
    assert_same_rows(result, run_sql(awkward_dir, sql))


def test_incremental_scoring_outputs_each_cell_exactly_once(
    spark, awkward_dir, tmp_path
):
    result = run_incrementally_with_replay(
        spark, jobs.stream_score_cells, "cell_features", tmp_path
    )
    rows = result.toArrow().to_pandas().sort_values(["cell_id", "target_pos"])
    expected = np.concatenate(list(brute_force.network_blends(awkward_dir).values()))
    assert_allclose(rows["blend"], expected, atol=1e-10)


def test_redelivered_entries_do_not_grow_state_store(spark, tmp_path, out_dir):
    tables = make_edge_case_tables()
    state_metrics = []
    entries = to_arrow("matrix_entries", tables.pop("matrix_entries"))
    source_dir = Path(write_tables(tmp_path / "in", tables), "matrix_entries.parquet")
    source_dir.mkdir()
    for file_index in range(2):
        pq.write_table(entries, source_dir / f"{file_index}.parquet")
        stream = jobs.follow_gene_totals(Inputs(spark, str(source_dir.parent)), out_dir)
        stream.finish()
        [state] = stream.query.lastProgress.stateOperators
        state_metrics.append((state.numRowsTotal, state.numRowsUpdated))
    assert state_metrics[0][0] > 0 and state_metrics[1] == (state_metrics[0][0], 0)


def test_keyed_table_reads_only_from_latest_snapshot_onward(spark, out_dir):
    def make_updates(*rows: tuple):
        return create_local_df(spark, rows, "key int, value long")

    table = KeyedTable(out_dir, ["key"], make_updates().schema, snapshot_every=2)
    for batch_id, rows in enumerate(
        [[(1, 10), (2, 20)], [(3, 30)], [(2, None)], [(3, 31)]]
    ):
        table.upsert(make_updates(*rows), batch_id)
    current = table.read(spark)
    assert as_tuples(current, "key", "value") == [(1, 10), (2, None), (3, 31)]
    assert {Path(file).parent.name for file in current.inputFiles()} == {
        "batch=2",
        "batch=3",
    }
