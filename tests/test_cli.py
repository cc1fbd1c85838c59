"""Test the CLI in-process, using the shared Spark test session."""

import pytest

from cellweave.cli import main
from cellweave.sources.tables import read_table


def test_features_are_built_from_a_stored_matrix(spark, awkward_dir, tmp_path, out_dir):
    assert main(["preprocess", awkward_dir, str(tmp_path / "matrix")]) == 0
    assert main(["features", str(tmp_path / "matrix"), out_dir, "--blocks", "pca"]) == 0
    assert (
        read_table(spark, out_dir, "features").filter("size(features) = 128").count()
        == 420
    )


def test_queries_and_streams_run_by_name(spark, awkward_dir, out_dir, capsys):
    assert main(["query", "cv_summary", awkward_dir]) == 0
    assert "mean_score" in capsys.readouterr().out
    assert main(["query", "stacked_row_index", awkward_dir, "--out-dir", out_dir]) == 0
    assert read_table(spark, out_dir, "stacked_row_index").count() == 420
    assert main(["follow", "daily-scores", awkward_dir, out_dir]) == 0
    assert not read_table(spark, out_dir, "daily_scores").isEmpty()


@pytest.mark.parametrize(
    "arguments", [["--help"], ["query", "--help"], ["all", "--help"]]
)
def test_help(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 0 and "usage: cellweave" in capsys.readouterr().out
