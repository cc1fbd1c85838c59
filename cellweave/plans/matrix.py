"""Queries on the sparse gene matrix: preprocessing, row access and data-quality reports."""

import logging

from pyspark.sql import DataFrame, SparkSession

from cellweave.assay import SPARSE_BATCH_SIZE, STACKED_SPLIT, TEST, TRAIN
from cellweave.bounds import broadcast_if_small
from cellweave.operators import profiles
from cellweave.operators.duplicates import equal_row_groups
from cellweave.operators.matrix import (
    gather_rows,
    index_stacked_rows,
    slice_rows,
    sparsify,
    with_offsets,
)
from cellweave.operators.pruning import (
    gene_usage,
    is_kept,
    compute_pruned_positions,
    prune,
)
from cellweave.plans.inputs import Inputs
from cellweave.sources.matrix_store import (
    read_cells,
    read_ranges,
    read_shapes,
    write_matrix,
    write_row_index,
)
from cellweave.workspace import materialize, make_unique_path, run_concurrently

logger = logging.getLogger(__name__)


def preprocess_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clustered: bool = False,
) -> DataFrame:
    """Stack train and test rows, drop zero-sum genes and write the matrix with its row index.

    Returns the stored non-zero entries with their `row_pos` and `col_pos`. Set `clustered` if
    rows will later be sliced or gathered from the matrix.
    """
    out_dir = out_dir or make_unique_path(spark, "matrix")
    inputs = Inputs(spark, data_dir)
    row_index = index_stacked_rows(inputs.cells())
    raw = inputs.matrix(row_index)
    n_clustered = inputs.cells().count() if clustered else None
    stored, _, n_genes = run_concurrently(
        spark,
        lambda: prune(
            raw, store=lambda pruned: write_matrix(pruned, out_dir, n_clustered)
        ),
        lambda: write_row_index(row_index, out_dir),
        raw.genes.count,
    )
    shapes = read_shapes(spark, out_dir)
    logger.info(
        "Dropped %d of %d genes; shapes %s",
        n_genes - shapes[STACKED_SPLIT][1],
        n_genes,
        shapes,
    )
    gene_ids = broadcast_if_small(stored.genes.select("col_pos", "gene_id"))
    entries = stored.entries().join(gene_ids, "col_pos", "left")
    return entries.select(
        "row_pos", "col_pos", "cell_id", "gene_id", "split", "reading"
    )


def stacked_row_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and read back each cell's position in its split and in the stacked matrix."""
    row_index = index_stacked_rows(Inputs(spark, data_dir).cells())
    return write_row_index(row_index, out_dir or make_unique_path(spark, "index")).drop(
        "line_no"
    )


def store_sparse_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the unpruned matrix as clustered sparse rows and read them back."""
    inputs = Inputs(spark, data_dir)
    matrix = inputs.matrix(index_stacked_rows(inputs.cells()))
    matrix_with_offsets = with_offsets(matrix.materialized())
    out_dir = out_dir or make_unique_path(spark, "sparse-rows")
    return write_matrix(
        matrix_with_offsets, out_dir, inputs.cells().count()
    ).rows.select(
        "cell_id", "row_pos", "first_offset", "n_entries", "col_positions", "readings"
    )


def sparsify_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finite, non-zero values of the dense target matrix in coordinate (COO) format."""
    targets = Inputs(spark, data_dir).table("cell_targets").dropDuplicates(["cell_id"])
    return sparsify(targets, "targets", "target_pos", "amount")


def _resolve_row_range(
    n_cells: int, start: int | None, end: int | None
) -> tuple[int, int]:
    start = n_cells // 2 if start is None else start
    return start, n_cells + SPARSE_BATCH_SIZE if end is None else end


def slice_matrix_rows(
    spark: SparkSession, data_dir: str, start: int | None = None, end: int | None = None
) -> DataFrame:
    """Return the entries of stacked rows `start` to `end`, with rows reindexed from 0.

    The default range runs from the middle row to one batch past the end, clipped to the last row.
    """
    inputs = Inputs(spark, data_dir)
    start, end = _resolve_row_range(inputs.cells().count(), start, end)
    cells = materialize(slice_rows(index_stacked_rows(inputs.cells()), start, end))
    return (
        inputs.submatrix(cells)
        .entries()
        .select("out_row", "col_pos", "cell_id", "reading")
    )


def gather_matrix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of the cells in each request list, with rows indexed in request order."""
    inputs = Inputs(spark, data_dir)
    requests = inputs.table("row_picks")
    cells = materialize(
        requests.select("cell_id").distinct().join(inputs.cells(), "cell_id")
    )
    entries = gather_rows(inputs.submatrix(cells), requests).entries()
    return entries.select("list_id", "out_row", "col_pos", "cell_id", "reading")


def _write_clustered_matrix(inputs: Inputs) -> str:
    matrix_dir = make_unique_path(inputs.spark, "sparse-rows")
    write_matrix(
        inputs.matrix(index_stacked_rows(inputs.cells())),
        matrix_dir,
        inputs.cells().count(),
    )
    return matrix_dir


def slice_stored_rows(
    spark: SparkSession,
    data_dir: str,
    matrix_dir: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Like `slice_matrix_rows`, but read only the stored row groups that overlap the range.

    Reads the matrix in `matrix_dir`. If that is omitted, the unpruned matrix is written first.
    """
    matrix_dir = matrix_dir or _write_clustered_matrix(Inputs(spark, data_dir))
    start, end = _resolve_row_range(
        read_shapes(spark, matrix_dir)[STACKED_SPLIT][0], start, end
    )
    entries = slice_rows(
        read_ranges(spark, matrix_dir, [(start, end)]).entries(), start, end
    )
    return entries.select("out_row", "col_pos", "cell_id", "reading")


def gather_stored_rows(
    spark: SparkSession, data_dir: str, matrix_dir: str | None = None
) -> DataFrame:
    """Like `gather_matrix_rows`, but read only the stored row groups with the requested cells."""
    inputs = Inputs(spark, data_dir)
    requests = inputs.table("row_picks")
    rows = read_cells(spark, matrix_dir or _write_clustered_matrix(inputs), requests)
    entries = gather_rows(rows, requests).entries()
    return entries.select("list_id", "out_row", "col_pos", "cell_id", "reading")


def zero_sum_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genes dropped by pruning, with their non-zero cell counts per split."""
    dropped_genes = gene_usage(Inputs(spark, data_dir).matrix()).filter(~is_kept())
    return dropped_genes.select(
        "gene_id", "gene_name", "col_pos", "train_nonzero", "test_nonzero"
    )


def kept_gene_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each gene to its column index under each pruning rule, or to null if it is dropped."""
    inputs = Inputs(spark, data_dir)
    return compute_pruned_positions(inputs.submatrix(inputs.cells(TRAIN)))


def matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report matrix shape and sparsity per split and overall, before and after pruning."""
    return profiles.profile_matrix_shape(Inputs(spark, data_dir).matrix())


def audit_matrix_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw matrix entries by donor and status (accepted, or the rejection reason)."""
    inputs = Inputs(spark, data_dir)
    entries = inputs.table("matrix_entries")
    return profiles.audit_entries(entries, inputs.cells(), inputs.table("genes"))


def approx_donor_matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each donor's raw entries in one pass: cell and gene counts, and reading quantiles."""
    return profiles.approx_profile_entries(
        Inputs(spark, data_dir).table("matrix_entries")
    )


def pruning_loss_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signal each test cell loses because genes are pruned on training data alone."""
    return profiles.compute_pruning_loss(Inputs(spark, data_dir).matrix(), TEST)


def gene_variance_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gene's mean and variance per split and overall, to assess spread and drift."""
    inputs = Inputs(spark, data_dir)
    return profiles.compute_gene_moments(inputs.matrix(), inputs.cells())


def donor_gene_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gene means per donor, showing the donor effect that grouped folds control for."""
    inputs = Inputs(spark, data_dir)
    donors = inputs.cohort().select("cell_id", "donor").dropna()
    cells = materialize(donors.join(inputs.cells(), "cell_id", "left_semi"))
    return profiles.compute_gene_means_by(inputs.matrix(cells), "donor")


def duplicate_matrix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells with duplicate rows after pruning, within or across splits."""
    return equal_row_groups(prune(Inputs(spark, data_dir).matrix()))
