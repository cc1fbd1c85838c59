"""Pruning of genes that have no signal in the train split."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, when

from cellweave.assay import TEST, TRAIN
from cellweave.bounds import MAX_LOOKUP_ROWS, collect_if_small
from cellweave.operators.exact_sums import exact_sum, with_limbs
from cellweave.operators.matrix import (
    COLUMN_STATS,
    SparseMatrix,
    assemble_matrix,
    column_aggregates,
)
from cellweave.operators.ordering import number_rows
from cellweave.workspace import cached, materialize

# The usage statistic that must be nonzero to keep a gene. The sum rule also drops genes whose
# signed readings cancel out. The sum is exact, so the result does not depend on entry order.
KEEP_RULES = {"sum": "train_sum", "any": "train_nonzero"}


def _compute_column_usage(matrix: SparseMatrix, *extra_aggs: Column) -> DataFrame:
    is_train = col("split") == TRAIN
    return (
        with_limbs(matrix.entries(), when(is_train, col("reading")))
        .groupBy("col_pos")
        .agg(
            exact_sum().alias("train_sum"),
            count_if(is_train).alias("train_nonzero"),
            count_if(col("split") == TEST).alias("test_nonzero"),
            *extra_aggs,
        )
    )


def gene_usage(matrix: SparseMatrix) -> DataFrame:
    """Add `train_sum`, `train_nonzero` and `test_nonzero` to every gene, with 0 for unused genes."""
    usage = matrix.genes.join(_compute_column_usage(matrix), "col_pos", "left")
    return usage.fillna(0, ["train_sum", "train_nonzero", "test_nonzero"])


def is_kept(rule: str = "sum") -> Column:
    """Return a predicate matching the `gene_usage` rows that pass `rule`."""
    return col(KEEP_RULES[rule]) != 0


def filter_genes_by_rule(matrix: SparseMatrix, rule: str = "sum") -> DataFrame:
    """Return the genes that pass `rule`, with their original positions."""
    return matrix.genes.join(
        _compute_column_usage(matrix).filter(is_kept(rule)), "col_pos", "left_semi"
    )


def compute_pruned_positions(matrix: SparseMatrix) -> DataFrame:
    """Compute `<rule>_rule_pos` per rule: each gene's position after pruning, or null if dropped."""
    flagged_genes = gene_usage(matrix).withColumns(
        {rule: is_kept(rule) for rule in KEEP_RULES}
    )
    unpivoted = materialize(
        flagged_genes.unpivot(["gene_id", "col_pos"], list(KEEP_RULES), "rule", "kept")
    )
    numbered = number_rows(unpivoted, "col_pos", "at", by=["rule", "kept"])
    position = when(col("kept"), col("at").cast("int"))
    return numbered.groupBy("gene_id", "col_pos").agg(
        *[
            F.max(when(col("rule") == r, position)).alias(f"{r}_rule_pos")
            for r in KEEP_RULES
        ]
    )


def prune(
    matrix: SparseMatrix,
    rule: str = "sum",
    store: Callable[[SparseMatrix], SparseMatrix] = SparseMatrix.materialized,
) -> SparseMatrix:
    """Filter both splits to the genes that pass `rule`, preserving gene order.

    The rows are packed once and written once, by `store`. The aggregation that evaluates the rule
    also computes each gene's `COLUMN_STATS`.
    """
    with cached(matrix.rows):
        retained_stats = _compute_column_usage(matrix, *column_aggregates()).filter(
            is_kept(rule)
        )
        genes = matrix.genes.join(retained_stats, "col_pos").select(
            *matrix.genes.columns, *COLUMN_STATS
        )
        return store(select_genes(matrix, genes))


def select_genes(
    matrix: SparseMatrix, genes: DataFrame, max_lookup_rows: int = MAX_LOOKUP_ROWS
) -> SparseMatrix:
    """Filter `matrix` to the subset `genes` and renumber their `col_pos` from 0.

    Uses an in-memory lookup for up to `max_lookup_rows` genes and falls back to a join above that.
    """
    gene_table = collect_if_small(genes, max_lookup_rows)
    if gene_table is None:
        return _select_by_join(matrix, genes)
    gene_table = gene_table.sort_by("col_pos")
    filtered_row = _filter_row_entries(gene_table["col_pos"].to_numpy())
    rows = matrix.rows.withColumn("_row", filtered_row).select(*matrix.labels, "_row.*")
    positions = pa.array(np.arange(gene_table.num_rows, dtype=np.int32))
    renumbered = gene_table.set_column(
        gene_table.column_names.index("col_pos"), "col_pos", positions
    )
    return SparseMatrix(
        rows, genes.sparkSession.createDataFrame(renumbered, genes.schema)
    )


def _filter_row_entries(retained_positions: np.ndarray) -> Column:
    @arrow_udf("col_positions array<int>, readings array<float>")
    def filter_entries(col_positions: pa.Array, readings: pa.Array) -> pa.Array:
        new_positions = pc.index_in(
            col_positions.flatten(), pa.array(retained_positions)
        )
        mask = new_positions.is_valid()
        prefix_counts = np.concatenate(
            [[0], np.cumsum(mask.to_numpy(zero_copy_only=False))]
        )
        old_offsets = col_positions.offsets.to_numpy()
        new_offsets = prefix_counts[old_offsets - old_offsets[0]].astype(np.int32)
        columns = [
            pa.ListArray.from_arrays(new_offsets, values.filter(mask))
            for values in (new_positions, readings.flatten())
        ]
        return pa.StructArray.from_arrays(columns, ["col_positions", "readings"])

    return filter_entries("col_positions", "readings")


def _select_by_join(matrix: SparseMatrix, genes: DataFrame) -> SparseMatrix:
    numbered = number_rows(genes, "col_pos", "_pos")
    renumbered = materialize(
        numbered.withColumn("col_pos", col("_pos").cast("int")).drop("_pos")
    )
    entries = (
        matrix.entries()
        .join(genes.select("gene_id", "col_pos"), "col_pos")
        .drop("col_pos")
    )
    return assemble_matrix(matrix.rows.select(*matrix.labels), renumbered, entries)
