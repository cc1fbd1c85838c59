"""Build, index and slice the sparse cells-by-genes matrix."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    get,
    lit,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
)

from cellweave.assay import TEST, TRAIN
from cellweave.bounds import broadcast_if_small
from cellweave.functions.vectors import is_stored_value
from cellweave.operators.ordering import number_rows, with_running_total
from cellweave.operators.skew import look_up
from cellweave.workspace import as_table

_PACKED_COLUMNS = ("col_positions", "readings")
COLUMN_STATS = ("n_entries", "total", "total_square", "least_size")


def column_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute `COLUMN_STATS` from a column's entries."""
    value = col("reading").cast("double")
    aggs = [count("*"), F.sum(value), F.sum(value * value), F.min(F.abs(value))]
    return [agg.alias(name) for agg, name in zip(aggs, COLUMN_STATS, strict=True)]


@dataclass(frozen=True)
class SparseMatrix:
    """A matrix with one DataFrame row per cell, whose schema does not grow with its width.

    `rows` has `cell_id`, any additional labels, and the parallel arrays `col_positions` (ascending)
    and `readings`. `genes` has `gene_id` and `col_pos`, plus `COLUMN_STATS` after pruning. Empty
    rows and columns are included.
    """

    rows: DataFrame
    genes: DataFrame

    @property
    def labels(self) -> list[str]:
        """The names of the row metadata columns."""
        return [name for name in self.rows.columns if name not in _PACKED_COLUMNS]

    def only(self, split: str) -> "SparseMatrix":
        """Filter the matrix to the rows of one split."""
        return SparseMatrix(
            self.rows.filter(col("split") == split), self.genes.drop(*COLUMN_STATS)
        )

    def materialized(self) -> "SparseMatrix":
        """Materialize the rows to avoid recomputation in jobs that read them multiple times."""
        return SparseMatrix(as_table(self.rows), self.genes)

    def entries(self) -> DataFrame:
        """Return the labels, `col_pos` and `reading` of every non-zero value (COO format)."""
        exploded = self.rows.select(
            "*", posexplode("col_positions").alias("_at", "col_pos")
        )
        return exploded.select(
            *self.labels, "col_pos", get("readings", "_at").alias("reading")
        )

    def column_sums(self) -> DataFrame:
        """Return `col_pos` and `COLUMN_STATS` per used column, reusing any precomputed stats."""
        if set(COLUMN_STATS) <= set(self.genes.columns):
            return self.genes.select("col_pos", *COLUMN_STATS)
        return self.entries().groupBy("col_pos").agg(*column_aggregates())


def assemble_matrix(
    cells: DataFrame, genes: DataFrame, entries: DataFrame
) -> SparseMatrix:
    """Build the `cells` by `genes` matrix from raw `(cell_id, gene_id, reading)` entries.

    Entries are deduplicated, unknown cells and genes are ignored, and non-finite readings are
    treated as 0. Entries are aggregated per cell before the only shuffle, and a cell holds at most
    one per gene regardless of how many duplicates the input contains.
    """
    valid_entries = entries.filter(
        is_stored_value("reading") & col("cell_id").isNotNull()
    ).join(broadcast_if_small(genes.select("gene_id", "col_pos")), "gene_id")
    packed = valid_entries.groupBy("cell_id").agg(
        sort_array(collect_set(struct("col_pos", "reading"))).alias("_entries")
    )
    rows = cells.join(packed.hint("merge"), "cell_id", "left").select(
        *cells.columns,
        coalesce("_entries.col_pos", array()).alias("col_positions"),
        coalesce("_entries.reading", array()).alias("readings"),
    )
    return SparseMatrix(rows, genes)


def sparsify(
    df: DataFrame, vector_col: str, position_col: str, value_col: str
) -> DataFrame:
    """Explode a dense vector into one row per finite, non-zero element, with its position."""
    exploded = df.select(
        "*", posexplode_outer(vector_col).alias(position_col, value_col)
    ).drop(vector_col)
    return exploded.filter(is_stored_value(value_col))


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the train and test rows, labelling each with its `split`."""
    labelled_test = test.withColumn("split", lit(TEST))
    return train.withColumn("split", lit(TRAIN)).unionByName(labelled_test)


def count_cells_by_split(cells: DataFrame) -> dict[str, int]:
    """Count the cells of the train and test splits."""
    counts = [count_if(col("split") == split).alias(split) for split in (TRAIN, TEST)]
    return cells.agg(*counts).first().asDict()


def index_splits(cells: DataFrame) -> DataFrame:
    """Add `split_pos`, a cell's position within its split, ordered by `line_no`."""
    return number_rows(cells, "line_no", "split_pos", by=["split"])


def index_stacked_rows(cells: DataFrame) -> DataFrame:
    """Add `split_pos` and `row_pos`, the global position with train rows before test rows."""
    n_train = count_cells_by_split(cells)[TRAIN]
    offset = when(col("split") == TRAIN, 0).otherwise(n_train)
    return index_splits(cells).withColumn("row_pos", col("split_pos") + offset)


def split_stacked_rows(rows: DataFrame, n_train: int) -> tuple[DataFrame, DataFrame]:
    """Split stacked rows back into train (the first `n_train` rows) and test."""
    return rows.filter(col("row_pos") < n_train), rows.filter(col("row_pos") >= n_train)


def slice_rows(rows: DataFrame, start: int, end: int) -> DataFrame:
    """Filter to `start <= row_pos < end` and reindex the result from 0 as `out_row`."""
    position = col("row_pos")
    return rows.filter((position >= start) & (position < end)).withColumn(
        "out_row", position - start
    )


def gather_rows(matrix: SparseMatrix, requests: DataFrame) -> SparseMatrix:
    """Look up the matrix row for each `(list_id, pick_no, cell_id)` request, numbered as `out_row`.

    A cell may be requested any number of times. A request for an unknown cell still consumes a
    row number.
    """
    numbered = number_rows(requests, "pick_no", "out_row", by=["list_id"])
    rows = look_up(numbered, matrix.rows, "cell_id", row_key=["list_id", "pick_no"])
    return SparseMatrix(rows, matrix.genes)


def with_offsets(matrix: SparseMatrix) -> SparseMatrix:
    """Add `n_entries` and `first_offset`, the compressed sparse row (CSR) row pointers."""
    with_size = matrix.rows.withColumn("n_entries", size("col_positions"))
    offsets = with_running_total(
        with_size.select("row_pos", "n_entries"),
        "row_pos",
        col("n_entries"),
        "first_offset",
    )
    return SparseMatrix(matrix.rows.join(offsets, "row_pos"), matrix.genes)
