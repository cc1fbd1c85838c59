"""Split ordered rows into mini-batches, as tables that a training job can read by batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, explode, expr, lit

from cellweave.assay import SEED
from cellweave.operators.matrix import SparseMatrix, sparsify
from cellweave.operators.ordering import number_randomly, number_rows


def _assign_batches(df: DataFrame, position_col: str, batch_size: int) -> DataFrame:
    return df.withColumns(
        {
            "batch_id": expr(f"{position_col} div {batch_size:d}"),
            "batch_row": (col(position_col) % batch_size).cast("int"),
        }
    )


def assign_ordered_batches(
    df: DataFrame, key: str, batch_size: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add `batch_id` and `batch_row` within each `by` group, ordered by the unique `key`."""
    return _assign_batches(
        number_rows(df, key, "_position", by), "_position", batch_size
    ).drop("_position")


def assign_shuffled_batches(
    cells: DataFrame, epochs: Sequence[int], batch_size: int, seed: int = SEED
) -> DataFrame:
    """Replicate `cells` per epoch and batch each epoch in a new random order (`shuffled_pos`)."""
    replicated = cells.withColumn("epoch", explode(lit(list(epochs))))
    shuffled = number_randomly(
        replicated, "cell_id", seed, "shuffled_pos", by=["epoch"]
    )
    return _assign_batches(shuffled, "shuffled_pos", batch_size)


def mark_short_batches(
    batches: DataFrame, batch_size: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add each batch's actual `batch_size`, and flag incomplete batches as `dropped`."""
    actual_size = count("*").over(Window.partitionBy(*by, "batch_id")).cast("int")
    with_size = batches.withColumn("batch_size", actual_size)
    return with_size.withColumn("dropped", col("batch_size") < batch_size)


def to_coo_batches(inputs: SparseMatrix, targets: DataFrame | None = None) -> DataFrame:
    """Return the non-zero values of batched rows as `(side, col_pos, amount)` with row labels.

    `side` is 'input' for readings and 'target' for the optional `(cell_id, targets)` vectors,
    which use the same batch assignment as the inputs.
    """
    entries = inputs.entries().withColumnRenamed("reading", "amount")
    entries = entries.withColumn("side", lit("input"))
    if targets is None:
        return entries
    batched_targets = inputs.rows.select(*inputs.labels).join(targets, "cell_id")
    target_entries = sparsify(
        batched_targets, "targets", "col_pos", "amount"
    ).withColumn("side", lit("target"))
    return entries.unionByName(target_entries)
