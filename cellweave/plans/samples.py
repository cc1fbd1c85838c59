"""Queries that prepare model inputs: metadata, feature blocks, folds and batches."""

import logging
import math
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, concat, count, lit, when

from cellweave.assay import (
    BATCH_SIZE,
    BLOCK_WIDTH,
    N_FOLDS,
    N_LATENT,
    SPARSE_BATCH_SIZE,
    TEST,
    TRAIN,
)
from cellweave.functions.vectors import has_width, is_valid_vector
from cellweave.operators import batches
from cellweave.operators.blending import pivot_predictions_by_run
from cellweave.operators.blocks import align, fuse
from cellweave.operators.duplicates import blank_repeated_vectors
from cellweave.operators.folds import assign_group_folds, with_folds, expand_fold_phases
from cellweave.operators.matrix import index_splits
from cellweave.operators.metadata import append_covariates, with_metadata
from cellweave.operators.ordering import number_rows
from cellweave.plans.inputs import ALPHA, BETA, LATENT, Inputs, in_run
from cellweave.sources.matrix_store import read_blocks, write_block
from cellweave.sources.tables import write_table
from cellweave.sources.widths import VECTOR_SPECS, resolve_width
from cellweave.workspace import materialize, make_unique_path, run_concurrently

logger = logging.getLogger(__name__)

UNPAIRED_CELLS = "unpaired_cells"


def encode_cohort_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the assay's cohort, encode its cell types and derive the gender flag."""
    return Inputs(spark, data_dir).coded_cohort()


def attach_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join donor and cell type to each matrix row, with a status explaining missing values."""
    inputs = Inputs(spark, data_dir)
    return with_metadata(
        inputs.cells().select("cell_id", "split"), inputs.table("cell_metadata")
    )


def assemble_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the gender flag and the cell type code to each matrix cell's features."""
    inputs = Inputs(spark, data_dir)
    cells = align(
        inputs.features().join(inputs.cells(), "cell_id"), inputs.coded_cohort()
    )
    return cells.select(
        "cell_id",
        "split",
        append_covariates("features", ["gender", "type_code"]).alias("inputs"),
        col("type_code").isNotNull().alias("complete"),
    )


def zero_duplicate_test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test cell's features, zero-filled if missing or a duplicate of an earlier row."""
    inputs = Inputs(spark, data_dir)
    features = inputs.delivered_features()
    return blank_repeated_vectors(
        inputs.cells(TEST), features, "features", inputs.n_features
    )


def _write_blocks(inputs: Inputs, out_dir: str) -> list[DataFrame]:
    features = inputs.delivered_features().filter(
        has_width("features", inputs.n_features)
    )
    cells = materialize(features.join(index_splits(inputs.cells()), "cell_id"))
    n_cells = inputs.cells().count()

    def write_feature_block(block_no: int) -> DataFrame:
        vector = F.slice("features", block_no * BLOCK_WIDTH + 1, BLOCK_WIDTH).alias(
            "vec"
        )
        block = cells.select("cell_id", "split", "split_pos", vector)
        return write_block(block, out_dir, block_no, n_cells)

    block_numbers = range(math.ceil(inputs.n_features / BLOCK_WIDTH))
    return run_concurrently(
        inputs.spark, *[partial(write_feature_block, i) for i in block_numbers]
    )


def store_feature_blocks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the features partitioned by block and split, and read them back."""
    out_dir = out_dir or make_unique_path(spark, "feature-blocks")
    first_block, *_ = _write_blocks(Inputs(spark, data_dir), out_dir)
    stored = read_blocks(spark, out_dir, first_block.schema)
    return stored.select(
        "cell_id", col("block").alias("block_no"), "split", "split_pos", "vec"
    )


def fuse_feature_blocks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the feature blocks with identical bucketing and rejoin them without a shuffle."""
    blocks = _write_blocks(
        Inputs(spark, data_dir), out_dir or make_unique_path(spark, "feature-blocks")
    )
    return fuse(blocks, "vec").withColumnRenamed("vec", "features")


def audit_vector_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cells by feature and target vector width, and compare with the declared width.

    Shows how many cells the jobs filter out, or whether a table needs its width declared.
    """

    def count_by_width(vector_col: str) -> DataFrame:
        df = Inputs(spark, data_dir).table(VECTOR_SPECS[vector_col][0])
        widths = df.select("cell_id", array_size(vector_col).alias("width")).distinct()
        declared_width = lit(resolve_width(spark, data_dir, vector_col)).alias(
            "declared_width"
        )
        group_keys = lit(vector_col).alias("vector"), declared_width, "width"
        return widths.groupBy(*group_keys).agg(count("*").alias("n_cells"))

    width_counts = reduce(DataFrame.union, map(count_by_width, VECTOR_SPECS))
    return width_counts.withColumn(
        "accepted", col("width").eqNullSafe(col("declared_width"))
    )


def pair_inputs_with_targets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the training cells' features and targets by key, and index the samples.

    Unmatched cells are written to the `unpaired_cells` table, with flags for the missing vectors.
    """
    inputs = Inputs(spark, data_dir)
    cells = materialize(
        align(align(inputs.cells(TRAIN), inputs.features()), inputs.targets())
    )
    null_flags = [
        col(name).isNull().alias(f"lacks_{name}") for name in ("features", "targets")
    ]
    unpaired = cells.select("cell_id", *null_flags).filter(
        "lacks_features OR lacks_targets"
    )
    stored = write_table(
        unpaired, out_dir or make_unique_path(spark, "pairing"), UNPAIRED_CELLS
    )
    logger.info("%d train cells are unpaired", stored.count())
    paired = number_rows(cells.dropna(), "line_no", "sample_pos")
    return paired.select("cell_id", "sample_pos", "features", "targets")


def fuse_stacking_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate three runs' out-of-fold predictions as input for a stacking model."""
    inputs = Inputs(spark, data_dir)
    runs = (ALPHA, BETA, LATENT)
    is_valid_latent = is_valid_vector("pred", N_LATENT)
    is_valid_full = is_valid_vector("pred", inputs.n_targets)
    is_valid = when(in_run(LATENT), is_valid_latent).otherwise(is_valid_full)
    pivoted = pivot_predictions_by_run(
        inputs.table("fold_predictions").filter(is_valid), runs
    )
    return pivoted.join(inputs.cells(TRAIN), "cell_id", "left_semi").select(
        "cell_id", *[f"{run}_fold" for run in runs], concat(*runs).alias("fused")
    )


def _train_cells_with_donor(inputs: Inputs) -> DataFrame:
    return inputs.cells(TRAIN).join(
        inputs.cohort().select("cell_id", "donor").dropna(), "cell_id"
    )


def donor_group_folds(
    spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Assign donors to balanced folds to prevent donor leakage between training and validation."""
    return assign_group_folds(
        _train_cells_with_donor(Inputs(spark, data_dir)), "donor", n_folds
    )


def fold_roles(spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS) -> DataFrame:
    """Return each training cell's phase (train or validation) and position within it, per fold."""
    cells = with_folds(
        _train_cells_with_donor(Inputs(spark, data_dir)), "donor", n_folds
    )
    fold_phases = expand_fold_phases(cells, range(n_folds))
    indexed = number_rows(fold_phases, "line_no", "phase_pos", by=["fold", "phase"])
    return indexed.select("fold", "cell_id", "donor", "phase", "phase_pos")


def assign_batches(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Split each request list's known cells into batches and flag an incomplete last batch."""
    inputs = Inputs(spark, data_dir)
    requests = inputs.table("row_picks").join(inputs.cells(), "cell_id", "left_semi")
    batched = batches.assign_ordered_batches(
        requests, "pick_no", batch_size, by=["list_id"]
    )
    return batches.mark_short_batches(batched, batch_size, by=["list_id"]).select(
        "list_id",
        "pick_no",
        "cell_id",
        "batch_id",
        "batch_row",
        "batch_size",
        "dropped",
    )


def shuffle_epoch_batches(
    spark: SparkSession, data_dir: str, epochs: Sequence[int] = (0, 1, 2)
) -> DataFrame:
    """Shuffle and batch the training cells in a different, reproducible order for each epoch."""
    cells = Inputs(spark, data_dir).cells(TRAIN).select("cell_id")
    shuffled = batches.assign_shuffled_batches(cells, epochs, BATCH_SIZE)
    return shuffled.select("epoch", "cell_id", "shuffled_pos", "batch_id", "batch_row")


def _build_coo_batches(inputs: Inputs, batched: DataFrame) -> DataFrame:
    targets = inputs.table("cell_targets").filter(
        has_width("targets", inputs.n_targets)
    )
    matrix = inputs.submatrix(
        materialize(batched.select("batch_id", "batch_row", "cell_id"))
    )
    entries = batches.to_coo_batches(matrix, targets.dropDuplicates(["cell_id"]))
    return entries.select(
        "batch_id", "batch_row", "side", "col_pos", "cell_id", "amount"
    )


def sparse_training_batches(
    spark: SparkSession, data_dir: str, batch_size: int = SPARSE_BATCH_SIZE
) -> DataFrame:
    """Split the sparse training inputs and their targets into aligned COO batches."""
    inputs = Inputs(spark, data_dir)
    batched = batches.assign_ordered_batches(inputs.cells(TRAIN), "line_no", batch_size)
    return _build_coo_batches(inputs, batched)


def shuffled_fold_batches(
    spark: SparkSession,
    data_dir: str,
    fold: int = 0,
    epoch: int = 0,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Shuffle a fold's training cells for one epoch and split them into sparse batches."""
    inputs = Inputs(spark, data_dir)
    cells = with_folds(_train_cells_with_donor(inputs), "donor").filter(
        col("fold") != fold
    )
    batched = batches.assign_shuffled_batches(
        cells.select("cell_id"), [epoch], batch_size
    )
    return _build_coo_batches(inputs, batched)
