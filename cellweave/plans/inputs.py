"""A dataset's input tables and the cleaned views shared by the queries."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from cellweave.bounds import collect_small, prefilter
from cellweave.functions.vectors import is_valid_vector, is_non_constant
from cellweave.operators.matrix import SparseMatrix, assemble_matrix
from cellweave.operators.metadata import encode_cohort, build_label_codes, select_cohort
from cellweave.sources.model_store import SavedModel, load_models, explode_tensors
from cellweave.sources.tables import read_input
from cellweave.sources.widths import resolve_width

# Runs in the input data: two predict the targets and one predicts their latent representation.
ALPHA = "alpha"
BETA = "beta"
LATENT = "latent"

MODEL_KEY = ["run_name", "fold"]
PREDICTION_KEY = ["cell_id", *MODEL_KEY]


def is_usable(vector_col: str, width: int, varying: bool = False) -> Column:
    """Check that a vector has `width` finite values and, if `varying` is set, is non-constant."""
    return (
        is_valid_vector(vector_col, width) & is_non_constant(vector_col)
        if varying
        else is_valid_vector(vector_col, width)
    )


def in_run(*run_names: str) -> Column:
    """Return a predicate matching rows from the given runs."""
    return col("run_name").isin(*run_names)


@dataclass(frozen=True)
class Inputs:
    """Reader for a directory of input tables. Cleaned views drop duplicates and invalid vectors."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_input(self.spark, self.folder, name)

    @cached_property
    def n_targets(self) -> int:
        """The declared size of the protein panel."""
        return resolve_width(self.spark, self.folder, "targets")

    @cached_property
    def n_features(self) -> int:
        """The declared width of the input feature vectors."""
        return resolve_width(self.spark, self.folder, "features")

    def template(self) -> DataFrame:
        """Return the result template with sort key `line_no`: import order, falling back to `row_id`."""
        template_df = read_input(
            self.spark, self.folder, "result_template", "line_no long"
        )
        return template_df.withColumn("line_no", coalesce("line_no", "row_id"))

    def cells(self, split: str | None = None) -> DataFrame:
        """Return the matrix's row labels, optionally filtered to one split."""
        cells_df = self.table("matrix_rows")
        return cells_df if split is None else cells_df.filter(col("split") == split)

    def matrix(self, cells: DataFrame | None = None) -> SparseMatrix:
        """Build the unpruned matrix. The columns of `cells`, if given, become the row labels."""
        labels = self.cells() if cells is None else cells
        return assemble_matrix(
            labels, self.table("genes"), self.table("matrix_entries")
        )

    def submatrix(self, cells: DataFrame) -> SparseMatrix:
        """Build the unpruned matrix for a subset of cells. `cells` is read multiple times."""
        entries = prefilter(self.table("matrix_entries"), cells.select("cell_id"))
        return assemble_matrix(cells, self.table("genes"), entries)

    def targets(self, varying: bool = False) -> DataFrame:
        """Return deduplicated `(cell_id, targets)` rows with `n_targets` finite values."""
        valid_df = self.table("cell_targets").filter(
            is_usable("targets", self.n_targets, varying)
        )
        return valid_df.dropDuplicates(["cell_id"])

    def delivered_features(self) -> DataFrame:
        """Return one `(cell_id, features)` row per cell, including invalid vectors."""
        return self.table("cell_features").dropDuplicates(["cell_id"])

    def features(self, varying: bool = False) -> DataFrame:
        """Return deduplicated `(cell_id, features)` rows with `n_features` finite values."""
        valid_df = self.table("cell_features").filter(
            is_usable("features", self.n_features, varying)
        )
        return valid_df.dropDuplicates(["cell_id"])

    def delivered_predictions(
        self, varying: bool = False, width: int | None = None
    ) -> DataFrame:
        """Return `(cell_id, run_name, fold, pred)` with `width` finite values, including duplicates."""
        is_valid = is_usable("pred", width or self.n_targets, varying)
        return (
            self.table("fold_predictions")
            .filter(is_valid)
            .select(*PREDICTION_KEY, "pred")
        )

    def predictions(self, varying: bool = False, width: int | None = None) -> DataFrame:
        """Return `delivered_predictions` deduplicated on `PREDICTION_KEY`."""
        return self.delivered_predictions(varying, width).dropDuplicates(PREDICTION_KEY)

    def pairs(self, varying: bool = False) -> DataFrame:
        """Join each prediction to its cell's `targets`."""
        return self.predictions(varying).join(self.targets(varying), "cell_id")

    def cohort(self) -> DataFrame:
        """Return `(cell_id, donor, cell_type)` for the assay's cells."""
        return select_cohort(self.table("cell_metadata"))

    def type_codes(self) -> DataFrame:
        """Return the cohort's `(cell_type, type_code)` lookup table."""
        return build_label_codes(self.cohort(), "cell_type", "type_code")

    def coded_cohort(self) -> DataFrame:
        """Return the cohort with `type_code` and `gender` added."""
        return encode_cohort(self.cohort(), self.type_codes())

    def model_scores(self) -> DataFrame:
        """Return `(run_name, fold, score)`, where `score` is the fold model's blend weight."""
        return self.table("fold_models").select(*MODEL_KEY, "score")

    def networks(self) -> list[SavedModel]:
        """Load the fold models that have saved weights."""
        return load_models(explode_tensors(self.table("fold_models")))

    def decoder(self) -> np.ndarray:
        """Return the target basis as a matrix with one row per latent component."""
        rows = collect_small(self.table("target_basis"), "latent components")
        return np.array(
            [row["loading"] for row in sorted(rows, key=lambda row: row["component"])]
        )
