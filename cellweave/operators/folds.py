"""Group k-fold cross-validation, which keeps each group, such as a donor, in a single fold.

Groups are processed in descending order of size, then key. Each is greedily assigned to the fold
with the fewest rows so far, with ties broken by the lowest fold index.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    get,
    lit,
    size,
    struct,
    when,
)

from cellweave.assay import N_FOLDS
from cellweave.bounds import (
    MAX_LOOKUP_ROWS,
    collect_if_small,
    collect_small,
    create_local_df,
)
from cellweave.operators.ordering import number_rows
from cellweave.workspace import materialize

# n rows cannot form more than sqrt(2n) distinct group sizes, so this covers 8e12 rows.
_MAX_DISTINCT_SIZES = 4_000_000


def assign_group_folds(
    df: DataFrame,
    group_col: str,
    n_folds: int = N_FOLDS,
    max_lookup: int = MAX_LOOKUP_ROWS,
) -> DataFrame:
    """Return each value of the integer column `group_col` with `n_cells`, `fold` and `fold_cells`.

    Up to `max_lookup` groups are assigned individually on the driver. Beyond that, the groups stay
    distributed and only a histogram of their sizes is collected. The result is the same.
    """
    sizes = df.groupBy(group_col).agg(count("*").alias("n_cells"))
    collected = collect_if_small(sizes, max_lookup)
    if collected is None:
        return _assign_folds_by_size(materialize(sizes), group_col, n_folds)
    fold_sizes = [0] * n_folds
    assignments = []
    for row in collected.sort_by(
        [("n_cells", "descending"), (group_col, "descending")]
    ).to_pylist():
        fold = fold_sizes.index(min(fold_sizes))
        fold_sizes[fold] += row["n_cells"]
        assignments.append((row[group_col], row["n_cells"], fold))
    schema = f"{group_col} long, n_cells long, fold int, fold_cells long"
    rows = [(*row, fold_sizes[row[-1]]) for row in assignments]
    return broadcast(create_local_df(df.sparkSession, rows, schema))


def _assign_equal_size_groups(
    fold_sizes: list[int], group_size: int, n_groups: int
) -> Iterator[tuple[int, int, list[int]]]:
    """Assign equal-size groups to folds, yielding `(start, end, fold_order)` spans.

    Folds with the lowest `fold_size // group_size` receive groups round-robin until they reach the
    next lowest level. Updates `fold_sizes` in place.
    """
    start = 0
    while start < n_groups:
        levels = [fold_size // group_size for fold_size in fold_sizes]
        min_level, *higher_levels = sorted(set(levels))
        fold_order = sorted(
            (f for f, level in enumerate(levels) if level == min_level),
            key=fold_sizes.__getitem__,
        )
        end = (
            min(n_groups, start + (higher_levels[0] - min_level) * len(fold_order))
            if higher_levels
            else n_groups
        )
        for offset, fold in enumerate(fold_order):
            fold_sizes[fold] += group_size * len(
                range(start + offset, end, len(fold_order))
            )
        yield start, end, fold_order
        start = end


def _assign_folds_by_size(sizes: DataFrame, group_col: str, n_folds: int) -> DataFrame:
    histogram = collect_small(
        sizes.groupBy("n_cells").count(), "group sizes", _MAX_DISTINCT_SIZES
    )
    fold_sizes = [0] * n_folds
    spans = [
        (row["n_cells"], row["count"], *span)
        for row in sorted(histogram, key=lambda row: -row["n_cells"])
        for span in _assign_equal_size_groups(fold_sizes, row["n_cells"], row["count"])
    ]
    schema = "n_cells long, n_groups long, first long, end long, rotation array<int>"
    desc_rank = col("n_groups") - 1 - col("ascending")
    fold = get("rotation", ((desc_rank - col("first")) % size("rotation")).cast("int"))
    return (
        number_rows(sizes, group_col, "ascending", by=["n_cells"])
        .join(create_local_df(sizes.sparkSession, spans, schema), "n_cells")
        .filter((desc_rank >= col("first")) & (desc_rank < col("end")))
        .select(group_col, "n_cells", fold.alias("fold"))
        .withColumn("fold_cells", get(lit(fold_sizes).cast("array<long>"), "fold"))
    )


def with_folds(df: DataFrame, group_col: str, n_folds: int = N_FOLDS) -> DataFrame:
    """Add `fold`, the fold in which the row's group is held out. `df` is computed only once."""
    rows = materialize(df)
    return rows.join(
        assign_group_folds(rows, group_col, n_folds).select(group_col, "fold"),
        group_col,
    )


def expand_fold_phases(df: DataFrame, folds: Sequence[int]) -> DataFrame:
    """Replicate rows that have a `fold` once per requested fold, with `phase` 'val' or 'train'."""
    replicated = df.withColumns(
        {"_own": col("fold"), "fold": explode(lit(list(folds)))}
    )
    phase = when(col("fold") == col("_own"), "val").otherwise("train")
    return replicated.withColumn("phase", phase).drop("_own")


def hold_out_largest(df: DataFrame, group_col: str) -> tuple[DataFrame, DataFrame]:
    """Split `df` into (remaining rows, largest group), breaking ties by the highest key."""
    rows = materialize(df)
    largest_key = (
        rows.groupBy(group_col)
        .count()
        .agg(F.max(struct("count", group_col))[group_col])
        .first()[0]
    )
    is_held_out = col(group_col).eqNullSafe(largest_key)
    return rows.filter(~is_held_out), rows.filter(is_held_out)
