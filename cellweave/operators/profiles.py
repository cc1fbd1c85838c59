"""Profiling statistics for a sparse matrix and its raw input data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnan,
    lit,
    map_from_entries,
    percentile_approx,
    posexplode_outer,
    size,
    struct,
    try_divide,
    try_element_at,
    var_pop,
    when,
    xxhash64,
)

from cellweave.assay import STACKED_SPLIT
from cellweave.bounds import broadcast_if_small
from cellweave.functions.vectors import is_finite, is_stored_value
from cellweave.operators.matrix import SparseMatrix, count_cells_by_split
from cellweave.operators.pruning import filter_genes_by_rule, prune

# 2^14 registers estimate a distinct count with a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# Approximate quantiles have a relative rank error of at most 1 / accuracy.
QUANTILE_ACCURACY = 1000


def profile_matrix_shape(matrix: SparseMatrix) -> DataFrame:
    """Count cells, genes and entries per split and overall, before and after pruning."""
    rows_with_counts = matrix.rows.withColumn("n_before", size("col_positions"))
    pruned = prune(SparseMatrix(rows_with_counts, matrix.genes))
    n_after = size("col_positions")
    per_split = pruned.rows.select(
        explode(array("split", lit(STACKED_SPLIT))).alias("split"),
        "n_before",
        n_after.alias("n"),
    ).groupBy("split")
    shape = per_split.agg(
        count("*").alias("n_cells"),
        lit(matrix.genes.count()).cast("long").alias("n_genes"),
        lit(pruned.genes.count()).cast("long").alias("n_kept_genes"),
        F.sum("n_before").alias("n_entries"),
        F.sum("n").alias("n_kept_entries"),
        count_if(col("n") == 0).alias("n_empty_cells"),
    )
    dense_size = col("n_cells").cast("double") * col("n_kept_genes")
    return shape.withColumn("density", try_divide("n_kept_entries", dense_size))


def compute_pruning_loss(matrix: SparseMatrix, split: str) -> DataFrame:
    """Compute the entry count and fraction of squared signal lost to pruning per cell in `split`."""
    retained_genes = filter_genes_by_rule(matrix).select(
        "col_pos", lit(True).alias("kept")
    )
    entries = matrix.rows.select(
        "cell_id",
        "readings",
        # Projecting a split flag, not filtering directly, lets both uses of the rows share one shuffle.
        (col("split") == split).alias("wanted"),
        posexplode_outer("col_positions").alias("at", "col_pos"),
    ).filter("wanted")
    is_pruned = col("col_pos").isNotNull() & col("kept").isNull()
    squared_reading = F.pow(get("readings", "at"), 2)
    return (
        entries.join(
            broadcast_if_small(retained_genes, part_of=matrix.genes), "col_pos", "left"
        )
        .groupBy("cell_id")
        .agg(
            count("col_pos").alias("n_entries"),
            count_if(is_pruned).alias("n_lost"),
            (
                F.sum(when(is_pruned, squared_reading).otherwise(0.0))
                / F.sum(squared_reading)
            ).alias("lost_share"),
        )
    )


def compute_gene_moments(matrix: SparseMatrix, cells: DataFrame) -> DataFrame:
    """Compute each gene's mean and population variance per split and overall, including zeros.

    Variances are pooled from those of the stored values to avoid catastrophic cancellation.
    """
    split_sizes = {split: n for split, n in count_cells_by_split(cells).items() if n}
    split_stats = {
        split: _moments_with_zeros(split, n) for split, n in split_sizes.items()
    }
    moments = struct(
        count("*").alias("n"),
        avg("reading").alias("mean"),
        var_pop("reading").alias("var"),
    )
    nonzero_stats = (
        matrix.entries().groupBy("col_pos", "split").agg(moments.alias("moments"))
    )
    moments_by_split = map_from_entries(collect_list(struct("split", "moments")))
    per_gene = nonzero_stats.groupBy("col_pos").agg(moments_by_split.alias("stored"))
    rows = [
        struct(
            lit(split).alias("split"),
            n.cast("long").alias("n_nonzero"),
            mean.alias("mean_reading"),
            variance.alias("var_reading"),
        )
        for split, (n, mean, variance) in {
            **split_stats,
            STACKED_SPLIT: _pool_moments(split_stats, split_sizes),
        }.items()
    ]
    genes = matrix.genes.join(per_gene, "col_pos", "left").filter(
        lit(bool(split_sizes))
    )
    return genes.select("gene_id", inline(array(*rows)))


def _moments_with_zeros(split: str, n_cells: int) -> tuple[Column, Column, Column]:
    nonzero_stats = try_element_at("stored", lit(split))
    n, mean, variance = (
        coalesce(nonzero_stats[name], lit(0)) for name in ("n", "mean", "var")
    )
    density = n / n_cells
    return (
        n,
        density * mean,
        density * (variance + mean * mean * (n_cells - n) / n_cells),
    )


def _pool_moments(
    split_stats: dict[str, tuple], split_sizes: dict[str, int]
) -> tuple[Column, Column, Column]:
    weighted_stats = [
        (split_sizes[split] / sum(split_sizes.values()), *stats)
        for split, stats in split_stats.items()
    ]
    zero = lit(0.0)
    pooled_mean = sum((weight * mean for weight, _, mean, _ in weighted_stats), zero)
    variance_terms = (
        weight * (variance + F.pow(mean - pooled_mean, 2))
        for weight, _, mean, variance in weighted_stats
    )
    return (
        sum((n for _, n, _, _ in weighted_stats), lit(0)),
        pooled_mean,
        sum(variance_terms, zero),
    )


def compute_gene_means_by(matrix: SparseMatrix, group_col: str) -> DataFrame:
    """Compute the mean, including zeros, of each gene present in each `group_col` group."""
    group_sizes = matrix.rows.groupBy(group_col).agg(count("*").alias("n_cells"))
    sums = (
        matrix.entries()
        .groupBy(group_col, "col_pos")
        .agg(count("*").alias("n_nonzero"), F.sum("reading").alias("total"))
    )
    mean = (col("total") / col("n_cells")).alias("mean_reading")
    return (
        sums.join(
            broadcast_if_small(matrix.genes.select("gene_id", "col_pos")), "col_pos"
        )
        .join(group_sizes, group_col)
        .select(group_col, "gene_id", "n_cells", "n_nonzero", mean)
    )


def audit_entries(entries: DataFrame, cells: DataFrame, genes: DataFrame) -> DataFrame:
    """Count raw rows, distinct entries and cells by donor and validation status."""
    reading = col("reading")
    is_unknown_gene = col("col_pos").isNull()
    status = (
        when(is_unknown_gene, "unknown_gene")
        .when(reading.isNull() | isnan(reading), "missing")
        .when(~is_finite(reading), "infinite")
        .when(reading == 0, "zero")
        .otherwise("ok")
    )
    # Group each unknown gene separately so that collect_set is bounded by the number of known genes.
    per_cell = (
        entries.join(
            broadcast_if_small(genes.select("gene_id", "col_pos")), "gene_id", "left"
        )
        .groupBy(
            "donor",
            "cell_id",
            status.alias("status"),
            when(is_unknown_gene, col("gene_id")),
        )
        .agg(
            count("*").alias("n_rows"), size(collect_set("gene_id")).alias("n_entries")
        )
    )
    status = when(col("split").isNull(), "unknown_cell").otherwise(col("status"))
    return (
        per_cell.join(cells.select("cell_id", "split"), "cell_id", "left")
        .groupBy("donor", status.alias("status"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_entries").alias("n_entries"),
            count_distinct("cell_id").alias("n_cells"),
        )
    )


def approx_profile_entries(entries: DataFrame) -> DataFrame:
    """Estimate distinct cell and gene counts and reading quantiles per donor with mergeable sketches."""

    def estimate_distinct(col_name: str) -> Column:
        return hll_sketch_estimate(
            hll_sketch_agg(xxhash64(col_name), _HLL_LOG_REGISTERS)
        )

    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    donor_stats = (
        entries.filter(is_stored_value("reading"))
        .groupBy("donor")
        .agg(
            count("*").alias("n_rows"),
            estimate_distinct("cell_id").alias("n_cells"),
            estimate_distinct("gene_id").alias("n_genes"),
            percentile_approx(
                "reading", list(quantiles.values()), QUANTILE_ACCURACY
            ).alias("q"),
        )
    )
    quantile_cols = {
        name: col("q")[i].cast("double") for i, name in enumerate(quantiles)
    }
    return donor_stats.withColumns(quantile_cols).drop("q")
