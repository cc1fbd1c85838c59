"""Test exact sums against rational arithmetic, using synthetic values."""

from fractions import Fraction
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from cellweave.bounds import create_local_df
from cellweave.operators.exact_sums import exact_sum, with_limbs
from cellweave.operators.matrix import SparseMatrix
from cellweave.operators.pruning import filter_genes_by_rule
from tests.comparing import as_tuples
from tests.datasets import to_sparse_matrix


def test_sums_are_exact_and_order_independent_across_float32_range(spark):
    rng = np.random.default_rng(0)
    samples = rng.integers(2**32, size=3000, dtype=np.uint32).view(np.float32)
    powers = np.exp2(np.arange(-149, 128)).astype(np.float32)
    edge_cases = np.r_[
        powers,
        np.nextafter(powers, 0),
        np.nextafter(powers, np.inf),
        np.finfo("f4").max,
    ]
    groups = [
        *np.array_split(samples[np.isfinite(samples)], 30),
        *edge_cases[:, None],
        *-edge_cases[:, None],
    ]
    groups += [
        np.r_[group, -group, residual]
        for group in groups[:30]
        for residual in (powers[:0], -powers[:1])
    ]
    rows = [
        (key, float(value)) for key, values in enumerate(groups) for value in values
    ]
    df = create_local_df(spark, [*rows, (0, None)], "key int, value float")
    results = [
        as_tuples(
            limbs_df.groupBy("key").agg(exact_sum().alias("total")), "key", "total"
        )
        for limbs_df in (with_limbs(df.repartition(n), col("value")) for n in (1, 7))
    ]
    assert results[0] == results[1]
    expected = [float(sum(map(Fraction, values.tolist()))) for values in groups]
    assert [total for _, total in results[0]] == pytest.approx(
        expected, rel=4e-16, abs=0
    )


@pytest.mark.parametrize("n_partitions", [1, 3])
def test_gene_filter_is_independent_of_summation_order(spark, n_partitions):
    nonzero_sum_cols, zero_sum_cols = (
        [*permutations([1e30, 1, -1e30, last])] for last in (0, -1)
    )
    matrix = to_sparse_matrix(spark, np.array(nonzero_sum_cols + zero_sum_cols).T)
    rows_df = matrix.rows.withColumn("split", lit("train")).repartition(n_partitions)
    genes_df = filter_genes_by_rule(SparseMatrix(rows_df, matrix.genes))
    assert as_tuples(genes_df, "gene_id") == [
        (i,) for i in range(len(nonzero_sum_cols))
    ]
