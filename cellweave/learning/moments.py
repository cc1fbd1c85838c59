"""Sufficient statistics (sums of input and target products) for closed-form linear model fits."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cellweave.bounds import check_broadcast_size
from cellweave.functions.arrays import split_batches, to_matrix
from cellweave.operators.array_sums import sum_arrays


@dataclass(frozen=True)
class Moments:
    """`[1, x]' [1, x, y]` summed over a set of cells with inputs x and targets y."""

    products: np.ndarray

    @staticmethod
    def of(inputs: np.ndarray, targets: np.ndarray) -> "Moments":
        """Compute the moments of one batch of cells."""
        augmented = np.hstack([np.ones((len(inputs), 1)), inputs, targets])
        return Moments(augmented[:, : inputs.shape[1] + 1].T @ augmented)

    @property
    def n_cells(self) -> int:
        """The number of cells included in the sums."""
        return int(self.products[0, 0])

    def mapped(self, encoder: np.ndarray) -> "Moments":
        """Return the moments with the targets multiplied by `encoder`."""
        input_products, target_products = np.hsplit(self.products, [len(self.products)])
        return Moments(np.hstack([input_products, target_products @ encoder]))

    def centered(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the means of x and y, the covariance of x, and the cross-covariance of x and y."""
        averages = self.products / max(self.n_cells, 1)
        covariances = averages[1:, 1:] - np.outer(averages[1:, 0], averages[0, 1:])
        n_inputs = [len(covariances)]
        return *np.split(averages[0, 1:], n_inputs), *np.hsplit(covariances, n_inputs)

    def ridge(self, penalty: float) -> tuple[np.ndarray, np.ndarray]:
        """Return `(weight, bias)` minimizing each target's MSE + `penalty` * squared weights."""
        input_mean, target_mean, covariance, cross_covariance = self.centered()
        # Avoid `solve`: OpenBLAS 0.3.30 deadlocks in it after the fork that launches Spark's JVM.
        eigvals, eigvecs = np.linalg.eigh(covariance)
        weight = (
            cross_covariance.T
            @ (eigvecs / (np.maximum(eigvals, 0) + penalty))
            @ eigvecs.T
        )
        return weight, target_mean - weight @ input_mean


@dataclass(frozen=True)
class FoldMoments:
    """The moments of the held-out cells in each cross-validation fold."""

    held_out: dict[int, Moments]

    def training(self, fold: int) -> Moments:
        """Return the combined moments of all folds except `fold`."""
        train_products = (
            moments.products for key, moments in self.held_out.items() if key != fold
        )
        return Moments(sum(train_products, np.zeros_like(self.held_out[fold].products)))


def fold_moments(samples: DataFrame, n_inputs: int) -> FoldMoments:
    """Aggregate the moments of `(fold, inputs, targets)` rows by fold in a single pass."""
    check_broadcast_size(8 * (n_inputs + 1) ** 2, "moments of the inputs")

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, np.ndarray]]:
        totals = {}
        for batch in split_batches(batches):
            inputs = to_matrix(batch["inputs"])
            targets = to_matrix(batch["targets"])
            folds = batch["fold"].to_numpy()
            for fold in np.unique(folds):
                moments = Moments.of(inputs[folds == fold], targets[folds == fold])
                totals[str(fold)] = totals.get(str(fold), 0) + moments.products
        yield from totals.items()

    sums = sum_arrays(samples.select("fold", "inputs", "targets"), aggregate_partition)
    by_fold = {
        int(fold): Moments(flat.reshape(n_inputs + 1, -1))
        for fold, flat in sums.items()
    }
    return FoldMoments(by_fold)
