"""Full-batch gradient descent, with results that are independent of partitioning."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cellweave.bounds import lend, task_count
from cellweave.learning.layers import Tensors
from cellweave.learning.models import Model, flatten, model_of, unflatten
from cellweave.learning.settings import Settings, start_state, update
from cellweave.learning.shards import ordered_batches, resident_shards
from cellweave.operators.array_sums import sum_arrays


@dataclass
class DescentHistory:
    """Training history for one model: mean loss and weight norm after 0, 1, 2, ... updates."""

    model: Model
    state: np.ndarray
    n_cells: int
    losses: list[float | None] = field(default_factory=list)
    norms: list[float] = field(default_factory=list)

    @property
    def tensors(self) -> Tensors:
        """The current weights."""
        return unflatten(self.model, self.state[0])


def run_gradient_descent(
    samples: DataFrame,
    init_weights: Sequence[Tensors],
    n_updates: int,
    settings: Settings = Settings(),
) -> list[DescentHistory]:
    """Train one model per entry in `init_weights`, with one full-batch update per epoch.

    Each shard sums its cells' gradients in double precision, for all models in the same job.
    `samples` has `cell_id`, `inputs`, `targets` and optionally `type_code`, and is read twice.
    """
    n_cells = samples.count()
    histories = [
        DescentHistory(model, start_state(flatten(model, tensors, np.float64)), n_cells)
        for model, tensors in zip(
            map(model_of, init_weights), init_weights, strict=True
        )
    ]
    spark = samples.sparkSession
    n_shards = task_count(spark, n_cells, settings.batch_size, settings.max_shard_cells)
    with resident_shards(samples, n_shards, 1, settings.seed) as shards:
        for epoch in range(n_updates + 1):
            sums = _sum_gradients(
                shards.blocks, n_shards, histories, settings, epoch < n_updates
            )
            for index, history in enumerate(histories):
                means = sums[str(index)] / n_cells if n_cells else None
                history.losses.append(float(means[0]) if n_cells else None)
                history.norms.append(float(np.linalg.norm(history.state[0])))
                if n_cells and epoch < n_updates:
                    update(
                        history.state,
                        means[1:],
                        epoch + 1,
                        settings.rate(epoch),
                        settings,
                    )
    return histories


def _sum_gradients(
    shards: DataFrame,
    n_shards: int,
    histories: Sequence[DescentHistory],
    settings: Settings,
    with_grad: bool,
) -> dict[str, np.ndarray]:
    """Return each model's summed loss, followed by its summed gradient if `with_grad` is set."""
    models = [history.model for history in histories]
    flat_weights = [history.state[0] for history in histories]
    n_bytes = sum(flat.nbytes for flat in flat_weights)

    def sum_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, np.ndarray]]:
        totals = [
            np.zeros(1 + flat.size * with_grad) for flat in broadcast_weights.value
        ]
        for batch in ordered_batches(batches, settings.batch_size):
            inputs = batch.inputs.astype(np.float64)
            targets = batch.targets.astype(np.float64)
            for model, flat, total in zip(
                models, broadcast_weights.value, totals, strict=True
            ):
                tensors = unflatten(model, flat)
                outputs, backward = model.forward(tensors, inputs, batch.type_codes)
                losses, grad_output = settings.loss_function(targets, outputs)
                total[0] += losses.sum()
                if with_grad:
                    total[1:] += flatten(model, backward(grad_output), np.float64)
        return ((str(index), total) for index, total in enumerate(totals))

    with lend(
        shards.sparkSession, flat_weights, n_bytes, "model weights"
    ) as broadcast_weights:
        return sum_arrays(shards, sum_partition, n_shards, n_bytes)
