"""A convolutional text classifier in NumPy (Kim, 2014).

A word's embedding is the sum of several rows of a hashed embedding table, some indexed by the word
and some by its stem, so that a single hash collision cannot make two words identical. Filters of
several widths are convolved with the embeddings. Each keeps its top responses (k-max pooling),
which distinguishes an isolated match from repeated ones, and these feed a logistic output layer.

The table is initialized to zero and the filters randomly. Max pooling propagates gradients to only
a few words per text, which early in training are the wrong ones. The first epochs therefore use
log-sum-exp pooling, a smooth maximum that gives every word a gradient that grows with its response.
"""

import copy
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellweave.llm.texts import (
    ASCII_NON_ALPHANUMERICS,
    Texts,
    Words,
    build_case_fold_table,
    mix64,
)

_NORMALIZATION_TABLE = build_case_fold_table(ASCII_NON_ALPHANUMERICS)
_WORDS_AT_ONCE = 1 << 13
# The two word rows use a lower learning rate than the stem rows, which also cover unseen forms.
_ROW_LEARNING_RATE_SCALE = np.array([[0.5], [0.5], [1], [1]], np.float32)
# Adagrad epsilon: smaller gradients barely change an embedding row, even on its first update.
_SMALL_GRADIENT_THRESHOLD = 0.01


@dataclass(frozen=True)
class TextCnnConfig:
    """Model architecture and training hyperparameters."""

    table_bits: int = 19
    stem_bytes: int = 6
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 6
    peaks: int = 3
    # The smooth maximum of responses r is log(sum(exp(sharpness * r))).
    smooth_epochs: int = 4
    sharpness: float = 6.0
    smooth_rate: float = 0.05
    batch_size: int = 32
    # Learning rates decay to 0 over `max_epochs`. One text in `validate_every` is held out if that
    # gives `min_validation` per label, and training stops early once the validation loss increases.
    max_epochs: int = 12
    validate_every: int = 10
    min_validation: int = 100
    learning_rate: float = 0.01
    embedding_rate: float = 0.03
    seed: int = 42

    def table_rows(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's embedding table indices as an array of shape (4, n_words)."""
        words = Words.split(
            Texts.from_arrow(pc.utf8_lower(texts)), _NORMALIZATION_TABLE
        )
        keys = [words.hashes(), mix64(~words.stems(self.stem_bytes))]
        rows = np.stack(
            [
                (key << shift) >> (64 - self.table_bits)
                for key in keys
                for shift in (0, 24)
            ]
        )
        return np.split(rows.astype(np.int32), words.offsets[1:-1], axis=1)[
            : len(texts)
        ]


def _top_k_per_row(responses: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top `k` values and their indices, as columns. Overwrites `responses`."""
    rows = np.arange(len(responses))
    values = np.empty((k, len(rows)), responses.dtype)
    indices = np.empty(values.shape, int)
    for rank in range(k):
        indices[rank] = max_cols = responses.argmax(axis=1)
        values[rank] = responses[rows, max_cols]
        responses[rows, max_cols] = -np.inf
    return values.T, indices.T


def _sigmoid(logit: float) -> float:
    return 0.5 + 0.5 * math.tanh(logit / 2)


class TextCnn:
    """The model weights. Narrow filters are zero-padded to the maximum width using `mask`."""

    def __init__(self, design: TextCnnConfig, rng: np.random.Generator):
        self.design = design
        self.span = max(design.widths)
        widths = np.repeat(design.widths, design.filters_per_width)
        self.mask = np.repeat(
            np.arange(self.span) < widths[:, None], design.dimensions, axis=1
        )
        self.table = np.zeros((1 << design.table_bits, design.dimensions), np.float32)
        self.filters = (rng.normal(0, 0.3, self.mask.shape) * self.mask).astype(
            np.float32
        )
        # One common initial weight keeps filters from pulling an embedding in opposite directions.
        self.filters[:, 0] = 1
        self.biases = -rng.uniform(0, 0.6, len(widths)).astype(np.float32)
        self.readout = np.full((len(widths), design.peaks), 6 / len(widths), np.float32)
        self.offset = np.array([-4], np.float32)

    def _windows(self, rows: np.ndarray, start: int) -> np.ndarray:
        """Return zero-padded sliding windows of `span` embeddings for the block at `start`."""
        n_positions = min(rows.shape[1] - start, _WORDS_AT_ONCE)
        embeddings = self.table.take(
            rows[:, start : start + n_positions + self.span], axis=0
        ).sum(axis=0)
        windows = np.zeros(
            (n_positions, self.span, self.design.dimensions), self.table.dtype
        )
        for shift in range(self.span):
            shifted = embeddings[shift : shift + n_positions]
            windows[: len(shifted), shift] = shifted
        return windows.reshape(n_positions, -1)

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's k-max pooled activations over a text and their start positions."""
        top_values = np.full_like(self.readout, -np.inf)
        positions = np.zeros(self.readout.shape, int)
        for start in range(0, rows.shape[1], _WORDS_AT_ONCE):
            values, indices = _top_k_per_row(
                self.filters @ self._windows(rows, start).T, self.design.peaks
            )
            if start:
                values, selected = _top_k_per_row(
                    np.hstack([top_values, values]), self.design.peaks
                )
                indices = np.take_along_axis(
                    np.hstack([positions, indices + start]), selected, axis=1
                )
            top_values, positions = values, indices
        return np.maximum(top_values + self.biases[:, None], 0), positions

    def _probability(self, activations: np.ndarray) -> float:
        return _sigmoid(float(np.vdot(activations, self.readout) + self.offset[0]))

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Predict the probability of label 1 per text. Texts without words activate no filters."""
        encoded = self.design.table_rows(texts)
        return pa.array(
            [self._probability(self.pooled(rows)[0]) for rows in encoded], pa.float64()
        )

    def log_loss(self, rows: np.ndarray, label: int) -> float:
        """Return the negative log-likelihood of `label` for one text."""
        logit = np.vdot(self.pooled(rows)[0], self.readout) + self.offset[0]
        return float(np.logaddexp(0, -logit if label else logit))

    @property
    def dense(self) -> list[np.ndarray]:
        """All weights except the embedding table."""
        return [self.filters, self.biases, self.readout, self.offset]

    def gradients(
        self, rows: np.ndarray, label: int
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return `dense` gradients, embedding rows and row gradients for one text's log loss."""
        activations, positions = self.pooled(rows)
        error = self._probability(activations) - label
        response_grads = error * self.readout * (activations > 0)
        word_positions = positions[:, :, None] + np.arange(self.span)
        filter_ids, ranks, shifts = np.nonzero(
            (word_positions < rows.shape[1]) & (activations > 0)[:, :, None]
        )
        active_rows = rows[:, word_positions[filter_ids, ranks, shifts]]
        weights = response_grads[filter_ids, ranks, None]
        kernels = self.filters.reshape(len(self.filters), self.span, -1)
        filter_grads = np.zeros_like(kernels)
        np.add.at(
            filter_grads,
            (filter_ids, shifts),
            weights * self.table[active_rows].sum(axis=0),
        )
        filter_grads = filter_grads.reshape(self.mask.shape) * self.mask
        dense_grads = [
            filter_grads,
            response_grads.sum(axis=1),
            error * activations,
            np.array([error]),
        ]
        return (
            dense_grads,
            active_rows.ravel(),
            np.tile(weights * kernels[filter_ids, shifts], (len(active_rows), 1)),
        )

    def smooth_gradients(
        self, rows: np.ndarray, label: int, offset: float
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the log loss gradients for the filters and `offset`, and for each word embedding.

        The logit is `offset` plus the mean of the filters' smooth maxima. The text must have words.
        """
        scaled_filters = self.design.sharpness * self.filters
        n_words = rows.shape[1]

        @lru_cache(1)
        def forward_block(start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            windows = self._windows(rows, start)
            responses = scaled_filters @ windows.T
            exp_responses = np.exp(
                responses - (max_responses := responses.max(axis=1, keepdims=True))
            )
            totals = exp_responses.sum(axis=1, keepdims=True)
            return windows, exp_responses / totals, max_responses + np.log(totals)

        starts = range(0, n_words, _WORDS_AT_ONCE)
        logsumexp = np.logaddexp.reduce([forward_block(start)[2] for start in starts])
        error = float(_sigmoid(float(logsumexp.mean()) + offset) - label)
        filter_grads = np.zeros_like(self.filters)
        word_grads = np.zeros((n_words + self.span, self.design.dimensions), np.float32)
        for start in starts:
            windows, softmax, block_logsumexp = forward_block(start)
            response_grads = softmax * (
                np.exp(block_logsumexp - logsumexp) * (error / len(logsumexp))
            )
            filter_grads += self.design.sharpness * (response_grads @ windows)
            for shift, grads in enumerate(
                np.hsplit(response_grads.T @ scaled_filters, self.span)
            ):
                word_grads[start + shift :][: len(grads)] += grads
        return [filter_grads * self.mask, np.array([error])], word_grads[:n_words]


class _Adam:
    """Adam optimizer that updates dense weights in place using a batch's mean gradients."""

    def __init__(self, weights: list[np.ndarray]):
        self.weights, self.steps = weights, 0
        self.moments = [np.zeros((2, *param.shape)) for param in weights]

    def update(
        self, gradients: Sequence[list[np.ndarray]], learning_rate: float
    ) -> None:
        self.steps += 1
        mean_grads = (np.mean(grads, axis=0) for grads in zip(*gradients, strict=True))
        for weights, (m, v), grad in zip(
            self.weights, self.moments, mean_grads, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            scale = np.sqrt(v / (1 - 0.99**self.steps)) + 1e-8
            weights -= learning_rate * m / (1 - 0.9**self.steps) / scale


class _RowAdagrad:
    """In-place Adagrad for an embedding table. Per-row step sizes let rare words learn too."""

    def __init__(self, table: np.ndarray):
        self.values = table.reshape(-1)
        self.columns = np.arange(table.shape[1])
        self.squares = np.zeros(len(table), np.float32)

    def update(
        self, rows: np.ndarray, word_grads: np.ndarray, learning_rate: float
    ) -> None:
        for start in range(0, len(word_grads), _WORDS_AT_ONCE):
            block = slice(start, start + _WORDS_AT_ONCE)
            active_rows = rows[:, block]
            grads = word_grads[block]
            np.add.at(
                self.squares,
                active_rows.ravel(),
                np.tile((grads**2).sum(axis=1), len(active_rows)),
            )
            step_sizes = (
                -learning_rate
                * _ROW_LEARNING_RATE_SCALE
                / (np.sqrt(self.squares[active_rows]) + _SMALL_GRADIENT_THRESHOLD)
            )
            flat_indices = active_rows[:, :, None] * len(self.columns) + self.columns
            np.add.at(
                self.values,
                flat_indices.ravel(),
                (step_sizes[:, :, None] * grads).ravel(),
            )


def _shuffled_batches(
    indices: Sequence[int], size: int, rng: np.random.Generator
) -> list[np.ndarray]:
    n_batches = math.ceil(len(indices) / size)
    return np.array_split(rng.permutation(indices), n_batches) if n_batches else []


def _pretrain(
    model: TextCnn,
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Pretrain embeddings and filters with log-sum-exp pooling, if both classes contain words."""
    config = model.design
    nonempty_indices = [i for i, text in enumerate(texts) if text.size]
    n_positive = int(labels[nonempty_indices].sum())
    if not 0 < n_positive < len(nonempty_indices):
        return
    # While all responses are 0, log-sum-exp equals the log of the word count.
    mean_logsumexp = np.log([texts[i].shape[1] for i in nonempty_indices]).mean()
    offset = (
        np.log([n_positive / (len(nonempty_indices) - n_positive)]) - mean_logsumexp
    )
    dense_optimizer = _Adam([model.filters, offset])
    sparse_optimizer = _RowAdagrad(model.table)
    for _ in range(config.smooth_epochs):
        for batch in _shuffled_batches(nonempty_indices, config.batch_size, rng):
            batch_grads = (
                model.smooth_gradients(texts[i], labels[i], offset[0]) for i in batch
            )
            dense_grads, word_grads = zip(*batch_grads, strict=True)
            rows = np.hstack([texts[i] for i in batch])
            sparse_optimizer.update(rows, np.vstack(word_grads), config.smooth_rate)
            dense_optimizer.update(dense_grads, config.learning_rate)


def _epochs(
    texts: Sequence[np.ndarray], labels: np.ndarray, design: TextCnnConfig
) -> Iterator[TextCnn]:
    """Yield the model after each k-max pooling epoch, updating the embeddings with plain SGD."""
    rng = np.random.default_rng(design.seed)
    model = TextCnn(design, rng)
    _pretrain(model, texts, labels, rng)
    dense_optimizer = _Adam(model.dense)
    for _ in range(design.max_epochs):
        batches = _shuffled_batches(range(len(texts)), design.batch_size, rng)
        for batch in batches:
            batch_grads = (model.gradients(texts[i], labels[i]) for i in batch)
            dense_grads, rows, row_grads = zip(*batch_grads, strict=True)
            lr_decay = 1 - dense_optimizer.steps / (design.max_epochs * len(batches))
            updates = np.concatenate(row_grads) * (
                -lr_decay * design.embedding_rate / len(batch)
            )
            np.add.at(model.table, np.concatenate(rows), updates.astype(np.float32))
            dense_optimizer.update(dense_grads, lr_decay * design.learning_rate)
        yield model


def train(
    texts: Sequence[np.ndarray], labels: np.ndarray, design: TextCnnConfig
) -> TextCnn:
    """Train on `table_rows` output and 0/1 labels. Return the model with lowest validation loss."""
    is_holdout = (
        np.random.default_rng(design.seed).integers(
            design.validate_every, size=len(texts)
        )
        == 0
    )
    is_holdout &= (
        min(np.sum(labels[is_holdout] == label) for label in (0, 1))
        >= design.min_validation
    )
    best_model, best_loss = None, math.inf
    for model in _epochs(
        list(compress(texts, ~is_holdout)), labels[~is_holdout], design
    ):
        loss = sum(map(model.log_loss, compress(texts, is_holdout), labels[is_holdout]))
        if loss > best_loss:
            break
        best_model, best_loss = copy.deepcopy(model), loss
    return best_model
