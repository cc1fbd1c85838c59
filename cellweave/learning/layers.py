"""Forward and backward passes of the network's layers on one batch, with cells on the last axis.

Each layer returns its output and a backward function that maps the output gradient to the input
gradient. Parameter gradients are written to the `GradientSink` passed to that function.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from typing import Protocol

import numpy as np


class GradientSink(Protocol):
    """Receives each tensor's final gradient and may update the tensor immediately.

    A plain dict satisfies this protocol.
    """

    def __setitem__(self, name: str, gradient: np.ndarray, /) -> None: ...


Tensors = dict[str, np.ndarray]
Backward = Callable[[np.ndarray, GradientSink], np.ndarray]
Layer = Callable[[np.ndarray], tuple[np.ndarray, Backward | None]]

# Above this, tanh(softplus(x)) is 1 even in double precision.
_MISH_LINEAR_FROM = 20
# A matmul with few rows spends much of its time reading the other operand, so stack up to this
# many rows from different positions.
_MAX_STACKED_ROWS = 256


def _mish_gate(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    in_range = x.max(initial=0) <= _MISH_LINEAR_FROM
    exp = np.exp(x if in_range else np.minimum(x, _MISH_LINEAR_FROM))
    gate = exp + 2
    gate *= exp
    gate /= gate + 2
    return gate, exp


def _mish_derivative(x: np.ndarray, gate: np.ndarray, exp: np.ndarray) -> np.ndarray:
    derivative = gate * gate
    np.subtract(1, derivative, out=derivative)
    derivative *= x
    derivative *= exp
    derivative /= exp + 1
    derivative += gate
    return derivative


def mish(x: np.ndarray) -> tuple[np.ndarray, Backward]:
    """Compute x * tanh(ln(1 + e^x)) with one exponential, saving only `x` for the backward pass."""
    return x * _mish_gate(x)[0], lambda grad, _: grad * _mish_derivative(
        x, *_mish_gate(x)
    )


def mish_with_slope(x: np.ndarray) -> tuple[np.ndarray, Backward]:
    """Compute `mish` and cache its derivative, so the backward pass needs no exponential."""
    gate, exp = _mish_gate(x)
    derivative = _mish_derivative(x, gate, exp)
    gate *= x
    return gate, lambda grad, _: grad * derivative


def pool(x: np.ndarray) -> tuple[np.ndarray, Backward]:
    """Average-pool `[position, channel, cell]` over pairs of adjacent positions."""
    return (x[0::2] + x[1::2]) / 2, lambda grad, _: np.repeat(grad / 2, 2, axis=0)


def affine(tensors: Tensors, name: str) -> Layer:
    """Build a layer that computes `weight @ x + bias` on `[input, cell]`."""
    weight = tensors[f"{name}.weight"]

    def forward(x: np.ndarray) -> tuple[np.ndarray, Backward]:
        def backward(grad: np.ndarray, sink: GradientSink) -> np.ndarray:
            grad_input = weight.T @ grad
            sink[f"{name}.weight"] = grad @ x.T
            sink[f"{name}.bias"] = grad.sum(axis=1)
            return grad_input

        return weight @ x + tensors[f"{name}.bias"][:, None], backward

    return forward


def to_channels(tensors: Tensors, embedding_name: str, codes: np.ndarray) -> Layer:
    """Reshape `[channel * position, cell]` to `[position, channel, cell]`; add cell embeddings."""
    table = tensors[embedding_name]

    def backward(grad: np.ndarray, sink: GradientSink) -> np.ndarray:
        grad_table = np.zeros_like(table)
        np.add.at(grad_table, codes, grad.sum(axis=0).T)
        sink[embedding_name] = grad_table
        return from_channels(grad)[0]

    return lambda x: (_to_position_major(x, table.shape[1]) + table[codes].T, backward)


def from_channels(x: np.ndarray) -> tuple[np.ndarray, Backward]:
    """Flatten `[position, channel, cell]` to `[channel * position, cell]`, channel-major."""
    _, channels, cells = x.shape
    return x.swapaxes(0, 1).reshape(-1, cells), lambda grad, _: _to_position_major(
        grad, channels
    )


def _to_position_major(flat: np.ndarray, channels: int) -> np.ndarray:
    return np.ascontiguousarray(
        flat.reshape(channels, -1, flat.shape[1]).swapaxes(0, 1)
    )


def _iter_conv_windows(
    x: np.ndarray, taps: int
) -> Iterator[tuple[int | slice, slice, np.ndarray]]:
    """Yield each position of `x` with its in-bounds `[tap * channel]` slice and input window.

    Interior positions, where every tap is in bounds, are yielded as one stack of overlapping views.
    """
    length, channels, cells = x.shape
    flat = np.ascontiguousarray(x).reshape(-1, cells)
    padding = taps // 2
    pos = 0
    while pos < length:
        start = (pos - padding) * channels
        tap_slice = slice(max(-start, 0), len(flat) - start)
        if pos == padding and taps < length:
            shape = (length - taps + 1, taps * channels, cells)
            views = np.ndarray(
                shape, x.dtype, flat, 0, (flat.nbytes // length, *flat.strides)
            )
            yield slice(pos, pos + len(views)), tap_slice, views
            pos += len(views)
        else:
            yield pos, tap_slice, flat[max(start, 0) : start + taps * channels]
            pos += 1


def _stacked_tap_slices(weight: np.ndarray, length: int) -> list[slice]:
    """Return each position's `[tap * channel]` slice for a single stacked matmul.

    The list is empty unless the kernel covers the whole input from every position and the
    stacked rows fit within `_MAX_STACKED_ROWS`.
    """
    n_out, n_in, taps = weight.shape
    if taps // 2 < length - 1 or length * n_out > _MAX_STACKED_ROWS:
        return []
    start_taps = range(taps // 2, taps // 2 - length, -1)
    return [slice(tap * n_in, (tap + length) * n_in) for tap in start_taps]


def _conv1d(weight: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Convolve `[position, in, cell]` with `[out, in, tap]`, skipping out-of-bounds taps."""
    n_out, _, taps = weight.shape
    length, _, cells = x.shape
    kernel = weight.swapaxes(1, 2).reshape(n_out, -1)
    output = np.empty((length, n_out, cells), x.dtype)
    if tap_slices := _stacked_tap_slices(weight, length):
        stacked = np.concatenate([kernel[:, tap_slice] for tap_slice in tap_slices])
        np.matmul(stacked, x.reshape(-1, cells), out=output.reshape(-1, cells))
    else:
        for pos, tap_slice, windows in _iter_conv_windows(x, taps):
            np.matmul(kernel[:, tap_slice], windows, out=output[pos])
    return output


def _kernel_gradient(weight: np.ndarray, x: np.ndarray, grad: np.ndarray) -> np.ndarray:
    """Compute the gradient of the convolution `weight`, accumulated one position at a time."""
    n_out, n_in, taps = weight.shape
    length, _, cells = x.shape
    if tap_slices := _stacked_tap_slices(weight, length):
        grad_weight = np.zeros((taps * n_in, n_out), x.dtype, order="F")
        products = np.matmul(grad.reshape(-1, cells), x.reshape(-1, cells).T)
        for tap_slice, product in zip(
            tap_slices, products.reshape(length, n_out, -1), strict=True
        ):
            grad_weight[tap_slice] += product.T
    else:
        grad_weight = np.zeros((taps * n_in, n_out), x.dtype)
        for pos, tap_slice, windows in _iter_conv_windows(x, taps):
            total = grad_weight[tap_slice]
            products = np.matmul(windows, grad[pos].mT)
            for product in products if products.ndim == 3 else [products]:
                total += product
    return grad_weight.reshape(taps, n_in, n_out).T


def to_double_precision(tensors: Tensors) -> Tensors:
    """Convert tensors to float64 for repeated passes, with kernels in the layout `_conv1d` uses."""

    def convert(tensor: np.ndarray) -> np.ndarray:
        if tensor.ndim != 3:
            return tensor.astype(np.float64)
        return np.ascontiguousarray(tensor.swapaxes(1, 2), np.float64).swapaxes(1, 2)

    return {name: convert(tensor) for name, tensor in tensors.items()}


def convolution(tensors: Tensors, name: str) -> Layer:
    """Build a same-padded convolution of `[position, channel, cell]` with `[out, in, tap]`."""
    weight = tensors[f"{name}.weight"]

    def forward(x: np.ndarray) -> tuple[np.ndarray, Backward]:
        def backward(grad: np.ndarray, sink: GradientSink) -> np.ndarray:
            grad_input = _conv1d(weight[:, :, ::-1].swapaxes(0, 1), grad)
            sink[f"{name}.weight"] = _kernel_gradient(weight, x, grad)
            sink[f"{name}.bias"] = grad.sum(axis=0).sum(axis=1)
            return grad_input

        output = _conv1d(weight, x)
        output += tensors[f"{name}.bias"][:, None]
        return output, backward

    return forward


def chain(*layers: Layer) -> Layer:
    """Apply layers sequentially."""

    def forward(x: np.ndarray) -> tuple[np.ndarray, Backward]:
        backward_fns = []
        for layer in layers:
            x, backward_fn = layer(x)
            backward_fns.append(backward_fn)

        def backward(grad: np.ndarray, sink: GradientSink) -> np.ndarray:
            for backward_fn in reversed(backward_fns):
                grad = backward_fn(grad, sink)
            return grad

        return x, backward

    return forward


def one_way(*layers: Layer) -> Layer:
    """Build a forward-only `chain` that frees each activation as soon as it is used."""

    def forward(x: np.ndarray) -> tuple[np.ndarray, None]:
        for layer in layers:
            x = layer(x)[0]
        return x, None

    return forward


def sum_branches(*branches: Layer) -> Layer:
    """Apply layers to the same input and sum their outputs."""

    def forward(x: np.ndarray) -> tuple[np.ndarray, Backward]:
        outputs, backward_fns = zip(*(branch(x) for branch in branches), strict=True)

        def backward(grad: np.ndarray, sink: GradientSink) -> np.ndarray:
            return reduce(
                np.add, (backward_fn(grad, sink) for backward_fn in backward_fns)
            )

        return reduce(np.add, outputs), backward

    return forward
