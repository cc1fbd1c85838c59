"""The models that the training and scoring jobs run inside their tasks."""

import math
from dataclasses import dataclass
from typing import Protocol

import numpy as np

from cellweave.assay import BATCH_SIZE, N_FEATURES, N_TARGETS
from cellweave.learning.layers import (
    Backward,
    Layer,
    GradientSink,
    Tensors,
    sum_branches,
    affine,
    chain,
    convolution,
    from_channels,
    mish,
    mish_with_slope,
    one_way,
    pool,
    to_channels,
)
from cellweave.learning.moments import Moments

Shapes = dict[str, tuple[int, ...]]

# Length of the projected channels, and the two kernel sizes of each of a stage's branches.
CHANNEL_LENGTH = 16
BRANCH_TAPS = ((3, 3), (5, 3), (15, 5))
# The widths of the full-size network.
FULL_WIDTHS = {"channels": 256, "stage_channels": 512, "head": (2048, 512)}

# A fresh network has activations small enough for mish to be nearly linear, weak residual
# branches, and outputs small enough for the default rate to move them.
_INIT_ACTIVATION_SCALE = 0.05
_INIT_RESIDUAL_GAIN = 0.1
_INIT_OUTPUT_SCALE = 0.01
# Its last layer is fitted on random inputs, several per hidden unit, with a token penalty.
_MIN_PROBES = 1024
_PROBES_PER_UNIT = 4
_DISTILLATION_PENALTY = 1e-6
# Random weights keep activations small too. The last layer is so faint that its first update,
# at the default rate, outweighs what was drawn.
_RANDOM_GAIN = 0.5
_RANDOM_OUTPUT_GAIN = 0.01
_RANDOM_EMBEDDING = 0.15
# Type offsets start at 0 beside weights that are already fitted, and so must learn faster.
OFFSET_GAIN = 32


class Gradients(Protocol):
    """The way back through a model."""

    def __call__(
        self, gradient: np.ndarray, into: GradientSink | None = None
    ) -> GradientSink:
        """From the outputs' gradient, put each tensor's `into` a sink, by default a new dict."""


class Model(Protocol):
    """What a model must offer to be trained and scored."""

    n_inputs: int

    def shapes(self) -> Shapes:
        """The name and shape of every parameter tensor."""

    def start(self, rng: np.random.Generator, moments: Moments) -> Tensors:
        """Fresh parameters, given the moments of the training cells."""

    def random_start(self, rng: np.random.Generator) -> Tensors:
        """Fresh parameters that do not depend on any cell."""

    def forward(
        self, tensors: Tensors, inputs: np.ndarray, type_codes: np.ndarray
    ) -> tuple[np.ndarray, Gradients]:
        """A row of outputs per row of inputs, and a map from their gradient to the tensors'."""


def count_parameters(model: Model) -> int:
    """The number of values in all of a model's tensors."""
    return sum(map(math.prod, model.shapes().values()))


def flatten(model: Model, tensors: Tensors, dtype: type) -> np.ndarray:
    """Lay a model's tensors end to end."""
    return np.concatenate(
        [tensors[name].ravel() for name in model.shapes()], dtype=dtype
    )


def unflatten(model: Model, flat: np.ndarray) -> Tensors:
    """View the result of `flatten`, or a stack of such, as tensors again."""
    tensors, end = {}, 0
    for name, shape in model.shapes().items():
        start, end = end, end + math.prod(shape)
        tensors[name] = flat[..., start:end].reshape(*flat.shape[:-1], *shape)
    return tensors


def _fit_adaptive_ridge(moments: Moments) -> tuple[np.ndarray, np.ndarray]:
    """A linear fit that is shrunk the more, the fewer cells there are per input."""
    total_variance = np.trace(moments.centered()[2])
    return moments.ridge(
        2 * total_variance / moments.n_cells if total_variance > 0 else 1.0
    )


@dataclass(frozen=True)
class Linear:
    """An affine map that starts from a ridge fit, plus a learned offset for each of `n_types`."""

    n_inputs: int = N_FEATURES
    n_outputs: int = N_TARGETS
    n_types: int = 0

    @staticmethod
    def tensors_of(weight: np.ndarray, bias: np.ndarray) -> Tensors:
        """Name an `[output, input]` weight and a bias as this model's tensors."""
        return {"linear.weight": weight, "linear.bias": bias}

    def shapes(self) -> Shapes:
        shapes = self.tensors_of((self.n_outputs, self.n_inputs), (self.n_outputs,))
        return shapes | (
            {"embed": (self.n_types, self.n_outputs)} if self.n_types else {}
        )

    def start(self, rng: np.random.Generator, moments: Moments) -> Tensors:
        zeros = {name: np.zeros(shape) for name, shape in self.shapes().items()}
        return zeros | self.tensors_of(*_fit_adaptive_ridge(moments))

    def random_start(self, rng: np.random.Generator) -> Tensors:
        zeros = {name: np.zeros(shape) for name, shape in self.shapes().items()}
        weight = rng.normal(0, _RANDOM_OUTPUT_GAIN, (self.n_outputs, self.n_inputs))
        return zeros | {"linear.weight": weight / math.sqrt(self.n_inputs)}

    def forward(
        self, tensors: Tensors, inputs: np.ndarray, type_codes: np.ndarray
    ) -> tuple[np.ndarray, Gradients]:
        def gradients(
            gradient: np.ndarray, into: GradientSink | None = None
        ) -> GradientSink:
            found = {} if into is None else into
            found["linear.weight"], found["linear.bias"] = (
                gradient.T @ inputs,
                gradient.sum(axis=0),
            )
            if self.n_types:
                of_offsets = np.zeros_like(tensors["embed"])
                np.add.at(of_offsets, type_codes, OFFSET_GAIN * gradient)
                found["embed"] = of_offsets
            return found

        outputs = inputs @ tensors["linear.weight"].T + tensors["linear.bias"]
        if self.n_types:
            outputs += OFFSET_GAIN * tensors["embed"][type_codes]
        return outputs, gradients


def _is_residual_output_weight(name: str) -> bool:
    return name.endswith("conv1.weight") and not name.startswith("stage0.")


@dataclass(frozen=True)
class ConvNet:
    """A residual, multi-scale convolutional network that is conditioned on the cell type.

    The features are projected to `channels` of length 16, and the type's embedding is added. A
    pooled stage and `n_residual` residual stages of three branches follow, and then three affine
    layers. The default widths suit CPU executors; `FULL_WIDTHS` gives 61 million parameters.
    """

    n_inputs: int = N_FEATURES
    n_outputs: int = N_TARGETS
    n_types: int = 7
    channels: int = 8
    stage_channels: int = 16
    head: tuple[int, int] = (128, 64)
    n_residual: int = 5

    def shapes(self) -> Shapes:
        wide = self.stage_channels
        weights = {"proj": (self.channels * CHANNEL_LENGTH, self.n_inputs)}
        for stage in range(self.n_residual + 1):
            for branch, (first, second) in enumerate(BRANCH_TAPS):
                name = f"stage{stage}.branch{branch}"
                weights[f"{name}.conv0"] = (
                    wide,
                    wide if stage else self.channels,
                    first,
                )
                weights[f"{name}.conv1"] = (wide, wide, second)
        widths = (wide * CHANNEL_LENGTH // 2, *self.head, self.n_outputs)
        weights |= {f"head{at}": (widths[at + 1], widths[at]) for at in range(3)}
        return {
            "embed": (self.n_types, self.channels),
            **{f"{name}.weight": shape for name, shape in weights.items()},
            **{f"{name}.bias": shape[:1] for name, shape in weights.items()},
        }

    def start(self, rng: np.random.Generator, moments: Moments) -> Tensors:
        """Random inner layers between outer ones that make the whole mimic a ridge fit.

        Shards that train side by side make few updates in sequence, too few to find the linear
        part of the signal from a blind start before the rate is cut.
        """
        tensors = {name: np.zeros(shape) for name, shape in self.shapes().items()}
        for name, tensor in tensors.items():
            if name.endswith(".weight"):
                gain = _INIT_RESIDUAL_GAIN if _is_residual_output_weight(name) else 1.0
                tensor += rng.normal(0, gain / math.sqrt(tensor[0].size), tensor.shape)

        mean, _, covariance, _ = moments.centered()
        weight, bias = _fit_adaptive_ridge(moments)
        n_probes = max(_MIN_PROBES, _PROBES_PER_UNIT * self.head[-1])
        variances, axes = np.linalg.eigh(covariance)
        probes = (
            mean
            + rng.normal(0, np.sqrt(np.abs(variances)), (n_probes, len(mean))) @ axes.T
        )
        projection = (
            rng.normal(size=(self.channels * CHANNEL_LENGTH, self.n_outputs)) @ weight
        )
        projection *= _INIT_ACTIVATION_SCALE / (
            ((probes - mean) @ projection.T).std() or 1.0
        )
        tensors |= {"proj.weight": projection, "proj.bias": -projection @ mean}

        chunks = np.array_split(probes, n_probes // BATCH_SIZE)
        hidden = np.vstack(
            [self._hidden(tensors, x, np.zeros(len(x), int))[0].T for x in chunks]
        )
        wanted = probes @ weight.T + bias
        mimic = Moments.of(hidden, wanted * _INIT_OUTPUT_SCALE / (wanted.std() or 1.0))
        last = mimic.ridge(_DISTILLATION_PENALTY * hidden.var() or 1.0)
        return tensors | dict(zip(("head2.weight", "head2.bias"), last, strict=True))

    def random_start(self, rng: np.random.Generator) -> Tensors:
        """Normal weights that are scaled by their layer's fan-in, and biases of 0."""
        tensors = {
            name: np.zeros(shape, np.float32) for name, shape in self.shapes().items()
        }
        for name, tensor in tensors.items():
            if name.endswith(".weight"):
                gain = (
                    _INIT_RESIDUAL_GAIN
                    if _is_residual_output_weight(name)
                    else _RANDOM_GAIN
                )
                gain = _RANDOM_OUTPUT_GAIN if name == "head2.weight" else gain
                rng.standard_normal(dtype=np.float32, out=tensor)
                tensor *= gain / math.sqrt(tensor[0].size)
        # These are drawn last, so that the number of types changes no other weight.
        tensors["embed"] += rng.normal(0, _RANDOM_EMBEDDING, tensors["embed"].shape)
        return tensors

    def forward(
        self, tensors: Tensors, inputs: np.ndarray, type_codes: np.ndarray
    ) -> tuple[np.ndarray, Gradients]:
        hidden, hidden_back = self._hidden(tensors, inputs, type_codes)
        outputs, last_back = chain(affine(tensors, "head2"), mish)(hidden)

        def gradients(
            gradient: np.ndarray, into: GradientSink | None = None
        ) -> GradientSink:
            found = {} if into is None else into
            hidden_back(last_back(gradient.T, found), found)
            return found

        return outputs.T, gradients

    def outputs(
        self, tensors: Tensors, inputs: np.ndarray, type_codes: np.ndarray
    ) -> np.ndarray:
        """The outputs of `forward`, with nothing kept for gradients."""
        hidden, _ = self._hidden(tensors, inputs, type_codes, goes_back=False)
        return one_way(affine(tensors, "head2"), mish)(hidden)[0].T

    def _hidden(
        self,
        tensors: Tensors,
        inputs: np.ndarray,
        type_codes: np.ndarray,
        goes_back: bool = True,
    ) -> tuple[np.ndarray, Backward | None]:
        series, activation = (chain, mish_with_slope) if goes_back else (one_way, mish)

        def branches(stage: int) -> list[Layer]:
            return [
                series(
                    convolution(tensors, f"stage{stage}.branch{branch}.conv0"),
                    activation if stage else pool,
                    convolution(tensors, f"stage{stage}.branch{branch}.conv1"),
                    activation,
                )
                for branch in range(len(BRANCH_TAPS))
            ]

        skip = series()
        return series(
            affine(tensors, "proj"),
            to_channels(tensors, "embed", type_codes),
            sum_branches(*branches(0)),
            *[
                sum_branches(skip, *branches(stage + 1))
                for stage in range(self.n_residual)
            ],
            from_channels,
            affine(tensors, "head0"),
            activation,
            affine(tensors, "head1"),
            activation,
        )(inputs.T)


def compute_outputs(
    model: Model, tensors: Tensors, inputs: np.ndarray, type_codes: np.ndarray
) -> np.ndarray:
    """The outputs of any model, by the cheapest way when no gradient is wanted."""
    if type(model).forward is ConvNet.forward:
        return model.outputs(tensors, inputs, type_codes)
    return model.forward(tensors, inputs, type_codes)[0]


def infer_model_from_shapes(shapes: Shapes) -> Model:
    """Work out a saved model's kind, widths and depth from the shapes of its tensors."""
    if "linear.weight" in shapes:
        model = Linear(*reversed(shapes["linear.weight"]), shapes.get("embed", (0,))[0])
    else:
        model = ConvNet(
            n_inputs=shapes["proj.weight"][1],
            n_outputs=shapes["head2.bias"][0],
            n_types=shapes["embed"][0],
            channels=shapes["embed"][1],
            stage_channels=shapes["stage0.branch0.conv1.bias"][0],
            head=shapes["head0.bias"] + shapes["head1.bias"],
            n_residual=sum(name.endswith("branch0.conv0.bias") for name in shapes) - 1,
        )
    if model.shapes() != shapes:
        raise ValueError(f"the tensors do not form a complete {model}")
    return model


def model_of(tensors: Tensors) -> Model:
    """The model whose tensors these are."""
    return infer_model_from_shapes(
        {name: tensor.shape for name, tensor in tensors.items()}
    )
