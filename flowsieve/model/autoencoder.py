"""The variational autoencoder, represented as a set of named tensors.

    inputs -> enc1 -> enc_norm -> enc2 -> ReLU -> mu, log_var -> z -> dec1 -> dec_norm -> dec2 -> ReLU

A row's score is its mean squared reconstruction error plus the KL divergence of its latent distribution
from the standard normal. The row is anomalous if the score is strictly above the model's threshold.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np

from flowsieve.model.scaling import InputRanges
from flowsieve.schemas import INPUT_FIELDS

ENCODER = ("enc1", "enc_norm", "enc2")
DECODER = ("dec1", "dec_norm", "dec2")
NORM_LAYERS = ("enc_norm", "dec_norm")
NORM_EPSILON = 1e-5
LOG_VAR_LIMIT = 20.0

Shapes = dict[str, tuple[int, ...]]


@dataclass(frozen=True)
class Sizes:
    hidden: int = 20
    latent: int = 1

    @property
    def linear_layers(self) -> dict[str, tuple[int, int]]:
        """The ``(out_features, in_features)`` shape of each linear layer."""
        return {
            "enc1": (self.hidden, len(INPUT_FIELDS)),
            "enc2": (self.hidden, self.hidden),
            "mu": (self.latent, self.hidden),
            "log_var": (self.latent, self.hidden),
            "dec1": (self.hidden, self.latent),
            "dec2": (len(INPUT_FIELDS), self.hidden),
        }

    @property
    def parameter_shapes(self) -> Shapes:
        weight_shapes = self.linear_layers | dict.fromkeys(NORM_LAYERS, (self.hidden,))
        shapes = {}
        for layer, shape in weight_shapes.items():
            shapes[f"{layer}.weight"], shapes[f"{layer}.bias"] = shape, shape[:1]
        return shapes

    @property
    def statistic_shapes(self) -> Shapes:
        return {
            f"{layer}.running_{moment}": (self.hidden,)
            for layer in NORM_LAYERS
            for moment in ("mean", "var")
        }

    @property
    def parameter_count(self) -> int:
        return sum(map(math.prod, self.parameter_shapes.values()))


@dataclass(frozen=True, eq=False)
class Autoencoder:
    """Model weights and batch norm running statistics, with an optional ``threshold`` and input scaling ranges."""

    tensors: dict[str, np.ndarray]

    def __post_init__(self):
        if np.ndim(self.tensors.get("mu.weight")) != 2:
            raise ValueError("the model lacks the matrix mu.weight")
        for name, shape in (
            self.sizes.parameter_shapes | self.sizes.statistic_shapes
        ).items():
            if (
                np.shape(self.tensors.get(name)) != shape
                or not np.isfinite(self.tensors[name]).all()
            ):
                raise ValueError(
                    f"the model needs a finite tensor {name} of shape {shape}"
                )

    @classmethod
    def random(cls, sizes: Sizes, seed: int) -> Autoencoder:
        """Initialize linear layers uniformly within ``+/- 1 / sqrt(fan_in)`` and batch norm layers to the identity."""
        rng = np.random.default_rng(seed)
        tensors = {}
        for layer, (fan_out, fan_in) in sizes.linear_layers.items():
            params = rng.uniform(-1, 1, (fan_out, fan_in + 1)) / math.sqrt(fan_in)
            tensors[f"{layer}.weight"], tensors[f"{layer}.bias"] = (
                params[:, :-1],
                params[:, -1],
            )
        for layer in NORM_LAYERS:
            for suffix, value in {
                "weight": 1.0,
                "bias": 0.0,
                "running_mean": 0.0,
                "running_var": 1.0,
            }.items():
                tensors[f"{layer}.{suffix}"] = np.full(sizes.hidden, value)
        return cls(tensors)

    @property
    def sizes(self) -> Sizes:
        latent, hidden = self.tensors["mu.weight"].shape
        return Sizes(hidden, latent)

    @property
    def threshold(self) -> float:
        return float(self.tensors["threshold"][0])

    @property
    def ranges(self) -> InputRanges | None:
        return (
            InputRanges.from_tensors(self.tensors)
            if "input.low" in self.tensors
            else None
        )

    def fingerprint(self) -> str:
        """Return a SHA-256 hash that identifies the model by its tensor values."""
        return hashlib.sha256(
            b"".join(self.tensors[name].tobytes() for name in sorted(self.tensors))
        ).hexdigest()

    def updated(self, tensors: dict[str, np.ndarray]) -> Autoencoder:
        return Autoencoder(self.tensors | tensors)

    def with_threshold(self, threshold: float) -> Autoencoder:
        return self.updated({"threshold": np.array([threshold])})

    def fold(self, *layers: str) -> np.ndarray:
        """Fuse consecutive layers into one matrix with the bias as its last column, using the running statistics."""
        matrix, bias = self._affine(layers[0])
        for layer in layers[1:]:
            next_matrix, next_bias = self._affine(layer)
            matrix = next_matrix @ matrix
            bias = next_matrix @ bias + next_bias
        return np.column_stack([matrix, bias])

    def _affine(self, layer: str) -> tuple[np.ndarray, np.ndarray]:
        weight = self.tensors[f"{layer}.weight"]
        bias = self.tensors[f"{layer}.bias"]
        if layer not in NORM_LAYERS:
            return weight, bias
        scale = weight / np.sqrt(self.tensors[f"{layer}.running_var"] + NORM_EPSILON)
        return np.diag(scale), bias - scale * self.tensors[f"{layer}.running_mean"]
