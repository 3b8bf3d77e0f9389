"""Named model layers, with parameter shapes validated during the forward pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import count, takewhile

import numpy as np

from clickloom.networks.arrays import Array, relu, sigmoid, times

# Model parameters keyed by (layer name, "kernel" or "bias").
Layers = dict[tuple[str, str], np.ndarray]

ACTIVATIONS = {
    "relu": relu,
    "sigmoid": sigmoid,
    "tanh": np.tanh,
    "linear": lambda x, out=None: x,
}


@dataclass
class Net:
    """Parameter store and layer operations for a model's forward pass.

    Names without a slash are prefixed with ``scope``. A missing layer raises an error unless
    ``create``, a random generator, is provided to initialize it. ``stacks`` caches the input and
    per-layer outputs of every stack that has been applied.
    """

    layers: Layers
    scope: str
    activation: str = "relu"
    create: np.random.Generator | None = None
    used: Layers = field(default_factory=dict)
    stacks: dict[str, list[Array]] = field(default_factory=dict)

    def key(self, name: str, param_type: str) -> tuple[str, str]:
        """Return the key of a layer's kernel or bias in ``layers``."""
        return (name if "/" in name else f"{self.scope}/{name}", param_type)

    def _array(
        self,
        name: str,
        param_type: str,
        shape: tuple[int, ...],
        fill_value: float | None,
    ) -> Array:
        key = self.key(name, param_type)
        if key not in self.layers:
            if self.create is None:
                raise ValueError(f"the model lacks layer {key[0]}")
            stddev = (2 / shape[0]) ** 0.5
            self.layers[key] = (
                self.create.normal(0, stddev, shape)
                if fill_value is None
                else np.full(shape, fill_value, float)
            )
        param = self.used[key] = self.layers[key]
        if param.shape != shape:
            raise ValueError(
                f"the {param_type} of layer {key[0]} has shape {param.shape}, but {shape} is needed"
            )
        return param

    def kernel(
        self,
        name: str,
        num_rows: int,
        num_columns: int,
        fill_value: float | None = None,
    ) -> Array:
        """Return a layer's kernel. New kernels use He normal initialization unless ``fill_value`` is given."""
        return self._array(name, "kernel", (num_rows, num_columns), fill_value)

    def bias(self, name: str, length: int, fill_value: float = 0.0) -> Array:
        """Return a layer's bias."""
        return self._array(name, "bias", (length,), fill_value)

    def affine(
        self, name: str, x: Array, units: int, start: float | None = None
    ) -> Array:
        """Compute ``x @ kernel + bias`` with exactly ``units`` outputs.

        A new layer is initialized randomly, or to output the constant ``start`` if given.
        """
        kernel = self.kernel(name, x.shape[-1], units, None if start is None else 0.0)
        result = times(x, kernel)
        result += self.bias(name, units, start or 0.0)
        return result

    def dense(
        self, name: str, x: Array, units: int, start: float | None = None
    ) -> Array:
        """Apply ``affine``, using the saved layer's output size instead of ``units`` if the layer exists."""
        saved_kernel = self.layers.get(self.key(name, "kernel"))
        return self.affine(
            name, x, units if saved_kernel is None else saved_kernel.shape[1], start
        )

    def score(self, name: str, x: Array, start: float | None = None) -> Array:
        """Apply a single-output layer, returning one scalar per input vector."""
        return self.affine(name, x, 1, start)[..., 0]

    def hidden(
        self, name: str, x: Array, units: int, activation: str | None = None
    ) -> Array:
        """Apply a dense layer followed by ``activation``, which defaults to the model's."""
        result = self.dense(name, x, units)
        return ACTIVATIONS[activation or self.activation](result, out=result)

    def stack(
        self, name: str, x: Array, units: Sequence[int], activation: str | None = None
    ) -> Array:
        """Apply hidden layers ``name.0``, ``name.1``, ... in order. A saved stack's depth and sizes override ``units``."""
        kernels = (
            self.layers.get(self.key(f"{name}.{level}", "kernel")) for level in count()
        )
        saved_units = [
            kernel.shape[1]
            for kernel in takewhile(lambda kernel: kernel is not None, kernels)
        ]
        states = self.stacks[name] = [x]
        for level, size in enumerate(saved_units or units):
            states.append(self.hidden(f"{name}.{level}", states[-1], size, activation))
        return states[-1]
