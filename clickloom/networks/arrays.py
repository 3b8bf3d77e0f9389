"""Array operations shared across model families."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

Array = np.ndarray

# Number of elements per chunk, chosen so that intermediate arrays fit in the CPU cache.
_CHUNK_ELEMENTS = 1 << 17


def times(x: Array, matrix: Array) -> Array:
    """Multiply every vector along the last axis by ``matrix`` in a single BLAS call."""
    return np.dot(x.reshape(-1, x.shape[-1]), matrix).reshape(
        *x.shape[:-1], matrix.shape[1]
    )


def concat(arrays: Sequence[Array], axis: int = -1) -> Array:
    """Concatenate arrays along ``axis``."""
    return arrays[0] if len(arrays) == 1 else np.concatenate(arrays, axis)


def apply_in_chunks(
    func: Callable[..., Array], elements_per_example: int, *arrays: Array
) -> Array:
    """Apply ``func`` to chunks of examples, sized by the number of intermediate elements it needs per example."""
    chunk_size = max(_CHUNK_ELEMENTS // elements_per_example, 1)
    return concat(
        [
            func(*(x[i : i + chunk_size] for x in arrays))
            for i in range(0, len(arrays[0]), chunk_size)
        ],
        0,
    )


def span(indices: Sequence[int]) -> slice | Sequence[int]:
    """Convert consecutive indices to a slice to avoid a copy; otherwise return them unchanged."""
    is_consecutive = len(indices) and (np.diff(indices) == 1).all()
    return slice(indices[0], indices[-1] + 1) if is_consecutive else indices


def relu(x: Array, out: Array | None = None) -> Array:
    """Compute ``max(0, x)``. NumPy compares against a row of zeros twice as fast as against a scalar."""
    return np.maximum(x, np.zeros(x.shape[-1:], x.dtype), out=out)


def sigmoid(x: Array, out: Array | None = None) -> Array:
    """Convert logits to probabilities."""
    with np.errstate(over="ignore"):
        exp_neg_x = np.exp(np.negative(x, out=out), out=out)
    return np.divide(1, np.add(exp_neg_x, 1, out=out), out=out)


def softmax(x: Array, mask: Array | None = None) -> Array:
    """Compute softmax along the last axis. Masked-out entries are 0, even in a fully masked row."""
    scores = x if mask is None else np.where(mask, x, -np.inf)
    limits = np.finfo(scores.dtype)
    probs = scores - scores.max(-1, keepdims=True, initial=limits.min)
    np.exp(probs, out=probs)
    probs /= np.maximum(probs.sum(-1, keepdims=True), limits.tiny)
    return probs
