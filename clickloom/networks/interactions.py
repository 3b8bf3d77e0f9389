"""Feature interaction layers. ``v`` is (batch_size, num_fields, dim); pairs are ordered (1,2), (1,3), ..., (2,3), ..."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from clickloom.networks.arrays import (
    Array,
    concat,
    apply_in_chunks,
    relu,
    softmax,
    times,
)
from clickloom.networks.layers import Net

# Maximum queries per attention chunk, which keeps inference memory linear in the sequence length.
_RECEIVERS = 256


def validate_choice(option: str, value: str, *choices: str) -> None:
    """Raise ``ValueError`` if ``value`` is not one of ``choices``."""
    if value not in choices:
        raise ValueError(f"{option} must be one of {choices}, not {value!r}")


def flatten(x: Array) -> Array:
    """Flatten all axes except the batch axis."""
    return x.reshape(x.shape[0], -1)


def pair_indices(num_fields: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right field indices of every pair."""
    if num_fields < 2:
        raise ValueError("pairs need at least two fields")
    return np.triu_indices(num_fields, 1)


def field_sum(v: Array) -> Array:
    """Sum over fields using a matrix product, which is faster than summing along the middle axis."""
    return np.ones(v.shape[1]) @ v


def bi_interaction(v: Array) -> Array:
    """Sum the element-wise products of all field pairs, in time linear in the number of fields."""
    prefix_sum = v[:, 0].copy()
    products = np.zeros((len(v), v.shape[2]))
    for field in map(np.ascontiguousarray, v.swapaxes(0, 1)[1:]):
        products += field * prefix_sum
        prefix_sum += field
    return products


def pair_products(v: Array) -> Array:
    """Return the element-wise product of each field pair."""
    left, right = pair_indices(v.shape[1])
    return v.take(left, 1) * v.take(right, 1)


def inner_products(v: Array) -> Array:
    """Return the dot product of each field pair."""
    left, right = pair_indices(v.shape[1])
    return flatten(v @ v.mT.copy()).take(left * v.shape[1] + right, 1)


def bilinear(net: Net, name: str, v: Array, sharing: str = "pair") -> Array:
    """Compute ``(v_i @ M) * v_j`` for each pair, with one matrix for ``all``, per left ``field`` or per ``pair``."""
    validate_choice("sharing", sharing, "all", "field", "pair")
    _, num_fields, dim = v.shape
    left, right = pair_indices(num_fields)
    matrix_indices = {
        "all": np.zeros_like(left),
        "field": left,
        "pair": np.arange(len(left)),
    }[sharing]
    kernel = net.kernel(name, int(matrix_indices[-1]) + 1, dim * dim)
    matrices = kernel[matrix_indices].reshape(-1, dim, dim)
    return (v[:, left].swapaxes(0, 1) @ matrices).swapaxes(0, 1) * v[:, right]


def bilinear_scores(net: Net, name: str, v: Array, symmetric: bool = False) -> Array:
    """Compute ``(v_i @ M) @ v_j`` with a separate matrix per pair, processing one left field at a time."""
    _, num_fields, dim = v.shape
    left, _ = pair_indices(num_fields)
    matrices = net.kernel(name, len(left), dim * dim).reshape(-1, dim, dim).mT
    if symmetric:
        matrices = matrices + matrices.mT
    by_field = np.ascontiguousarray(v.transpose(1, 2, 0))
    scores = [
        (matrices[left == i] @ by_field[i] * by_field[i + 1 :]).sum(1)
        for i in range(num_fields - 1)
    ]
    return concat(scores, 0).T


def outer_products(net: Net, name: str, v: Array, kernel_type: str) -> Array:
    """Return one scalar per field pair, weighted by a per-pair ``matrix``, ``vector`` or ``number`` kernel."""
    validate_choice("kernel", kernel_type, "matrix", "vector", "number")
    if kernel_type == "matrix":
        return bilinear_scores(net, name, v)
    products = pair_products(v)
    return (
        products
        * net.kernel(
            name, products.shape[1], v.shape[2] if kernel_type == "vector" else 1
        )
    ).sum(2)


def cross(net: Net, name: str, x0: Array, state: Array, form: str) -> Array:
    """Apply one DCN cross layer to ``state`` in ``vector`` or ``matrix`` form. ``x0`` is the cross network's input."""
    validate_choice("form", form, "vector", "matrix")
    width = x0.shape[1]
    if form == "matrix":
        return x0 * net.dense(name, state, width) + state
    return (state @ net.kernel(name, width, 1)) * x0 + net.bias(name, width) + state


def mix_experts(expert_outputs: Sequence[Array], gate_weights: Array) -> Array:
    """Return the gate-weighted sum of the expert outputs."""
    if gate_weights.shape[1] != len(expert_outputs):
        raise ValueError(
            f"a gate of {gate_weights.shape[1]} shares cannot mix {len(expert_outputs)} experts"
        )
    mixture = expert_outputs[0] * gate_weights[:, :1]
    for index, expert_output in enumerate(expert_outputs[1:], 1):
        mixture += expert_output * gate_weights[:, index : index + 1]
    return mixture


def self_attention(
    net: Net,
    name_template: str,
    v: Array,
    num_heads: int,
    size: int,
    scaled: bool,
    mask=None,
) -> Array:
    """Apply multi-head self-attention over axis 1. ``mask`` marks valid keys; ``name_template`` names the projections."""
    batch_size, seq_len, _ = v.shape
    query, key, value = (
        net.dense(name_template.format(role), v, num_heads * size)
        .reshape(batch_size, seq_len, num_heads, size)
        .swapaxes(1, 2)
        for role in ("query", "key", "value")
    )
    query, key_mask = query * (size**-0.5 if scaled else 1), (
        None if mask is None else mask[:, None, None]
    )
    chunks = (
        slice(start, start + _RECEIVERS) for start in range(0, seq_len, _RECEIVERS)
    )
    context = concat(
        [softmax(query[:, :, chunk] @ key.mT, key_mask) @ value for chunk in chunks], 2
    )
    return context.swapaxes(1, 2).reshape(batch_size, seq_len, num_heads * size)


def field_attention(
    net: Net, name_template: str, v: Array, num_heads: int, size: int, scaled: bool
) -> Array:
    """Compute ``self_attention`` for low-dimensional embeddings without materializing queries, keys or values.

    Appending a 1 to each field absorbs the bias. Each head's score is then a bilinear form of two
    fields, and each field's output is the projection of a weighted mean of the fields.
    """
    _, num_fields, dim = v.shape

    def build_projection(name: str) -> Array:
        augmented_kernel = np.vstack(
            [net.kernel(name, dim, num_heads * size), net.bias(name, num_heads * size)],
            dtype=float,
        )
        return augmented_kernel.reshape(dim + 1, num_heads, size).swapaxes(0, 1)

    query, key, value = (
        build_projection(name_template.format(role))
        for role in ("query", "key", "value")
    )
    bilinear_forms = np.hstack(query @ key.mT) * (size**-0.5 if scaled else 1)
    value_projection = (
        value[:, :, None] * np.eye(num_heads)[:, None, :, None]
    ).reshape(-1, num_heads * size)

    def apply_attention(chunk: Array) -> Array:
        scores = (
            chunk @ times(chunk, bilinear_forms).reshape(len(chunk), -1, dim + 1).mT
        )
        scores -= scores.max(1, keepdims=True)
        weighted_sums = np.exp(scores, out=scores).mT @ chunk
        return times(
            (weighted_sums / weighted_sums[..., -1:]).reshape(
                len(chunk), num_fields, -1
            ),
            value_projection,
        )

    return apply_in_chunks(
        apply_attention,
        num_heads * num_fields * num_fields,
        concat([v, np.ones((len(v), num_fields, 1))]),
    )


def convolve(
    net: Net, name: str, x: Array, kernel_size: int, out_channels: int
) -> Array:
    """Apply a zero-padded convolution and tanh along the length axis of (batch_size, dim, length, channels)."""
    batch_size, dim, length, _ = x.shape
    window_indices = (
        np.arange(length)[:, None] + np.arange(kernel_size) - (kernel_size - 1) // 2
    ).ravel()
    in_bounds = (window_indices >= 0) & (window_indices < length)
    windows = x.take(window_indices * in_bounds, 2) * in_bounds[:, None]
    return np.tanh(
        net.dense(name, windows.reshape(batch_size, dim, length, -1), out_channels)
    )


def bridge(
    net: Net, name: str, cross_state: Array, deep_state: Array, kind: str
) -> Array:
    """Fuse the cross and deep states using ``add``, ``multiply``, ``concatenate`` or ``attend``."""
    validate_choice("bridge", kind, "add", "multiply", "concatenate", "attend")
    width = cross_state.shape[1]
    if kind == "concatenate":
        return relu(net.dense(name, concat([cross_state, deep_state]), width))
    if kind == "attend":
        cross_state, deep_state = (
            state
            * softmax(
                net.dense(
                    f"{name}{suffix}.1",
                    net.hidden(f"{name}{suffix}.0", state, width),
                    width,
                )
            )
            for suffix, state in (("_cross", cross_state), ("_deep", deep_state))
        )
    return cross_state * deep_state if kind == "multiply" else cross_state + deep_state
