"""Analytic backward passes for the trainable model families.

Each gradient is the derivative of the summed batch loss with respect to an array, and has that array's
shape. A family's backward function takes ``error``, the gradient w.r.t. its ``logit`` (or ``pred`` if it
has no logit); multi-task families take one per task. Remaining arguments are the forward pass options.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np

from clickloom.networks import interactions as ix
from clickloom.networks import multitask
from clickloom.networks.arrays import Array, concat, relu, sigmoid, softmax, span, times
from clickloom.networks.inputs import Inputs
from clickloom.networks.layers import Net
from clickloom.networks.tabular import Outputs

# The derivative of each activation, in terms of its output.
_DERIVATIVES = {
    "relu": lambda y: y > 0,
    "sigmoid": lambda y: y * (1 - y),
    "tanh": lambda y: 1 - y * y,
    "linear": lambda y: 1.0,
}


def _accumulate(totals: dict, key, grad: Array) -> None:
    """Add ``grad`` to ``totals[key]`` in place. The first gradient is not copied, so callers must not reuse it."""
    if key in totals:
        totals[key] += grad
    else:
        totals[key] = grad


class Gradients:
    """Gradients for one batch w.r.t. parameters (``layers``), field ``rows`` and sequence rows (``lists``)."""

    def __init__(self, net: Net, x: Inputs, outputs: Outputs):
        self.net, self.x, self.outputs = net, x, outputs
        self.layers = {}
        self.rows = np.zeros(x.rows.shape)
        self.lists = {
            name: np.zeros_like(sequence.rows) for name, sequence in x.lists.items()
        }

    def kernel(self, name: str) -> Array:
        """Return the current kernel of a layer."""
        return self.net.layers[self.net.key(name, "kernel")]

    def add_layer(self, name: str, param_type: str, grad: Array) -> None:
        """Accumulate the gradient w.r.t. a kernel or bias."""
        _accumulate(self.layers, self.net.key(name, param_type), grad)

    def add_fields(
        self, grad: Array, field_indices: Sequence[int] | slice = slice(None)
    ) -> None:
        """Accumulate the gradient w.r.t. ``x.fields``, or the subset given by ``field_indices``."""
        self.rows[:, span(self.x.deep[field_indices]), 1 : 1 + grad.shape[2]] += grad

    def add_vector(self, grad: Array, names: Sequence[str] | None = None) -> Array:
        """Accumulate the leading columns of ``grad``, which correspond to ``x.vector(names)``, and return the rest."""
        field_indices, flat_indices, (batch_size, _, width) = (
            self.x.places(names),
            self.x.cells(names),
            self.rows.shape,
        )
        if len(flat_indices) == len(field_indices) * (width - 1):
            self.rows[:, span(field_indices), 1:] += grad[
                :, : len(flat_indices)
            ].reshape(batch_size, len(field_indices), width - 1)
        else:
            self.rows.reshape(batch_size, -1)[:, flat_indices] += grad[
                :, : len(flat_indices)
            ]
        return grad[:, len(flat_indices) :]

    def dense(self, name: str, inputs: Array, grad: Array) -> Array:
        """Accumulate the parameter gradients of ``inputs @ kernel + bias`` and return the input gradient."""
        flat_grad = grad.reshape(-1, grad.shape[-1])
        self.add_layer(name, "kernel", inputs.reshape(len(flat_grad), -1).T @ flat_grad)
        self.add_layer(name, "bias", np.ones(len(flat_grad)) @ flat_grad)
        return times(grad, self.kernel(name).T)

    def stack(self, name: str, grad: Array, activation: str | None = None) -> Array:
        """Backpropagate through a stack of hidden layers and return the input gradient. Overwrites ``grad``."""
        states = self.net.stacks[name]
        derivative = _DERIVATIVES[activation or self.net.activation]
        for level in reversed(range(len(states) - 1)):
            grad *= derivative(states[level + 1])
            grad = self.dense(f"{name}.{level}", states[level], grad)
        return grad

    def read_out(
        self,
        error: Array,
        stack: str = "dnn",
        head: str = "head",
        activation: str | None = None,
    ) -> Array:
        """Backpropagate through a single-output head and its hidden stack, and return the input gradient."""
        return self.stack(
            stack,
            self.dense(head, self.net.stacks[stack][-1], error[..., None]),
            activation,
        )


def _softmax_backward(probs: Array, grad: Array) -> Array:
    """Return the gradient w.r.t. the softmax logits, given the gradient w.r.t. its output ``probs``."""
    return probs * (grad - (probs * grad).sum(-1, keepdims=True))


def _sum_other_fields(v: Array) -> Array:
    """Sum all other fields for each field. This is the derivative of the summed pairwise products."""
    return np.ones((1, v.shape[1])) @ v - v


def _pair_index_matrix(num_fields: int) -> Array:
    """Return a symmetric matrix mapping two fields to their pair index, with -1 on the diagonal."""
    left, right = ix.pair_indices(num_fields)
    indices = np.full((num_fields, num_fields), -1)
    indices[left, right] = indices[right, left] = np.arange(len(left))
    return indices


def _pair_products_backward(v: Array, grad: Array) -> Array:
    """Return the gradient w.r.t. the fields, given the gradient w.r.t. their pairwise element-wise products."""
    left, right = ix.pair_indices(v.shape[1])
    one_hot = np.eye(v.shape[1])
    return one_hot[:, left] @ (v.take(right, 1) * grad) + one_hot[:, right] @ (
        v.take(left, 1) * grad
    )


def _cross_and_deep_backward(g: Gradients, cross_output: Array, error: Array) -> Array:
    """Backpropagate through the head and optional DNN branch, and return the gradient w.r.t. ``cross_output``."""
    hidden = g.net.stacks.get("dnn", [])[-1:]
    grad = g.dense("head", concat([cross_output, *hidden]), error[:, None])
    if hidden:
        g.add_vector(g.stack("dnn", grad[:, cross_output.shape[1] :]))
    return grad[:, : cross_output.shape[1]]


def _pairwise_backward(g: Gradients, error: Array, groups) -> None:
    for field_indices in g.x.members(groups):
        g.add_fields(
            error[:, None, None]
            * _sum_other_fields(g.x.fields[:, span(field_indices)]),
            field_indices,
        )


def linear_term_backward(g: Gradients, error: Array, layer: str) -> None:
    """Backpropagate through the linear term most families add to their logit: category weights and a dense ``layer``."""
    grad = error[:, None] * g.x.is_linear
    grad[:, g.x.deep] *= g.outputs.get("factors", 1.0)
    g.rows[:, :, 0] += grad
    if g.x.linear_numbers.shape[1]:
        g.dense(layer, g.x.linear_numbers, error[:, None])


def _linear_backward(g: Gradients, error: Array) -> None:
    if not g.x.linear_numbers.shape[1]:
        g.add_layer("global", "bias", error.sum(keepdims=True))


def _fm_backward(g: Gradients, error: Array, groups=None) -> None:
    _linear_backward(g, error)
    _pairwise_backward(g, error, groups)


def _wide_deep_backward(g: Gradients, error: Array, **_) -> None:
    g.add_vector(g.read_out(error))


def _deepfm_backward(g: Gradients, error: Array, groups=None, **_) -> None:
    _wide_deep_backward(g, error)
    _pairwise_backward(g, error, groups)


def _nfm_backward(g: Gradients, error: Array, **_) -> None:
    g.add_fields(
        g.read_out(error)[:, None, : g.x.fields.shape[2]]
        * _sum_other_fields(g.x.fields)
    )


def _afm_backward(g: Gradients, error: Array, units=8, groups=None) -> None:
    for index, field_indices in enumerate(g.x.members(groups)):
        suffix = index or ""
        v = g.x.fields[:, span(field_indices)]
        products = ix.pair_products(v)
        hidden = relu(g.net.dense(f"attend{suffix}", products, units))
        weights = softmax(g.net.score(f"score{suffix}", hidden))
        grad_pooled = g.dense(
            f"head{suffix}", weights[:, None] @ products, error[:, None, None]
        )
        grad_hidden = g.dense(
            f"score{suffix}",
            hidden,
            _softmax_backward(weights, (products @ grad_pooled.mT)[..., 0])[..., None],
        )
        grad_hidden *= hidden > 0
        grad_products = g.dense(f"attend{suffix}", products, grad_hidden)
        grad_products += weights[..., None] * grad_pooled
        g.add_fields(_pair_products_backward(v, grad_products), field_indices)


def _dcn_backward(g: Gradients, error: Array, depth=2, form="vector", **_) -> None:
    if not depth:
        return _wide_deep_backward(g, error)
    x0, states = g.x.joined, [g.x.joined]
    for level in range(depth):
        states.append(ix.cross(g.net, f"cross{level}", x0, states[-1], form))
    grad = _cross_and_deep_backward(g, states[-1], error)
    for level in reversed(range(depth)):
        name, state = f"cross{level}", states[level]
        if form == "matrix":
            g.add_vector(grad * g.net.dense(name, state, state.shape[1]))
            grad = grad + g.dense(name, state, grad * x0)
        else:
            grad_projection = (grad * x0).sum(1, keepdims=True)
            g.add_layer(name, "kernel", state.T @ grad_projection)
            g.add_layer(name, "bias", grad.sum(0))
            g.add_vector(grad * (state @ g.kernel(name)))
            grad = grad + grad_projection * g.kernel(name).T
    g.add_vector(grad)


def _fwfm_backward(g: Gradients, error: Array, groups=None, **_) -> None:
    if "dnn" in g.net.stacks:
        _wide_deep_backward(g, error)
    for index, field_indices in enumerate(g.x.members(groups)):
        name = f"strength{index or ''}"
        v = g.x.fields[:, span(field_indices)]
        scaled_fields = v * error[:, None, None]
        pair_weights = np.triu(g.kernel(name), 1)
        g.add_layer(
            name, "kernel", np.triu(np.tensordot(scaled_fields, v, ((0, 2), (0, 2))), 1)
        )
        g.add_fields((pair_weights + pair_weights.T) @ scaled_fields, field_indices)


def _pnn_backward(g: Gradients, error: Array, inner=True, outer=None, **_) -> None:
    if outer:
        raise ValueError(
            "a product network with outer products can be scored, but not trained"
        )
    grad_remaining = g.add_vector(g.read_out(error))
    if inner:
        pair_indices = _pair_index_matrix(g.x.fields.shape[1])
        g.add_fields(
            (grad_remaining.take(pair_indices, 1) * (pair_indices >= 0)) @ g.x.fields
        )


def _ifm_backward(g: Gradients, error: Array, **_) -> None:
    v, factors = g.x.fields, g.outputs["factors"]
    grad_scaled = error[:, None, None] * _sum_other_fields(v * factors[..., None])
    g.add_fields(grad_scaled * factors[..., None])
    grad_factors = (grad_scaled * v).sum(2) + error[:, None] * (
        g.x.rows[:, :, 0] * g.x.is_linear
    )[:, g.x.deep]
    grad_scores = _softmax_backward(factors / v.shape[1], grad_factors * v.shape[1])
    g.add_vector(
        g.stack("dnn", g.dense("factor", g.net.stacks["dnn"][-1], grad_scores))
    )


def _flen_backward(g: Gradients, error: Array, **_) -> None:
    grad = _cross_and_deep_backward(g, g.outputs["field_interaction"], error)
    indices_by_group = g.x.members()
    groups = g.x.groups()
    sums = list(map(ix.field_sum, groups))
    grad_sums = np.zeros((len(groups), *grad.shape))
    grad_weights = []
    if pairs := list(combinations(range(len(groups)), 2)):
        g.add_layer(
            "between",
            "kernel",
            np.array([[(grad * sums[a] * sums[b]).sum()] for a, b in pairs]),
        )
        g.add_layer("between", "bias", grad.sum(0))
        for (a, b), (weight,) in zip(pairs, g.kernel("between")):
            grad_sums[a] += weight * grad * sums[b]
            grad_sums[b] += weight * grad * sums[a]
    for field_indices, v, group_sum, grad_sum, (weight,) in zip(
        indices_by_group, groups, sums, grad_sums, g.kernel("within")
    ):
        grad_fields = group_sum[:, None] - v
        grad_fields *= grad[:, None]
        grad_weights.append([np.vecdot(ix.flatten(grad_fields), ix.flatten(v)).sum()])
        grad_fields *= 2 * weight
        grad_fields += grad_sum[:, None]
        g.add_fields(grad_fields, field_indices)
    g.add_layer("within", "kernel", np.array(grad_weights))
    g.add_layer("within", "bias", grad.sum(0))


def _onn_backward(g: Gradients, error: Array, normalize=False, **_) -> None:
    batch_size, num_fields, _ = g.x.fields.shape
    left, right = ix.pair_indices(num_fields)
    embeddings = g.x.fields.reshape(batch_size, num_fields * (num_fields - 1), -1)
    left_indices = left * (num_fields - 1) + right - 1
    right_indices = right * (num_fields - 1) + left
    grad = g.read_out(error)[:, : len(left) * embeddings.shape[2]]
    if normalize:
        grad = g.dense(
            "norm",
            ix.flatten(
                embeddings.take(left_indices, 1) * embeddings.take(right_indices, 1)
            ),
            grad,
        )
    # Each field-aware embedding is in exactly one pair, so its gradient is the pair's gradient times the other embedding.
    order = np.argsort(np.append(left_indices, right_indices))
    grad_embeddings = embeddings.take(np.append(right_indices, left_indices)[order], 1)
    grad_embeddings *= grad.reshape(batch_size, len(left), -1).take(
        order % len(left), 1
    )
    g.add_fields(grad_embeddings.reshape(g.x.fields.shape))


def _region_mixture_backward(
    g: Gradients,
    error: Array,
    binary: bool,
    region_groups=None,
    learner_groups=None,
    **_,
) -> None:
    region_probs = g.outputs["region_scores"]
    learner_scores = g.outputs["learner_scores"]
    if g.x.is_linear.any():
        bias = sigmoid(g.x.linear_sum())
        g.rows[:, :, 0] += (error * g.outputs["pred"] * (1 - bias))[
            :, None
        ] * g.x.is_linear
        error = error * bias
    grad_regions = _softmax_backward(region_probs, error[:, None] * learner_scores)
    grad_learners = (
        error[:, None]
        * region_probs
        * (learner_scores * (1 - learner_scores) if binary else 1)
    )
    branch_grads = [grad_regions, grad_learners]
    field_mask = np.zeros((g.x.fields.shape[1], 2))
    for branch, (name, groups) in enumerate(
        (("regions", region_groups), ("learners", learner_groups))
    ):
        field_mask[sum(g.x.members(groups), []), branch] = 1
        if g.x.dense.shape[1]:
            g.add_layer(name, "kernel", g.x.dense.T @ branch_grads[branch])
    # Scatter both branch gradients to the weights of their input fields with a single matrix multiplication.
    scatter_matrix = np.zeros((g.x.fields.shape[2], g.rows[0].size))
    scatter_matrix[:, g.x.cells()] = np.tile(
        np.eye(len(scatter_matrix)), len(field_mask)
    ) * field_mask.repeat(region_probs.shape[1])
    g.rows += (concat(branch_grads) @ scatter_matrix).reshape(g.rows.shape)


def _din_backward(g: Gradients, error: Array, history, normalize=False, **_) -> None:
    sequence_names = [f"hist_{name}" for name in history]
    query, (keys, mask), weights = (
        g.x.vector(history)[:, None],
        g.x.sequence(sequence_names),
        g.outputs["scores"][0],
    )
    grad_pooled = g.add_vector(g.read_out(error))[:, None, : keys.shape[2]]
    grad_weights = (keys * grad_pooled).sum(2) * mask
    grad_attention_input = g.read_out(
        _softmax_backward(weights, grad_weights) if normalize else grad_weights,
        "attend",
        "score",
        "sigmoid",
    )
    grad_query, grad_key_input, grad_difference, grad_product = np.split(
        grad_attention_input, 4, 2
    )
    g.add_vector((grad_query + grad_difference + grad_product * keys).sum(1), history)
    grad_keys = (
        weights[..., None] * grad_pooled
        + grad_key_input
        - grad_difference
        + grad_product * query
    )
    for name, grad in zip(
        sequence_names,
        np.split(grad_keys, np.cumsum([g.x.dims[name] for name in sequence_names]), 2),
    ):
        g.lists[name][:, :, 1 : 1 + grad.shape[2]] += grad


def _tower_backward(g: Gradients, task: str, error: Array) -> Array:
    return g.read_out(error, f"tower_{task}", f"head_{task}")


def _gate_backward(
    g: Gradients, gate: str, experts: Sequence[str], grad: Array, expert_grads: dict
) -> Array:
    """Backpropagate through a gated expert mixture, updating ``expert_grads`` and returning the gate's input gradient."""
    hidden = g.net.stacks[f"{gate}_hidden"][-1]
    weights = softmax(g.net.dense(gate, hidden, len(experts)))
    for expert, weight in zip(experts, weights.T):
        _accumulate(expert_grads, expert, grad * weight[:, None])
    grad_weights = np.stack(
        [np.vecdot(grad, g.net.stacks[expert][-1]) for expert in experts], 1
    )
    return g.stack(
        f"{gate}_hidden",
        g.dense(gate, hidden, _softmax_backward(weights, grad_weights)),
    )


def _shared_bottom_backward(g: Gradients, *errors: Array, tasks, **_) -> None:
    g.add_vector(
        g.stack(
            "bottom",
            sum(_tower_backward(g, task, error) for task, error in zip(tasks, errors)),
        )
    )


def _esmm_backward(g: Gradients, first: Array, both: Array, tasks, **_) -> None:
    ctr = g.outputs[f"pred_{tasks[0]}"]
    cvr = g.outputs["pred_cvr"]
    g.add_vector(_tower_backward(g, tasks[0], (first + both * cvr) * ctr * (1 - ctr)))
    g.add_vector(_tower_backward(g, "cvr", both * ctr * cvr * (1 - cvr)))


def _mmoe_backward(g: Gradients, *errors: Array, tasks, experts=3, **_) -> None:
    names = [f"expert{index}" for index in range(experts)]
    expert_grads = {}
    for task, error in zip(tasks, errors):
        g.add_vector(
            _gate_backward(
                g, f"gate_{task}", names, _tower_backward(g, task, error), expert_grads
            )
        )
    g.add_vector(sum(g.stack(name, expert_grads[name]) for name in names))


def _ple_backward(
    g: Gradients, *errors: Array, tasks, levels=2, own=1, common=1, **_
) -> None:
    state_grads = {
        task: _tower_backward(g, task, error) for task, error in zip(tasks, errors)
    }
    for level, (branch_experts, gate_experts) in reversed(
        list(enumerate(multitask.iter_expert_levels(tasks, levels, own, common)))
    ):
        expert_grads, input_grads = {}, {}
        for branch, names in gate_experts.items():
            _accumulate(
                input_grads,
                branch,
                _gate_backward(
                    g, f"gate{level}_{branch}", names, state_grads[branch], expert_grads
                ),
            )
        for branch, names in branch_experts.items():
            for name in names:
                _accumulate(input_grads, branch, g.stack(name, expert_grads[name]))
        state_grads = input_grads
    g.add_vector(sum(state_grads.values()))


BACKWARD_FUNCTIONS = {
    "linear": _linear_backward,
    "fm": _fm_backward,
    "afm": _afm_backward,
    "region_mixture": _region_mixture_backward,
    "mlp": _wide_deep_backward,
    "wdl": _wide_deep_backward,
    "fnn": _wide_deep_backward,
    "deepfm": _deepfm_backward,
    "nfm": _nfm_backward,
    "pnn": _pnn_backward,
    "dcn": _dcn_backward,
    "fwfm": _fwfm_backward,
    "ifm": _ifm_backward,
    "flen": _flen_backward,
    "onn": _onn_backward,
    "din": _din_backward,
    "shared_bottom": _shared_bottom_backward,
    "esmm": _esmm_backward,
    "mmoe": _mmoe_backward,
    "ple": _ple_backward,
}
