"""Model families for user behaviour sequences.

``history`` names the candidate item's features; the matching sequence features are ``hist_<name>``.
Outputs returned as ``(values, mask)`` have one entry per non-padding position.
"""

from __future__ import annotations

import numpy as np

from clickloom.networks import interactions as ix
from clickloom.networks.arrays import Array, concat, relu, sigmoid, softmax
from clickloom.networks.inputs import Inputs
from clickloom.networks.layers import Net
from clickloom.networks.tabular import DEFAULT_HIDDEN_UNITS, Outputs, deep


def _history(x: Inputs, history) -> tuple[Array, Array]:
    return x.sequence([f"hist_{name}" for name in history])


def _attention_scores(
    net: Net, name_template: str, query: Array, keys: Array, units=(64, 16)
) -> Array:
    """Score each position's relevance to the candidate. ``name_template`` names the MLP and its output layer."""
    query = np.broadcast_to(query[:, None], keys.shape)
    hidden = net.stack(
        name_template.format("attend"),
        concat([query, keys, query - keys, query * keys]),
        units,
        "sigmoid",
    )
    # Initialize to a constant: random scores summed over a long history would dominate the other inputs.
    return net.score(name_template.format("score"), hidden, start=0.1)


def _weighted_sum(weights: Array, values: Array) -> Array:
    return (weights[:, None] @ values)[:, 0]


def _output_head(net: Net, x: Inputs, history_vector: Array, hidden) -> Array:
    return deep(net, concat([x.flat, history_vector, x.dense]), hidden)


def attention_pooling(
    net: Net, x: Inputs, history, attention=(80, 40), normalize=False
) -> Outputs:
    """Pool the history, weighting each position by its relevance to the candidate."""
    keys, mask = _history(x, history)
    scores = _attention_scores(net, "{}", x.vector(history), keys, attention)
    weights = softmax(scores, mask) if normalize else scores * mask
    return {"scores": (weights, mask), "pooled": _weighted_sum(weights, keys)}


def din(
    net: Net, x: Inputs, history, hidden=DEFAULT_HIDDEN_UNITS, **pooling
) -> Outputs:
    """Deep interest network: apply a DNN to the fields and the attention-pooled history."""
    attention_outputs = attention_pooling(net, x, history, **pooling)
    return {
        **attention_outputs,
        "logit": _output_head(net, x, attention_outputs["pooled"], hidden),
    }


def _add_positional_encoding(sequence: Array) -> Array:
    _, seq_len, dim = sequence.shape
    dim_indices = np.arange(dim)
    angles = np.arange(seq_len)[:, None] / 10000 ** (2 * (dim_indices // 2) / dim)
    return (
        sequence + np.where(dim_indices % 2, np.cos(angles), np.sin(angles)) * dim**0.5
    )


def _feed_forward(net: Net, scope: str, inputs: Array) -> Array:
    dim = inputs.shape[-1]
    return inputs + net.affine(
        f"{scope}/narrow", relu(net.dense(f"{scope}/widen", inputs, 4 * dim)), dim
    )


def _layer_norm(net: Net, scope: str, inputs: Array) -> Array:
    standardized = (inputs - inputs.mean(2, keepdims=True)) / np.sqrt(
        inputs.var(2, keepdims=True) + 1e-9
    )
    return net.affine(f"{scope}/norm", standardized, inputs.shape[2])


def transformer(net: Net, x: Inputs, history, heads=4, depth=1) -> Outputs:
    """Encode the history with positional encoding, self-attention and feed-forward layers."""
    sequence, mask = _history(x, history)
    dim = sequence.shape[2]
    if dim % heads:
        raise ValueError(f"slots of {dim} numbers cannot be cut into {heads} heads")
    for level in range(depth):
        scope = f"encoder{level or ''}"
        block_input = _add_positional_encoding(sequence)
        context = ix.self_attention(
            net, scope + "/{}", block_input, heads, dim // heads, True, mask
        )
        sequence = _layer_norm(
            net,
            scope,
            _feed_forward(net, scope, _layer_norm(net, scope, block_input + context)),
        )
    return {"encoded": (sequence, mask)}


def bst(
    net: Net, x: Inputs, history, hidden=DEFAULT_HIDDEN_UNITS, **encoding
) -> Outputs:
    """Behaviour sequence transformer: encode the history, then attention-pool it with the candidate as the query."""
    encoded, mask = transformer(net, x, history, **encoding)["encoded"]
    weights = softmax(_attention_scores(net, "{}", x.vector(history), encoded), mask)
    return {"logit": _output_head(net, x, _weighted_sum(weights, encoded), hidden)}


def _gru_states(
    net: Net, scope: str, sequence: Array, mask: Array, attention: Array
) -> Array:
    """Return the GRU hidden state after each time step. Padding steps leave the state unchanged."""
    dim = sequence.shape[2]
    state = np.zeros_like(sequence[:, 0])
    states = np.empty_like(sequence)
    for t in range(sequence.shape[1]):
        gate_input = concat([sequence[:, t], state])
        reset_gate = sigmoid(net.affine(f"{scope}/reset", gate_input, dim))
        update_gate = sigmoid(net.affine(f"{scope}/update", gate_input, dim)) * (
            1 - attention[:, t, None]
        )
        candidate_state = np.tanh(
            net.affine(
                f"{scope}/fresh", concat([sequence[:, t], reset_gate * state]), dim
            )
        )
        state = states[:, t] = (
            state + (1 - update_gate) * (candidate_state - state) * mask[:, t, None]
        )
    return states


def interest_evolution(net: Net, x: Inputs, history) -> Outputs:
    """Return the final states of the interest extractor GRU and the attention-gated interest evolution GRU."""
    sequence, mask = _history(x, history)
    states = _gru_states(net, "extract", sequence, mask, np.zeros(mask.shape))
    attention = softmax(
        _attention_scores(net, "evolve/{}", x.vector(history), states), mask
    )
    return {
        "extracted": states[:, -1],
        "evolved": _gru_states(net, "evolve", states, mask, attention)[:, -1],
    }


def dien(net: Net, x: Inputs, history, hidden=DEFAULT_HIDDEN_UNITS) -> Outputs:
    """Deep interest evolution network: apply a DNN to the fields and the evolved interest."""
    return {
        "logit": _output_head(
            net, x, interest_evolution(net, x, history)["evolved"], hidden
        )
    }


def session_interests(
    net: Net, x: Inputs, history, sessions: int, session_length: int
) -> Outputs:
    """Compute one vector per session using self-attention with one head per dimension and a masked diagonal.

    The history lists hold concatenated sessions, each padded with nulls. The dense features ``session_sizes``
    and ``session_ranks`` give each session's click count and its rank among the latest ``sessions``.
    """
    sizes = x.column("session_sizes")
    ranks = x.column("session_ranks").astype(int)
    sequence, _ = _history(x, history)
    dim = sequence.shape[2]
    position_bias = net.bias("session/rank", sessions)[ranks, None] + net.bias(
        "session/slot", session_length
    )
    encoded = (
        sequence.reshape(*position_bias.shape, dim)
        + position_bias[..., None]
        + net.bias("session/component", dim)
    )

    session_mask = sizes > 0
    click_mask = np.arange(session_length) < sizes[session_mask, None]
    query, key, value = (
        net.affine(f"within/{role}", encoded[session_mask], dim).mT
        for role in ("query", "key", "value")
    )
    weights = softmax(
        query[..., None] * key[:, :, None],
        click_mask[:, None, None] & ~np.eye(session_length, dtype=bool),
    )
    # Every key is masked in a single-click session, so use uniform weights over all positions.
    weights[sizes[session_mask] == 1] = 1 / session_length
    encoded[session_mask] += (weights @ value[..., None])[..., 0].mT * click_mask[
        ..., None
    ]
    return {"interests": _feed_forward(net, "within", encoded).mean(2)}


def _lstm_outputs(net: Net, name: str, sequence: Array) -> Array:
    """Return the LSTM output after each time step."""
    output = cell_state = np.zeros_like(sequence[:, 0])
    outputs = np.empty_like(sequence)
    for t in range(sequence.shape[1]):
        input_gate, forget_gate, candidate_state, output_gate = np.split(
            net.affine(name, concat([sequence[:, t], output]), 4 * sequence.shape[2]),
            4,
            1,
        )
        cell_state = sigmoid(forget_gate) * cell_state + sigmoid(input_gate) * np.tanh(
            candidate_state
        )
        output = outputs[:, t] = sigmoid(output_gate) * np.tanh(cell_state)
    return outputs


def dsin(
    net: Net, x: Inputs, history, hidden=DEFAULT_HIDDEN_UNITS, **layout
) -> Outputs:
    """Deep session interest network: extract session interests and model their evolution with a bidirectional LSTM.

    Non-empty sessions are attention-pooled with the candidate as the query. If all are empty, weights are uniform.
    """
    interests = session_interests(net, x, history, **layout)["interests"]
    states = sum(
        _lstm_outputs(
            net,
            f"{direction}1",
            _lstm_outputs(net, f"{direction}0", interests[:, ::step]),
        )[:, ::step]
        / 2
        for direction, step in (("forward", 1), ("backward", -1))
    )
    session_mask = x.column("session_sizes") > 0
    pooled = []
    for name_template, keys in (("{}_interest", interests), ("{}_state", states)):
        weights = softmax(
            _attention_scores(net, name_template, x.vector(history), keys), session_mask
        )
        weights[~session_mask.any(1)] = 1 / session_mask.shape[1]
        pooled.append(_weighted_sum(weights, keys))
    return {"logit": _output_head(net, x, concat(pooled), hidden)}
