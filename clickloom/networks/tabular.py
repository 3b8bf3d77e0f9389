"""Model architectures for tabular features.

Each function returns a dict of named outputs. ``logit`` excludes the linear term, which the model
adds for architectures that use one.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np

from clickloom.networks import interactions as ix
from clickloom.networks.arrays import (
    Array,
    concat,
    apply_in_chunks,
    relu,
    sigmoid,
    softmax,
)
from clickloom.networks.inputs import Inputs
from clickloom.networks.layers import Net

DEFAULT_HIDDEN_UNITS = (256, 128, 64)
Outputs = dict[str, Array]


def deep(net: Net, x: Array, hidden) -> Array:
    """Apply a DNN to ``x`` and return its logit."""
    return net.score("head", net.stack("dnn", x, hidden))


def _cross_and_deep_logit(
    net: Net, x: Inputs, cross_output: Array | None, hidden
) -> Array:
    """Compute a logit from the concatenated cross and DNN outputs. At least one is required."""
    branch_outputs = ([] if cross_output is None else [cross_output]) + (
        [net.stack("dnn", x.joined, hidden)] if hidden else []
    )
    if not branch_outputs:
        raise ValueError("the model needs hidden layers or at least one crossing layer")
    return net.score("head", concat(branch_outputs))


def _pairwise_term(x: Inputs, groups) -> Array:
    return sum(ix.bi_interaction(embeddings).sum(1) for embeddings in x.groups(groups))


def linear(net: Net, x: Inputs) -> Outputs:
    """Linear model with no feature interactions."""
    return {"logit": 0.0 if x.linear_numbers.shape[1] else net.bias("global", 1)}


def fm(net: Net, x: Inputs, groups=None) -> Outputs:
    """Factorisation machine (FM): sum the pairwise dot products within each of the field ``groups``."""
    return {"logit": linear(net, x)["logit"] + _pairwise_term(x, groups)}


def wide_deep(net: Net, x: Inputs, hidden=DEFAULT_HIDDEN_UNITS) -> Outputs:
    """Wide & Deep: apply a DNN to the embeddings and dense features."""
    return {"logit": deep(net, x.joined, hidden)}


def deepfm(net: Net, x: Inputs, hidden=DEFAULT_HIDDEN_UNITS, groups=None) -> Outputs:
    """DeepFM: combine an FM and a DNN that share embeddings."""
    deep_logit = deep(net, x.joined, hidden)
    return {"deep_logit": deep_logit, "logit": deep_logit + _pairwise_term(x, groups)}


def nfm(net: Net, x: Inputs, hidden=DEFAULT_HIDDEN_UNITS) -> Outputs:
    """Neural FM: apply a DNN after bi-interaction pooling (the sum of pairwise element-wise products)."""
    pooled = ix.bi_interaction(x.fields)
    return {
        "bi_interaction": pooled,
        "logit": deep(net, concat([pooled, x.dense]), hidden),
    }


def afm(net: Net, x: Inputs, units=8, groups=None) -> Outputs:
    """Attentional FM: weight each pairwise interaction by attention."""
    logit, attention = 0.0, []
    for index, embeddings in enumerate(x.groups(groups)):
        suffix = index or ""
        products = ix.pair_products(embeddings)
        attention.append(
            softmax(
                net.score(
                    f"score{suffix}",
                    relu(net.dense(f"attend{suffix}", products, units)),
                )
            )
        )
        logit = logit + net.score(
            f"head{suffix}", ix.flatten(attention[-1][:, None] @ products)
        )
    return {"attention": concat(attention), "attention_logit": logit, "logit": logit}


def dcn(
    net: Net, x: Inputs, hidden=DEFAULT_HIDDEN_UNITS, depth=2, form="vector"
) -> Outputs:
    """Deep & Cross Network (DCN): combine cross layers with a parallel DNN."""
    cross_output = x.joined
    for layer in range(depth):
        cross_output = ix.cross(net, f"cross{layer}", x.joined, cross_output, form)
    return {
        "logit": _cross_and_deep_logit(net, x, cross_output if depth else None, hidden)
    }


def dcn_mix(
    net: Net, x: Inputs, hidden=DEFAULT_HIDDEN_UNITS, depth=2, experts=4, rank=32
) -> Outputs:
    """DCN-Mix: combine cross layers of gated low-rank experts with a parallel DNN."""

    def apply_expert(name: str, inputs: Array) -> Array:
        low_rank = np.tanh(
            net.dense(
                f"mid{name}", np.tanh(net.dense(f"down{name}", inputs, rank)), rank
            )
        )
        return net.dense(f"up{name}", low_rank, inputs.shape[1])

    cross_output = x.joined
    for layer in range(depth):
        gate = softmax(net.dense("gate", cross_output, experts))
        cross_output = cross_output + x.joined * ix.mix_experts(
            [
                apply_expert(f"{layer}_{index}", cross_output)
                for index in range(experts)
            ],
            gate,
        )
    return {
        "logit": _cross_and_deep_logit(net, x, cross_output if depth else None, hidden)
    }


def xdeepfm(
    net: Net,
    x: Inputs,
    hidden=DEFAULT_HIDDEN_UNITS,
    maps=(128, 128),
    split_half=True,
    activation="relu",
) -> Outputs:
    """xDeepFM: combine a DNN with a compressed interaction network (CIN), which crosses fields per dimension."""

    def apply_cin_layer(layer: int, initial: Array, previous: Array) -> Array:
        outer = np.einsum("eci,ecj->ecij", initial, previous).reshape(
            *initial.shape[:2], -1
        )
        return net.hidden(f"cin{layer}", outer, maps[layer], activation)

    initial_state = state = np.ascontiguousarray(x.fields.swapaxes(1, 2))
    pooled_outputs = []
    for layer, size in enumerate(maps):
        state = layer_output = apply_in_chunks(
            partial(apply_cin_layer, layer),
            initial_state[0].size * state.shape[2],
            initial_state,
            state,
        )
        if split_half and layer < len(maps) - 1:
            if size % 2:
                raise ValueError(
                    "all layers but the last need an even size to be split in half"
                )
            state, layer_output = state[..., : size // 2], state[..., size // 2 :]
        pooled_outputs.append(layer_output.sum(1))
    cin_logit = net.score("cinhead", concat(pooled_outputs)) if pooled_outputs else 0.0
    return {"cin_logit": cin_logit, "logit": cin_logit + deep(net, x.joined, hidden)}


def _field_attention(
    net: Net,
    layer,
    embeddings: Array,
    heads: int,
    size: int,
    scaled: bool,
    residual: bool,
) -> Array:
    attention_output = ix.field_attention(
        net, f"{{}}{layer}", embeddings, heads, size, scaled
    )
    if residual:
        attention_output += net.dense(f"res{layer}", embeddings, heads * size)
    return relu(attention_output, out=attention_output)


def autoint(
    net: Net,
    x: Inputs,
    hidden=DEFAULT_HIDDEN_UNITS,
    depth=3,
    heads=2,
    head_size=8,
    residual=True,
) -> Outputs:
    """AutoInt: combine self-attention layers over the fields with a parallel DNN."""
    embeddings = x.fields
    for layer in range(depth):
        embeddings = _field_attention(
            net, layer, embeddings, heads, head_size, False, residual
        )
    return {
        "logit": _cross_and_deep_logit(
            net, x, ix.flatten(embeddings) if depth else None, hidden
        )
    }


def fibinet(
    net: Net, x: Inputs, hidden=DEFAULT_HIDDEN_UNITS, sharing="pair", reduction=3
) -> Outputs:
    """FiBiNET: apply a DNN to bilinear interactions of the original and SENET-reweighted embeddings."""
    embeddings = x.fields
    _, num_fields, dim = embeddings.shape
    weights = net.stack(
        "se",
        embeddings.sum(2) * (1 / dim),
        (max(1, num_fields // reduction), num_fields),
        "relu",
    )
    interactions = [
        ix.bilinear(net, "scaled", embeddings * weights[..., None], sharing),
        ix.bilinear(net, "plain", embeddings, sharing),
    ]
    return {
        "field_weights": weights,
        "logit": deep(net, concat([ix.flatten(concat(interactions)), x.dense]), hidden),
    }


def fwfm(net: Net, x: Inputs, hidden=DEFAULT_HIDDEN_UNITS, groups=None) -> Outputs:
    """Field-weighted FM: learn a weight per field pair, and add a DNN if ``hidden`` is non-empty."""
    fwfm_logit = 0.0
    for index, embeddings in enumerate(x.groups(groups)):
        pair_weights = net.kernel(
            f"strength{index or ''}", embeddings.shape[1], embeddings.shape[1]
        )[ix.pair_indices(embeddings.shape[1])]
        fwfm_logit = fwfm_logit + (ix.inner_products(embeddings) * pair_weights).sum(1)
    return {
        "fwfm_logit": fwfm_logit,
        "logit": fwfm_logit + (deep(net, x.joined, hidden) if hidden else 0.0),
    }


def deepfefm(
    net: Net,
    x: Inputs,
    hidden=DEFAULT_HIDDEN_UNITS,
    sum_pairs=True,
    feed_pairs=True,
    feed_input=True,
) -> Outputs:
    """DeepFEFM: score each field pair with its own symmetric matrix. The scores are summed and also fed to a DNN."""
    pair_scores = ix.bilinear_scores(net, "pairs", x.fields, symmetric=True)
    dnn_inputs = [x.joined] * feed_input + [pair_scores] * feed_pairs
    deep_logit = deep(net, concat(dnn_inputs), hidden) if hidden else 0.0
    fefm_logit = pair_scores.sum(1)
    return {
        "fefm_logit": fefm_logit,
        "logit": deep_logit + fefm_logit if sum_pairs else deep_logit,
    }


def pnn(
    net: Net, x: Inputs, hidden=DEFAULT_HIDDEN_UNITS, inner=True, outer=None
) -> Outputs:
    """PNN: feed a DNN pairwise inner products, plus outer products if ``outer`` specifies a kernel type."""
    products = [ix.inner_products(x.fields)] if inner else []
    if outer:
        products.append(ix.outer_products(net, "pairs", x.fields, outer))
    return {"logit": deep(net, concat([x.flat, *products, x.dense]), hidden)}


def _input_aware_outputs(x: Inputs, factors: Array) -> Outputs:
    return {
        "factors": factors,
        "logit": ix.bi_interaction(x.fields * factors[..., None]).sum(1),
    }


def _dnn_factors(net: Net, x: Inputs, hidden) -> Array:
    if not hidden:
        raise ValueError("field factors need hidden layers")
    # Initialise all factors to the same value so that a new model starts as a plain FM.
    return net.dense(
        "factor", net.stack("dnn", x.flat, hidden), x.fields.shape[1], start=1.0
    )


def ifm(net: Net, x: Inputs, hidden=DEFAULT_HIDDEN_UNITS) -> Outputs:
    """Input-aware FM: rescale the field embeddings and linear weights with per-row factors from a DNN."""
    return _input_aware_outputs(
        x, softmax(_dnn_factors(net, x, hidden)) * x.fields.shape[1]
    )


def difm(
    net: Net,
    x: Inputs,
    hidden=DEFAULT_HIDDEN_UNITS,
    heads=8,
    head_size=8,
    residual=True,
) -> Outputs:
    """Dual input-aware FM: rescale the fields with factors from self-attention and a DNN."""
    attention_output = ix.flatten(
        _field_attention(net, "", x.fields, heads, head_size, True, residual)
    )
    attention_factors = net.dense(
        "attfactor", attention_output, x.fields.shape[1], start=0.0
    )
    return _input_aware_outputs(x, attention_factors + _dnn_factors(net, x, hidden))


def edcn(
    net: Net, x: Inputs, depth=2, form="vector", bridge="concatenate", temperature=1.0
) -> Outputs:
    """Enhanced DCN: gate the cross and deep branches per field and bridge them at every layer."""
    if depth < 1 or temperature == 0:
        raise ValueError("depth must be at least 1, and temperature not 0")
    shape = x.fields.shape

    def apply_field_gate(name: str, inputs: Array) -> Array:
        return ix.flatten(
            inputs.reshape(*shape)
            * softmax(net.bias(name, shape[1]) * (1 / temperature))[:, None]
        )

    state = x.flat
    for layer in range(depth):
        cross_input = apply_field_gate(f"crossgate{layer}", state)
        cross_output = ix.cross(net, f"cross{layer}", cross_input, cross_input, form)
        deep_output = net.hidden(
            f"deep{layer}", apply_field_gate(f"deepgate{layer}", state), state.shape[1]
        )
        state = ix.bridge(net, f"bridge{layer}", cross_output, deep_output, bridge)
    return {"logit": net.score("head", concat([cross_output, deep_output, state]))}


def ccpm(
    net: Net, x: Inputs, hidden=(128, 64), widths=(6, 5), channels=(4, 4)
) -> Outputs:
    """CCPM: apply convolutions over the fields, each followed by k-max pooling."""
    num_fields, depth = x.fields.shape[1], len(widths)
    state = x.fields.swapaxes(1, 2)[..., None]
    for layer, (width, num_channels) in enumerate(
        zip(widths, channels, strict=True), 1
    ):
        top_k = (
            max(1, int((1 - (layer / depth) ** (depth - layer)) * num_fields))
            if layer < depth
            else 3
        )
        state = np.sort(
            ix.convolve(net, f"conv{layer - 1}", state, width, num_channels), 2
        )[:, :, : -top_k - 1 : -1]
    return {"logit": deep(net, ix.flatten(state.swapaxes(1, 2)), hidden)}


def generated_fields(
    net: Net, x: Inputs, sources, channels=(14, 16, 18, 20), width=7, maps=3, pooling=2
) -> Outputs:
    """Generate new fields from those named in ``sources`` by convolution, max pooling and recombination."""
    state = x.vector(sources).reshape(x.size, len(sources), -1).mT[..., None]
    new_fields = []
    dim = state.shape[1]
    for layer, num_channels in enumerate(channels):
        pooled_length = state.shape[2] // pooling
        if not pooled_length:
            raise ValueError(f"too few fields for {len(channels)} levels of pooling")
        state = ix.convolve(net, f"conv{layer}", state, width, num_channels)[
            :, :, : pooled_length * pooling
        ]
        state = state.reshape(x.size, dim, pooled_length, pooling, -1).max(3)
        recombined = np.tanh(
            net.affine(
                f"recombine{layer}",
                ix.flatten(state.swapaxes(1, 2)),
                pooled_length * maps * dim,
            )
        )
        new_fields.append(recombined.reshape(x.size, -1, dim))
    return {"new_fields": concat(new_fields, 1)}


def fgcnn(net: Net, x: Inputs, hidden=DEFAULT_HIDDEN_UNITS, **generating) -> Outputs:
    """FGCNN: apply a DNN to the original and generated fields and their pairwise dot products."""
    embeddings = concat(
        [x.fields, generated_fields(net, x, **generating)["new_fields"]], 1
    )
    return {
        "logit": deep(
            net, concat([ix.flatten(embeddings), ix.inner_products(embeddings)]), hidden
        )
    }


def flen(net: Net, x: Inputs, hidden=DEFAULT_HIDDEN_UNITS) -> Outputs:
    """FLEN: combine weighted interactions between and within field groups with a parallel DNN."""
    groups, dim = x.groups(), x.fields.shape[2]
    inter_group = [
        left * right for left, right in combinations(map(ix.field_sum, groups), 2)
    ]
    intra_group = [ix.bi_interaction(embeddings) * 2 for embeddings in groups]
    field_interaction = sum(
        ix.mix_experts(
            terms, net.kernel(name, len(terms), 1, initial_weight).swapaxes(0, 1)
        )
        + net.bias(name, dim)
        for name, terms, initial_weight in (
            ("between", inter_group, 1.0),
            ("within", intra_group, 0.5),
        )
        if terms
    )
    return {
        "field_interaction": field_interaction,
        "logit": _cross_and_deep_logit(net, x, field_interaction, hidden),
    }


def onn(net: Net, x: Inputs, hidden=DEFAULT_HIDDEN_UNITS, normalize=False) -> Outputs:
    """ONN: apply a DNN to pairwise products of field-aware embeddings, which hold a sub-vector for each other field."""
    batch_size, num_fields, dim = x.fields.shape
    left, right = ix.pair_indices(num_fields)
    if dim % (num_fields - 1):
        raise ValueError(
            f"the embedding length must be a multiple of {num_fields - 1}, the number of other fields"
        )
    subvectors = x.fields.reshape(batch_size, num_fields * (num_fields - 1), -1)
    products = subvectors.take(
        left * (num_fields - 1) + right - 1, 1
    ) * subvectors.take(right * (num_fields - 1) + left, 1)
    interactions = ix.flatten(products)
    if normalize:
        interactions = net.affine("norm", interactions, interactions.shape[1])
    return {
        "pair_sums": products.sum(2),
        "logit": deep(net, concat([interactions, x.dense]), hidden),
    }


def pair_features(net: Net, x: Inputs) -> Outputs:
    """Compute the element-wise, inner, kernel-weighted and bilinear products of every field pair."""
    embeddings = x.fields
    _, num_fields, dim = embeddings.shape
    left, right = ix.pair_indices(num_fields)
    field_projections = concat(
        [
            net.dense(f"each{field}", embeddings[:, field : field + 1], dim)
            for field in range(num_fields - 1)
        ],
        1,
    )
    products = ix.pair_products(embeddings)
    return {
        "product": products,
        "inner_product": products.sum(2),
        "outer_vec": ix.outer_products(net, "vec", embeddings, "vector"),
        "outer_num": ix.outer_products(net, "num", embeddings, "number"),
        "bilinear_all": net.dense("all", embeddings, dim)[:, left]
        * embeddings[:, right],
        "bilinear_each": field_projections[:, left] * embeddings[:, right],
    }


def region_mixture(
    net: Net,
    x: Inputs,
    binary: bool,
    regions=4,
    region_groups=None,
    learner_groups=None,
) -> Outputs:
    """Piecewise linear model: mix one linear learner per region using a softmax gate.

    The gate and the learners can each be restricted to a subset of field groups. Each embedding
    holds the region weights followed by the learner weights. Features of the linear term, if any,
    form a bias score that multiplies the prediction.
    """
    if regions < 2:
        raise ValueError("a mixture needs at least two regions")
    if x.fields.shape[2] != 2 * regions:
        raise ValueError(f"{regions} regions need embeddings of length {2 * regions}")

    def compute_logits(name: str, groups, weight_slice: slice) -> Array:
        sparse_logits = sum(
            ix.field_sum(embeddings)[:, weight_slice] for embeddings in x.groups(groups)
        )
        return (
            sparse_logits + x.dense @ net.kernel(name, x.dense.shape[1], regions)
            if x.dense.shape[1]
            else sparse_logits
        )

    region_scores = softmax(compute_logits("regions", region_groups, slice(regions)))
    learner_scores = compute_logits("learners", learner_groups, slice(regions, None))
    learner_scores = sigmoid(learner_scores) if binary else learner_scores
    pred = (region_scores * learner_scores).sum(1)
    if x.is_linear.any():
        pred = pred * sigmoid(x.linear_sum())
    return {
        "region_scores": region_scores,
        "learner_scores": learner_scores,
        "pred": pred,
    }
