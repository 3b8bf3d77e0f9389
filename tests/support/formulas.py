"""Reference implementations of the saved models, evaluated row by row without any library code.

A function named after a job returns that job's output columns, excluding the key, for one input row.
In the model functions, ``s`` is a ``SavedWeights`` and ``a`` is an ``AdImpression``.
"""

from itertools import combinations, count, takewhile

import numpy as np

from tests.support.odd_tables import read

AD_FIELDS = [f"c{number}" for number in range(1, 27)]
AD_PAIRS = list(combinations(range(26), 2))
CORE_FEATURES = [
    "site_id",
    "site_category",
    "app_id",
    "app_category",
    "device_id",
    "device_model",
]
MOBILE_GROUPS = [
    [
        "hour",
        "banner_pos",
        "site_id",
        "site_domain",
        "site_category",
        "device_conn_type",
    ],
    [
        "c1",
        "device_id",
        "device_model",
        "device_type",
        *(f"c{number}" for number in range(14, 22)),
    ],
    ["app_id", "app_domain", "app_category"],
]


def sigmoid(x):
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def relu(x):
    return np.maximum(x, 0)


def softmax(scores):
    exp_scores = np.exp(
        scores - np.max(scores, axis=-1, keepdims=True, initial=-np.inf)
    )
    return exp_scores / exp_scores.sum(-1, keepdims=True)


def join(*parts):
    return np.concatenate([np.ravel(part) for part in parts])


def finite_or_zero(value):
    return value if value is not None and np.isfinite(value) else 0.0


def token(value):
    return "-1" if value is None else str(value)


def mobile_token(row, feature):
    return token(
        row["hour_code"] and row["hour_code"][6:] if feature == "hour" else row[feature]
    )


def distinct(rows, key):
    return list({row[key]: row for row in rows}.values())


def make_prediction(logit, **extra_columns):
    return {**extra_columns, "logit": logit, "pred": sigmoid(logit)}


class SavedWeights:
    """Model weights loaded from a data directory."""

    def __init__(self, data_dir):
        layers = read(data_dir, "layer_weights") + read(data_dir, "extra_layer_weights")
        base_rows = read(data_dir, "embedding_weights")
        extra_rows = read(data_dir, "extra_embedding_weights")
        self.kernel = {row["layer"]: np.array(row["kernel"]) for row in layers}
        self.bias = {row["layer"]: np.array(row["bias"]) for row in layers}
        self.vectors = {
            (row["table_name"], row["token"]): np.array(row["embedding"])
            for row in base_rows + extra_rows
        }
        self.weights = {
            (row["table_name"], row["token"]): row["linear_weight"] for row in base_rows
        }
        self.items = {
            row["item_id"]: row["item_vec"] for row in read(data_dir, "item_catalog")
        }

    def __call__(self, layer, x):
        return x @ self.kernel[layer] + self.bias[layer]

    def stack(self, name, x, activation=relu):
        for layer in takewhile(
            self.kernel.__contains__, (f"{name}.{level}" for level in count())
        ):
            x = activation(self(layer, x))
        return x

    def deep(self, model, x, *beside):
        return self(f"{model}/head", join(*beside, self.stack(f"{model}/dnn", x)))[0]

    def vector(self, table, value, dim):
        return self.vectors.get(
            (table, None if value is None else str(value)), np.zeros(dim)
        )

    def item(self, item_id):
        return np.array(self.items.get(item_id) or [0.0] * 8)

    def item_and_category(self, item_id, cate_id):
        return join(self.item(item_id), self.vector("shop/cate_id", cate_id, 4))

    def shop_fields(self, row):
        user_vectors = self.vector("shop/user_id", row["user_id"], 10), self.vector(
            "shop/gender", row["gender"], 4
        )
        return join(
            *user_vectors, self.item_and_category(row["item_id"], row["cate_id"])
        )

    def heads(self, pattern, inputs, size, scale):
        query, key, value = (
            self(pattern.format(role), inputs) for role in ("query", "key", "value")
        )
        head_slices = [
            slice(start, start + size) for start in range(0, query.shape[1], size)
        ]
        return np.hstack(
            [
                softmax(query[:, head] @ key[:, head].T * scale) @ value[:, head]
                for head in head_slices
            ]
        )

    def relevance(self, model, q, keys, suffix=""):
        hidden = (
            self.stack(f"{model}/attend{suffix}", join(q, k, q - k, q * k), sigmoid)
            for k in keys
        )
        return np.array([self(f"{model}/score{suffix}", h)[0] for h in hidden])


class AdImpression:
    """One ad impression with its embeddings and linear weights looked up."""

    def __init__(self, saved, row):
        self.keys = [(f"ad/{field}", token(row[field])) for field in AD_FIELDS]
        self.v = np.array([saved.vector(*key, 4) for key in self.keys])
        self.w = np.array([saved.weights.get(key, 0.0) for key in self.keys])
        self.d = saved(
            "ad/scale",
            np.array([finite_or_zero(row[f"i{number}"]) for number in range(1, 14)]),
        )
        self.dense_term = saved("ad/linear", self.d)[0]
        self.linear = self.w.sum() + self.dense_term
        self.x = join(self.v, self.d)
        self.left, self.right = (self.v[list(indices)] for indices in zip(*AD_PAIRS))
        self.products = self.left * self.right


def _apply_pair_matrices(vectors, kernel):
    return np.einsum("pi,pij->pj", vectors, kernel.reshape(-1, 4, 4))


def score_deepfm(s, a):
    deep_logit = s.deep("deepfm", a.x)
    return make_prediction(
        a.linear + deep_logit + a.products.sum(), deep_logit=deep_logit
    )


def score_wide_deep(s, a):
    return make_prediction(a.linear + s.deep("wdl", a.x), wide_logit=a.linear)


def score_nfm(s, a):
    return make_prediction(
        a.linear + s.deep("nfm", join(a.products.sum(0), a.d)),
        bi_interaction=a.products.sum(0),
    )


def pair_attention(s, a):
    return softmax(s("afm/score", relu(s("afm/attend", a.products)))[:, 0])


def score_afm(s, a):
    attention_logit = s("afm/head", pair_attention(s, a) @ a.products)[0]
    return make_prediction(a.linear + attention_logit, attention_logit=attention_logit)


def score_dcn(s, a):
    vector = matrix = a.x
    for k in range(2):
        vector = (
            (vector @ s.kernel[f"dcn/cross{k}"]) * a.x
            + s.bias[f"dcn/cross{k}"]
            + vector
        )
        matrix = a.x * s(f"dcnm/cross{k}", matrix) + matrix
    return {
        "pred_vector": sigmoid(a.linear + s.deep("dcn", a.x, vector)),
        "pred_matrix": sigmoid(a.linear + s.deep("dcnm", a.x, matrix)),
    }


def score_dcn_mix(s, a):
    u = a.x
    for k in range(2):
        low_rank = [
            np.tanh(s(f"dcnmix/mid{k}_{e}", np.tanh(s(f"dcnmix/down{k}_{e}", u))))
            for e in range(4)
        ]
        u = u + softmax(s("dcnmix/gate", u)) @ [
            a.x * s(f"dcnmix/up{k}_{e}", low_rank[e]) for e in range(4)
        ]
    return make_prediction(a.linear + s.deep("dcnmix", a.x, u))


def score_xdeepfm(s, a):
    pooled = 0
    for values in a.v.T:
        y = relu(s("xdeepfm/cin0", np.outer(values, values).ravel()))
        pooled = pooled + join(
            y[64:], relu(s("xdeepfm/cin1", np.outer(values, y[:64]).ravel()))
        )
    cin_logit = s("xdeepfm/cinhead", pooled)[0]
    return make_prediction(
        a.linear + cin_logit + s.deep("xdeepfm", a.x), cin_logit=cin_logit
    )


def score_autoint(s, a):
    h = a.v
    for k in range(3):
        h = relu(s.heads(f"autoint/{{}}{k}", h, 8, 1) + s(f"autoint/res{k}", h))
    return make_prediction(a.linear + s.deep("autoint", a.x, h))


def score_fibinet(s, a):
    weights = s.stack("fibinet/se", a.v.mean(1))
    factors = np.array([[weights[i] * weights[j]] for i, j in AD_PAIRS])
    scaled, plain = (
        _apply_pair_matrices(a.left, s.kernel[f"fibinet/{name}"])
        for name in ("scaled", "plain")
    )
    interactions = np.hstack([scaled * a.right * factors, plain * a.right])
    return make_prediction(
        a.linear + s.deep("fibinet", join(interactions, a.d)), field_weights=weights
    )


def score_fwfm(s, a):
    fwfm_logit = a.products.sum(1) @ [
        s.kernel["fwfm/strength"][pair] for pair in AD_PAIRS
    ]
    return make_prediction(
        a.linear + fwfm_logit + s.deep("fwfm", a.x), fwfm_logit=fwfm_logit
    )


def score_deepfefm(s, a):
    kernel = s.kernel["deepfefm/pairs"]
    fefm = (
        _apply_pair_matrices(a.left, kernel) * a.right
        + _apply_pair_matrices(a.right, kernel) * a.left
    )
    return make_prediction(
        a.linear + fefm.sum() + s.deep("deepfefm", join(a.x, fefm.sum(1))),
        fefm_logit=fefm.sum(),
    )


def score_pnn(s, a):
    outer = (_apply_pair_matrices(a.left, s.kernel["pnn/pairs"]) * a.right).sum(1)
    return make_prediction(s.deep("pnn", join(a.v, a.products.sum(1), outer, a.d)))


def _score_with_field_factors(a, factors):
    pairwise = a.products.sum(1) @ [factors[i] * factors[j] for i, j in AD_PAIRS]
    return make_prediction(factors @ a.w + a.dense_term + pairwise, factors=factors)


def score_ifm(s, a):
    return _score_with_field_factors(
        a, 26 * softmax(s("ifm/factor", s.stack("ifm/dnn", a.v.ravel())))
    )


def score_difm(s, a):
    h = relu(s.heads("difm/{}", a.v, 8, 8**-0.5) + s("difm/res", a.v))
    return _score_with_field_factors(
        a,
        s("difm/attfactor", h.ravel())
        + s("difm/factor", s.stack("difm/dnn", a.v.ravel())),
    )


def score_edcn(s, a):
    h = a.v.ravel()
    for k in range(2):
        cross_in, deep_in = (
            h * softmax(s.bias[f"edcn/{gate}gate{k}"]).repeat(4)
            for gate in ("cross", "deep")
        )
        cross_out = (
            (cross_in @ s.kernel[f"edcn/cross{k}"]) * cross_in
            + s.bias[f"edcn/cross{k}"]
            + cross_in
        )
        deep_out = relu(s(f"edcn/deep{k}", deep_in))
        h = relu(s(f"edcn/bridge{k}", join(cross_out, deep_out)))
    return make_prediction(a.linear + s("edcn/head", join(cross_out, deep_out, h))[0])


def score_ccpm(s, a):
    pooled = []
    for values in a.v.T:
        y = values[:, None]
        for layer, width, top_k in (("ccpm/conv0", 6, 13), ("ccpm/conv1", 5, 3)):
            padded = np.pad(y, [(2, 3), (0, 0)])
            feature_maps = np.tanh(
                s(
                    layer,
                    np.array([padded[t : t + width].ravel() for t in range(len(y))]),
                )
            )
            y = np.sort(feature_maps, 0)[::-1][:top_k]
        pooled.append(y)
    return make_prediction(a.linear + s.deep("ccpm", np.stack(pooled, 1).ravel()))


def generated_field_features(s, a):
    state = np.array(
        [s.vector(table.replace("ad/", "fgcnn/"), value, 4) for table, value in a.keys]
    )[:, :, None]
    fields = []
    for level in range(4):
        padded = np.pad(state, [(3, 3), (0, 0), (0, 0)])
        windows = [
            [padded[t : t + 7, component].ravel() for component in range(4)]
            for t in range(len(state))
        ]
        feature_maps = np.tanh(s(f"fgcnn/conv{level}", np.array(windows)))
        state = np.array(
            [np.maximum(*feature_maps[t : t + 2]) for t in range(0, len(state) - 1, 2)]
        )
        fields += list(
            np.tanh(s(f"fgcnn/recombine{level}", state.ravel())).reshape(-1, 4)
        )
    return {"new_fields": fields}


def score_fgcnn(s, a):
    fields = np.array([*a.v, *generated_field_features(s, a)["new_fields"]])
    products = (fields[index + 1 :] @ field for index, field in enumerate(fields))
    return make_prediction(a.linear + s.deep("fgcnn", join(fields, *products)))


def score_grouped_fm(s, row):
    keys = [
        [(f"mobile/{name}", mobile_token(row, name)) for name in group]
        for group in MOBILE_GROUPS
    ]
    linear = sum(s.weights.get(key, 0) for group in keys for key in group)
    context, user = (
        sum(s.vector(*a, 16) @ s.vector(*b, 16) for a, b in combinations(group, 2))
        for group in keys[:2]
    )
    return make_prediction(
        linear + context + user,
        linear_logit=linear,
        context_logit=context,
        user_logit=user,
    )


def score_flen(s, row):
    keys = [
        [(f"mobile/{name}", mobile_token(row, name)) for name in group]
        for group in MOBILE_GROUPS
    ]
    groups = [np.array([s.vector(*key, 16) for key in group]) for group in keys]
    inter_group = [
        left.sum(0) * right.sum(0) for left, right in combinations(groups, 2)
    ]
    intra_group = [group.sum(0) ** 2 - (group**2).sum(0) for group in groups]
    interaction = sum(
        s.kernel[layer][:, 0] @ terms + s.bias[layer]
        for layer, terms in (
            ("flen/between", inter_group),
            ("flen/within", intra_group),
        )
    )
    linear = sum(s.weights.get(key, 0) for group in keys for key in group)
    return make_prediction(
        linear + s.deep("flen", join(*groups), interaction),
        field_interaction=interaction,
    )


def score_onn(s, row):
    def pair_embedding(field, other_field):
        return s.vector(f"pair/{field}/{other_field}", token(row[field]), 4)

    products = np.array(
        [
            pair_embedding(f, g) * pair_embedding(g, f)
            for f, g in combinations(CORE_FEATURES, 2)
        ]
    )
    linear = sum(
        s.weights.get((f"mobile/{field}", token(row[field])), 0)
        for field in CORE_FEATURES
    )
    return make_prediction(
        linear + s.deep("onn", s("onn/norm", products.ravel())),
        pair_sums=products.sum(1),
    )


def pair_interaction_features(s, row):
    v = [s.vector(f"mobile/{field}", token(row[field]), 16) for field in CORE_FEATURES]
    return [
        {
            "left_field": CORE_FEATURES[i],
            "right_field": CORE_FEATURES[j],
            "product": v[i] * v[j],
            "inner_product": v[i] @ v[j],
            "outer_vec": (v[i] * v[j]) @ s.kernel["pairs/vec"][pair_index],
            "outer_num": (v[i] @ v[j]) * s.kernel["pairs/num"][pair_index, 0],
            "bilinear_all": s("pairs/all", v[i]) * v[j],
            "bilinear_each": s(f"pairs/each{i}", v[i]) * v[j],
        }
        for pair_index, (i, j) in enumerate(combinations(range(6), 2))
    ]


def _event_input(s, row):
    return join(s.shop_fields(row), finite_or_zero(row["pay_score"]))


def _tower(s, model, task, h):
    return sigmoid(s(f"{model}/head_{task}", s.stack(f"{model}/tower_{task}", h))[0])


def score_shared_bottom(s, row):
    h = s.stack("shared/bottom", _event_input(s, row))
    return {f"pred_{task}": _tower(s, "shared", task, h) for task in ("ctr", "ctcvr")}


def score_esmm(s, row):
    ctr, cvr = (
        _tower(s, "esmm", task, _event_input(s, row)) for task in ("ctr", "cvr")
    )
    return {"pred_ctr": ctr, "pred_cvr": cvr, "pred_ctcvr": ctr * cvr}


def score_mmoe(s, row):
    x = _event_input(s, row)
    experts = [s.stack(f"mmoe/expert{e}", x) for e in range(3)]
    gates = {task: softmax(s(f"mmoe/gate_{task}", x)) for task in ("ctr", "ctcvr")}
    preds = {
        f"pred_{task}": _tower(s, "mmoe", task, gate @ experts)
        for task, gate in gates.items()
    }
    return preds | {f"gate_{task}": gate for task, gate in gates.items()}


def score_ple(s, row):
    x = _event_input(s, row)
    routing = {
        "ctr": ["ctr", "common"],
        "ctcvr": ["ctcvr", "common"],
        "common": ["ctr", "ctcvr", "common"],
    }
    level0 = {branch: s.stack(f"ple/expert0_{branch}", x) for branch in routing}
    h = {
        branch: softmax(s(f"ple/gate0_{branch}", x))
        @ [level0[e] for e in routing[branch]]
        for branch in routing
    }
    level1 = {branch: s.stack(f"ple/expert1_{branch}", h[branch]) for branch in routing}
    g = {
        task: softmax(s(f"ple/gate1_{task}", h[task]))
        @ [level1[e] for e in routing[task]]
        for task in ("ctr", "ctcvr")
    }
    return {
        f"pred_{task}": _tower(s, "ple", task, mixture) for task, mixture in g.items()
    }


def _history_pairs(row):
    categories = dict(enumerate(row["hist_cate_id"] or []))
    return [
        (item, categories.get(slot))
        for slot, item in enumerate(row["hist_item_id"] or [])
    ]


def _used(row):
    return _history_pairs(row)[: max(row["seq_length"] or 0, 0)]


def _weighted_sum(scores, keys, dim):
    return sum((score * key for score, key in zip(scores, keys)), np.zeros(dim))


def _score_with_summary(s, model, row, summary):
    return make_prediction(
        s.deep(
            model, join(s.shop_fields(row), summary, finite_or_zero(row["pay_score"]))
        )
    )


def history_attention_pooling(s, row):
    keys = [s.item_and_category(*pair) for pair in _used(row)]
    scores = softmax(
        s.relevance("din", s.item_and_category(row["item_id"], row["cate_id"]), keys)
    )
    return {"scores": scores, "pooled": _weighted_sum(scores, keys, 12)}


def score_din(s, row):
    keys = [s.item_and_category(*pair) for pair in _history_pairs(row) if all(pair)]
    scores = s.relevance(
        "din", s.item_and_category(row["item_id"], row["cate_id"]), keys
    )
    return _score_with_summary(s, "din", row, _weighted_sum(scores, keys, 12))


def history_transformer_encode(s, row):
    def layer_norm(z):
        return s(
            "encoder/norm",
            (z - z.mean(1, keepdims=True)) / np.sqrt(z.var(1, keepdims=True) + 1e-9),
        )

    def positional_encoding(t):
        return np.array(
            [
                (np.cos if i % 2 else np.sin)(t / 10000 ** (2 * (i // 2) / 8))
                for i in range(8)
            ]
        )

    e = np.reshape(
        [
            s.item(item) + 8**0.5 * positional_encoding(t)
            for t, (item, _) in enumerate(_used(row))
        ],
        (-1, 8),
    )
    u = layer_norm(s.heads("encoder/{}", e, 2, 2**-0.5) + e)
    encoded = layer_norm(u + s("encoder/narrow", relu(s("encoder/widen", u))))
    return [{"slot": slot, "encoded": vector} for slot, vector in enumerate(encoded)]


def score_bst(s, row):
    keys = [slot["encoded"] for slot in history_transformer_encode(s, row)]
    return _score_with_summary(
        s,
        "bst",
        row,
        _weighted_sum(
            softmax(s.relevance("bst", s.item(row["item_id"]), keys)), keys, 8
        ),
    )


def _cell_states(s, cell, inputs, attention):
    states = [np.zeros(8)]
    for x, score in zip(inputs, attention):
        h = states[-1]
        reset = sigmoid(s(f"{cell}/reset", join(x, h)))
        update = (1 - score) * sigmoid(s(f"{cell}/update", join(x, h)))
        states.append(
            update * h + (1 - update) * np.tanh(s(f"{cell}/fresh", join(x, reset * h)))
        )
    return states


def history_interest_evolution(s, row):
    items = [s.item(item) for item, _ in _used(row)]
    extracted = _cell_states(s, "extract", items, [0] * len(items))
    attention = softmax(s.relevance("evolve", s.item(row["item_id"]), extracted[1:]))
    return {
        "extracted": extracted[-1],
        "evolved": _cell_states(s, "evolve", extracted[1:], attention)[-1],
    }


def score_dien(s, row):
    return _score_with_summary(
        s, "dien", row, history_interest_evolution(s, row)["evolved"]
    )


def _lstm_outputs(s, layer, inputs):
    hidden = np.zeros(8)
    cell_state = np.zeros(8)
    outputs = []
    for x in inputs:
        input_gate, forget_gate, candidate, output_gate = np.split(
            s(layer, join(x, hidden)), 4
        )
        cell_state = sigmoid(forget_gate) * cell_state + sigmoid(input_gate) * np.tanh(
            candidate
        )
        hidden = sigmoid(output_gate) * np.tanh(cell_state)
        outputs.append(hidden)
    return outputs


def session_interest(s, rank, items):
    offset = s.bias["session/rank"][rank] + s.bias["session/component"]
    padded = [*items, *[None] * 10][:10]
    e = np.array(
        [
            s.item(item) + s.bias["session/slot"][slot] + offset
            for slot, item in enumerate(padded)
        ]
    )
    query, key, value = (s(f"within/{role}", e) for role in ("query", "key", "value"))
    u = e.copy()
    for slot in range(len(items)):
        others = [other for other in range(len(items)) if other != slot]
        u[slot] += (
            (softmax((query[slot] * key[others]).T) * value[others].T).sum(1)
            if others
            else value.mean(0)
        )
    return (u + s("within/narrow", relu(s("within/widen", u)))).mean(0)


def latest_sessions(clicks):
    sessions = []
    for previous, click in zip([None, *clicks], clicks):
        if (
            previous is None
            or (click["event_time"] - previous["event_time"]).total_seconds() > 1800
        ):
            sessions.insert(0, [])
        sessions[0].append(click["item_id"])
    return [items[-10:] for items in sessions[:5]]


def score_dsin(s, row, clicks):
    sessions = latest_sessions(clicks)
    interests = [
        session_interest(s, rank, items)
        for rank, items in enumerate([*sessions, *[[]] * 5][:5])
    ]
    forward = _lstm_outputs(
        s, "dsin/forward1", _lstm_outputs(s, "dsin/forward0", interests)
    )
    backward = _lstm_outputs(
        s, "dsin/backward1", _lstm_outputs(s, "dsin/backward0", interests[::-1])
    )[::-1]
    pooled = []
    for suffix, keys in {
        "_interest": interests,
        "_state": (np.array(forward) + backward) / 2,
    }.items():
        scores = s.relevance(
            "dsin", s.item(row["item_id"]), keys[: len(sessions)], suffix
        )
        pooled.append(
            _weighted_sum(softmax(scores) if sessions else [0.2] * 5, keys, 8)
        )
    return _score_with_summary(s, "dsin", row, pooled)


def _four_poolings(row, ids, embed):
    valid = [embed(value) for value in ids if value]
    prefix = [embed(value) for value in ids[: max(row["seq_length"] or 0, 0)]]
    raw_weights = dict(enumerate(row["hist_weight"] or []))
    weights = softmax(
        np.array([finite_or_zero(raw_weights.get(slot)) for slot in range(len(prefix))])
    )
    total = sum(valid, embed(None))
    maximum = np.max([embed(None) - 1e9, *valid], axis=0)
    return [
        total,
        total / (len(valid) + 1e-8),
        maximum,
        _weighted_sum(weights, prefix, len(total)) / (len(prefix) + 1e-8),
    ]


def score_pooled_lists(s, row):
    def lookup_weights(value, name="cate_id", dim=4):
        return join(
            s.weights.get((f"shop/{name}", str(value)), 0.0),
            s.vector(f"shop/{name}", value, dim),
        )

    item_fields = [
        s.item(row["item_id"]),
        *_four_poolings(row, row["hist_item_id"] or [], s.item),
    ]
    category_fields = [
        lookup_weights(row["gender"], "gender"),
        lookup_weights(row["cate_id"]),
    ]
    category_fields += _four_poolings(row, row["hist_cate_id"] or [], lookup_weights)
    logits = {
        "linear_logit": lookup_weights(row["user_id"], "user_id", 10)[0]
        + sum(field[0] for field in category_fields),
        "item_logit": sum(a @ b for a, b in combinations(item_fields, 2)),
        "category_logit": sum(
            a[1:] @ b[1:] for a, b in combinations(category_fields, 2)
        ),
    }
    return {**logits, "pred": sigmoid(sum(logits.values()))}


def with_click_history(events, *required_columns, most=20):
    """Yield each deduplicated event that has a user and a timestamp, with that user's latest prior clicks.

    The history holds up to ``most`` clicks and skips those with a null or zero in ``required_columns``.
    """
    valid_events = [
        row
        for row in distinct(events, "event_id")
        if row["user_id"] is not None and row["event_time"]
    ]
    clicks_by_user = {}
    for row in sorted(
        valid_events, key=lambda row: (row["event_time"], row["event_id"])
    ):
        history = clicks_by_user.setdefault(row["user_id"], [])
        yield row, history[-most:]
        if row["click"] == 1 and all(row[name] for name in required_columns):
            history.append(row)
