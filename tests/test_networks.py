"""Tests for model formulas on small arrays: expected values, finite-difference gradient checks, and invalid options."""

import json

import numpy as np
import pyarrow as pa
import pytest

from clickloom import Category, CategoryList, Dense, Model, Task
from clickloom.features import Embedded, input_name, get_table_dims, weights_column_name
from clickloom.model import FAMILIES
from clickloom.networks import interactions
from clickloom.networks.examples import EncodedExamples, LocalEmbeddings
from clickloom.networks.gradients import BACKWARD_FUNCTIONS
from clickloom.networks.inputs import PaddedSequence
from clickloom.networks.layers import Net
from clickloom.operators.scoring import dry_run
from clickloom.training import sums

FIELDS = [
    *(Category(f"f{i}", 6, group=str(i % 2)) for i in range(4)),
    CategoryList("summed", 6, combiner="sum", weights="w", group="0"),
    CategoryList(
        "averaged", 6, combiner="mean", weights="w", normalize=False, group="1"
    ),
    CategoryList("peak", 6, combiner="max", table="f0", group="1"),
    Category("wide_only", 6, deep=False),
    Dense("x"),
    Dense("picture", 3, linear=False),
]
HISTORY = [
    Category("user", 3),
    Category("item", 4),
    Dense("x"),
    Category("kind", 2),
    CategoryList("hist_item", 4, table="item", combiner=None),
    CategoryList("hist_kind", 2, table="kind", combiner=None),
]
LENGTHS = [0, 1, 3, 4, 2]
TWO_TASKS = [Task("label", name="a"), Task("other", name="b")]
MIXED_TASKS = [
    Task("label", name="a"),
    Task("other", "regression", name="b", loss_weight=0.5),
]
SMALL = {"hidden": (5, 3)}
ITEM = {"history": ["item", "kind"], "hidden": (5,)}


def model(family, features=FIELDS, tasks=(Task(),), activation="tanh", **options):
    return Model(family, features, tasks, options=options, activation=activation)


MODELS = [
    *(model(family) for family in ("linear", "fm", "afm")),
    model("fm", tasks=[Task(kind="regression")], groups=["1"]),
    *(
        model(family, **SMALL)
        for family in "wdl fnn mlp deepfm nfm fwfm ifm difm flen ccpm".split()
    ),
    *(
        model("mlp", activation=activation, **SMALL)
        for activation in ("relu", "sigmoid", "linear")
    ),
    model("fm", FIELDS[:4]),
    model("fwfm", hidden=()),
    model("dcn", depth=0, **SMALL),
    *(model("dcn", form=form, **SMALL) for form in ("vector", "matrix")),
    model("dcn", hidden=()),
    model("dcnmix", rank=2, **SMALL),
    *(
        model("xdeepfm", maps=(4, 3), split_half=split, **SMALL)
        for split in (True, False)
    ),
    *(
        model("autoint", depth=2, residual=residual, **SMALL)
        for residual in (True, False)
    ),
    *(
        model("fibinet", sharing=sharing, **SMALL)
        for sharing in ("all", "field", "pair")
    ),
    model("deepfefm", **SMALL),
    *(
        model("pnn", outer=outer, **SMALL)
        for outer in (None, "matrix", "vector", "number")
    ),
    *(
        model("edcn", bridge=bridge)
        for bridge in ("add", "multiply", "concatenate", "attend")
    ),
    model("fgcnn", sources=["f0", "f1", "f2", "f3"], channels=(2, 3), width=3, **SMALL),
    *(model("onn", normalize=normalize, **SMALL) for normalize in (True, False)),
    model("region_mixture", regions=3),
    model(
        "region_mixture",
        tasks=[Task(kind="regression")],
        regions=3,
        region_groups=["0"],
        learner_groups=["1"],
    ),
    model("shared_bottom", tasks=MIXED_TASKS, bottom=(4,), tower=(3,)),
    model("esmm", tasks=TWO_TASKS, tower=(3,)),
    model("mmoe", tasks=MIXED_TASKS, expert=(4,), tower=(), gate=(2,)),
    model("ple", tasks=TWO_TASKS, own=2, expert=(4,), tower=(3,)),
    *(
        model("din", HISTORY, normalize=normalize, **ITEM)
        for normalize in (True, False)
    ),
    model("bst", HISTORY, heads=2, depth=2, **ITEM),
    model("dien", HISTORY, **ITEM),
]


def make_batch(model, rng):
    """Build five encoded examples and random embedding rows. Token 4 is out of vocabulary."""
    columns = {"label": [0, 1, 1, 0, 1], "other": [0, 1, 0, 0, 1]}
    for feature in model.features:
        if isinstance(feature, CategoryList):
            # Max pooling an empty list yields a large negative value that would mask all other gradients.
            lengths = [max(length, feature.combiner == "max") for length in LENGTHS]
            values = [
                rng.permutation(5)[:length].astype(str).tolist() for length in lengths
            ]
            columns[weights_column_name(feature)] = [
                rng.random(length).tolist() for length in LENGTHS
            ]
        elif isinstance(feature, Embedded):
            values = rng.integers(5, size=5).astype(str).tolist()
        else:
            values = rng.random((5, feature.width) if feature.width > 1 else 5).tolist()
        columns[input_name(feature)] = values
    embedding_rows = [
        {
            "table_name": table,
            "token": str(token),
            "weights": rng.normal(0, 0.4, 1 + dim),
        }
        for table, dim in get_table_dims(model.features).items()
        for token in range(4)
    ]
    return pa.table(columns), embedding_rows


def random_layers(model, rng):
    return {
        key: value + rng.normal(0, 0.1, value.shape)
        for key, value in dry_run(model, {}, seed=1)[0].items()
    }


def test_model_cases_cover_all_families():
    components = {
        "pairs",
        "attention_pooling",
        "transformer",
        "interest_evolution",
        "session_interests",
        "generated_fields",
    }
    assert (
        BACKWARD_FUNCTIONS.keys()
        < {case.family for case in MODELS}
        == FAMILIES.keys() - components - {"dsin"}
    )


@pytest.mark.parametrize(
    "model",
    [
        model
        for model in MODELS
        if model.family in BACKWARD_FUNCTIONS and not model.options.get("outer")
    ],
    ids=lambda model: model.family,
)
def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(7)
    (batch, embedding_rows), layers = make_batch(model, rng), random_layers(model, rng)
    batch = batch.append_column("weight", pa.array([1.0, 0.5, 2.0, 1.0, 3.0]))

    def compute_loss_and_gradients():
        embeddings = LocalEmbeddings(pa.Table.from_pylist(embedding_rows))
        (result,) = sums.task_gradient(
            [batch[:2], batch[2:]], embeddings, model, layers, "weight"
        )
        row_grads = {
            (row["table_name"], row["token"]): row["gradient"]
            for row in result.to_pylist()
        }
        layer_grads = sums.rows_to_layers(
            result.drop_columns("weights").rename_columns({"gradient": "weights"}),
            layers,
        )
        return row_grads[sums.LOSS, "0"][0], row_grads, layer_grads

    _, row_grads, layer_grads = compute_loss_and_gradients()
    embedding_checks = [
        (weights, row_grads.get((table, token), [0])[: len(weights)])
        for table, token, weights in map(dict.values, embedding_rows)
    ]
    for params, gradient in [
        *embedding_checks,
        *((layers[key], layer_grads[key]) for key in layers),
    ]:
        perturbation = rng.normal(0, 1e-7, params.shape)
        losses = []
        for step in (perturbation, -2 * perturbation):
            params += step
            losses.append(compute_loss_and_gradients()[0])
        params += perturbation
        assert (gradient * perturbation).sum() == pytest.approx(
            (losses[0] - losses[1]) / 2, rel=1e-4, abs=1e-13
        )


@pytest.mark.parametrize("model", MODELS, ids=lambda model: model.family)
def test_predictions_are_invariant_to_batching_and_json_round_trip(model):
    rng = np.random.default_rng(8)
    (batch, embedding_rows), layers = make_batch(model, rng), random_layers(model, rng)
    examples = EncodedExamples(
        batch, model.features, LocalEmbeddings(pa.Table.from_pylist(embedding_rows))
    )

    def predict(model, indices):
        return model.forward(model.net(layers), examples.inputs(np.array(indices))[0])[
            model.tasks[-1].output("pred")
        ]

    reloaded = Model.from_json(json.loads(json.dumps(model.to_json())))
    assert np.allclose(
        predict(model, range(5)),
        [predict(reloaded, [i])[0] for i in range(5)],
        atol=1e-12,
    )


def test_field_interactions_return_expected_values():
    v = np.array([[[1.0, 2.0], [3.0, 4.0], [5.0, 6.0]]])
    layers = {
        ("m/pairs", "kernel"): np.array([[1.0], [2.0], [3.0]]),
        ("m/cross", "kernel"): np.array([[0.5], [0.25]]),
        ("m/cross", "bias"): np.zeros(2),
    }
    net = Net(layers, "m")
    assert interactions.bi_interaction(v).tolist() == [[23, 44]]
    assert interactions.inner_products(v).tolist() == [[11, 17, 39]]
    assert interactions.pair_products(v).tolist() == [[[3, 8], [5, 12], [15, 24]]]
    assert interactions.outer_products(net, "pairs", v, "number").tolist() == [
        [11, 34, 117]
    ]
    assert interactions.cross(net, "cross", v[:, 0], v[:, 0], "vector").tolist() == [
        [2, 4]
    ]


@pytest.mark.parametrize(
    ("combiner", "weights", "of_two", "of_none"),
    [
        ("sum", None, [4, 6], 0),
        ("mean", None, [2, 3], 0),
        ("max", None, [3, 4], -1e9),
        ("mean", "w", [1.231059, 1.731059], 0),
    ],
)
def test_sequence_pooling_returns_expected_values(combiner, weights, of_two, of_none):
    embeddings = np.array([[[1.0, 2], [3, 4], [9, 9]]] * 2)
    mask = np.array([[True, True, False], [False] * 3])
    sequence = PaddedSequence(
        embeddings, mask, np.array([[1.0, 2, 3]] * 2) if weights else None
    )
    pooled = sequence.pooled(CategoryList("a", combiner=combiner, weights=weights))
    assert np.allclose(pooled[:, 0], [of_two, [of_none] * 2])


@pytest.mark.parametrize(
    "declare",
    [
        lambda: model("unheard_of"),
        lambda: model("deepfm", []),
        lambda: model("deepfm", [Category("a", 4), Category("b", 8)]),
        lambda: model("deepfm", tasks=TWO_TASKS),
        lambda: model("mmoe"),
        lambda: model("mmoe", tasks=TWO_TASKS, experts=1),
        lambda: model("esmm", tasks=MIXED_TASKS),
        lambda: model("dcn", hidden=(), depth=0),
        lambda: model("dcn", form="tensor"),
        lambda: model("xdeepfm", maps=(3, 4)),
        lambda: model("edcn", temperature=0),
        lambda: model("region_mixture", regions=1),
        lambda: model("bst", HISTORY, heads=4, **ITEM),
    ],
)
def test_rejects_invalid_model_config(declare):
    with pytest.raises(ValueError):
        dry_run(declare(), {}, seed=0)
