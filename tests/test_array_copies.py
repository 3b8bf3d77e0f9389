"""Peak memory tests. Model code runs for every example in every epoch, so it must avoid unnecessary array copies."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from clickloom import Category, CategoryList, Model
from clickloom.networks import interactions, tabular
from clickloom.networks.examples import LocalEmbeddings
from clickloom.networks.inputs import Inputs
from clickloom.networks.layers import ACTIVATIONS, Net
from clickloom.operators.scoring import dry_run
from clickloom.training import shards, sums


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("activation", ACTIVATIONS)
def test_hidden_layer_allocates_one_array_and_does_not_mutate_input(activation):
    net = Net({}, "own", activation, np.random.default_rng(1))
    inputs = np.ones((2048, 4))
    hidden, peak = measure_peak_memory(lambda: net.hidden("first", inputs, 128))
    assert peak < 1.5 * hidden.nbytes and (inputs == 1).all()
    assert np.allclose(
        hidden, ACTIVATIONS[activation](inputs @ net.layers["own/first", "kernel"])
    )


def test_mix_experts_uses_single_accumulator():
    experts = [np.full((1024, 128), value) for value in (1.0, 2.0, 8.0)]
    gate = np.tile([0.5, 0.25, 0.25], (1024, 1))
    mixture, peak = measure_peak_memory(lambda: interactions.mix_experts(experts, gate))
    assert (
        peak < 2.5 * mixture.nbytes and (mixture == 3).all() and (experts[0] == 1).all()
    )


def test_bi_interaction_sums_pair_products_without_copying_fields():
    fields = np.random.default_rng(2).normal(size=(256, 21, 16))
    pooled, peak = measure_peak_memory(lambda: interactions.bi_interaction(fields))
    assert peak < fields.nbytes / 2 and np.allclose(
        pooled, interactions.pair_products(fields).sum(1)
    )


def test_attention_gradient_uses_bounded_memory():
    features = [
        Category("item", 4),
        CategoryList("hist_item", 4, table="item", combiner=None),
    ]
    model = Model("din", features, options={"history": ["item"], "hidden": (8,)})
    batch = pa.table(
        {
            "label": [0, 1] * 128,
            "input_item": ["1"] * 256,
            "input_hist_item": [["1"] * 32] * 256,
        }
    )
    embeddings = LocalEmbeddings(
        pa.table({"table_name": ["item"], "token": ["1"], "weights": [[0.1] * 5]})
    )
    layers, _ = dry_run(model, {}, seed=3)
    (gradient,), peak = measure_peak_memory(
        lambda: list(sums.task_gradient([batch], embeddings, model, layers))
    )
    assert peak < 12 << 20 and gradient["uses"][0].as_py() == 256 * 33


def test_adagrad_step_accumulates_block_gradients_incrementally():
    size, num_blocks = 4096, 64
    working_set = shards._WorkingSet(
        layers=["1"],
        routes={
            0: {block: np.array([0, 1 + block % 2]) for block in range(num_blocks)}
        },
        offsets=np.array([0, size, size + 2, size + 4]),
        **dict.fromkeys(("first_rate", "rate", "penalty"), np.ones(3)),
        **dict.fromkeys(("is_linear", "is_loss"), np.zeros(3, bool)),
        weights=np.zeros(size + 4, np.float32),
        squares=np.zeros(size + 4),
        moved=np.zeros(3),
    )
    grads = [
        (0, shards._Gradient(block, np.array([0, 1]), np.ones(size + 2)))
        for block in range(num_blocks)
    ]
    _, peak = measure_peak_memory(
        lambda: list(
            shards._apply_adagrad_step([(0, working_set), *grads], batch=0, batches=1)
        )
    )
    assert peak < 8 * size * num_blocks / 2
    assert list(working_set.squares) == [64**2] * size + [32**2] * 4 and list(
        working_set.moved
    ) == [0, -32, -32]


def with_random_layers(forward):
    rng = np.random.default_rng(4)
    forward(init_net := Net({}, "own", create=rng))
    return Net(
        {
            key: rng.normal(0, 0.3, layer.shape)
            for key, layer in init_net.layers.items()
        },
        "own",
    )


def wide_inputs():
    features = [Category(f"field{i}", 4) for i in range(26)]
    return Inputs(
        features,
        np.random.default_rng(5).normal(size=(256, 26, 5)),
        {},
        np.zeros((256, 0)),
    )


def test_field_attention_does_not_materialize_scores_for_full_batch():
    x = wide_inputs()
    net = with_random_layers(lambda init_net: tabular.difm(init_net, x))
    assert measure_peak_memory(lambda: tabular.difm(net, x))[1] < 256 * 8 * 26 * 26 * 8
    for scaled in (True, False):
        args = (net, "{}", x.fields, 8, 8, scaled)
        assert np.allclose(
            interactions.field_attention(*args),
            interactions.self_attention(*args),
            0,
            1e-12,
        )


def test_bilinear_scores_do_not_materialize_all_pair_vectors():
    x = wide_inputs()
    net = with_random_layers(lambda init_net: tabular.deepfefm(init_net, x, hidden=()))
    assert (
        measure_peak_memory(lambda: tabular.deepfefm(net, x, hidden=()))[1]
        < 256 * 325 * 4 * 8
    )
    args = (net, "pairs", x.fields)
    assert np.allclose(
        interactions.bilinear_scores(*args),
        interactions.bilinear(*args).sum(2),
        0,
        1e-12,
    )


def test_cin_does_not_materialize_products_for_full_batch():
    x = wide_inputs()
    net = with_random_layers(lambda init_net: tabular.xdeepfm(init_net, x))
    outputs, peak = measure_peak_memory(lambda: tabular.xdeepfm(net, x))
    assert peak < 256 * 4 * 26 * 64 * 8 / 2
    last_row_outputs = tabular.xdeepfm(
        net, Inputs(x.declared, x.rows[-1:], {}, x.numbers[-1:])
    )
    assert outputs["cin_logit"][-1] == pytest.approx(
        last_row_outputs["cin_logit"][0], rel=1e-12
    )
