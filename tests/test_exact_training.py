"""Tests for full-batch gradient descent and linear model fitting against single-node reference implementations."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from clickloom.operators import encoding
from clickloom.plans.datasets import RATING_FEATURES
from clickloom.sources import outputs, tables
from clickloom.training.descent import DescentConfig
from clickloom.training.linear import BIAS_INDEX, fit_linear
from tests.support import formulas, odd_tables
from tests.support.formulas import sigmoid, token
from tests.support.odd_tables import read
from tests.support.results import JOBS, assert_same_rows, collect_rows, stopping_at

DEEP_LAYERS = ["deepfm/dnn.0", "deepfm/dnn.1", "deepfm/dnn.2", "deepfm/head"]


def read_labelled_ads(data_dir):
    return [row for row in read(data_dir, "ad_log") if row["label"] in (0, 1)]


def summed_loss_and_gradient(saved, rows, deep):
    """Compute the summed log loss and its gradient by manual backpropagation.

    Gradients are keyed by ``(attribute of saved, key within that attribute)``.
    """
    ads = [formulas.AdImpression(saved, row) for row in rows]
    labels = np.array([row["label"] for row in rows])
    activations = [np.array([ad.x for ad in ads])]
    for layer in DEEP_LAYERS[:-1]:
        activations.append(formulas.relu(saved(layer, activations[-1])))
    logits = (
        np.array([ad.linear + ad.products.sum() for ad in ads])
        + deep * saved(DEEP_LAYERS[-1], activations[-1])[:, 0]
    )
    errors = sigmoid(logits) - labels
    gradient = defaultdict(float)

    delta = errors[:, None] * deep
    for layer, layer_input in zip(DEEP_LAYERS[::-1], activations[::-1]):
        gradient["kernel", layer], gradient["bias", layer] = (
            layer_input.T @ delta,
            delta.sum(0),
        )
        delta = (
            delta
            @ saved.kernel[layer].T
            * (1 if layer == DEEP_LAYERS[0] else layer_input > 0)
        )
    gradient["kernel", "ad/linear"] = np.array([ad.d for ad in ads]).T @ errors[:, None]
    gradient["bias", "ad/linear"] = errors.sum()
    for ad, error, input_grad in zip(ads, errors, delta):
        for field, key in enumerate(ad.keys):
            if key in saved.weights:
                gradient["weights", key] += error
                gradient["vectors", key] += (
                    error * (ad.v.sum(0) - ad.v[field])
                    + input_grad[4 * field : 4 * field + 4]
                )
    return (np.logaddexp(0, logits) - labels * logits).sum(), gradient


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_gradient_steps_match_backpropagation_after_restart(
    request, session, odd_dir, tmp_path
):
    saved = formulas.SavedWeights(odd_dir)
    rows = read_labelled_ads(odd_dir)
    expected = []
    for step in range(6):
        loss, gradient = summed_loss_and_gradient(saved, rows, deep=True)
        grad_norm = sum(np.sum(grad**2) for grad in gradient.values()) ** 0.5
        expected.append(
            {
                "step": step,
                "log_loss": loss / len(rows),
                "gradient_norm": grad_norm / len(rows),
            }
        )
        for (attr, key), grad in gradient.items():
            getattr(saved, attr)[key] -= 0.01 * grad / len(rows)

    job_args = request.getfixturevalue(session), odd_dir, str(tmp_path)
    with stopping_at(outputs.PendingVersion, "commit", 3):
        JOBS["deepfm_gradient_steps"](*job_args)
    assert_same_rows(collect_rows(JOBS["deepfm_gradient_steps"](*job_args)), expected)


def test_diverged_model_is_not_saved(spark, tiny_dir, tmp_path):
    config = DescentConfig(steps=1, embedding_rate=1e200, layer_rate=1e200)
    losses = (
        JOBS["deepfm_gradient_steps"](spark, tiny_dir, str(tmp_path), config)
        .toPandas()
        .log_loss
    )
    assert list(np.isfinite(losses)) == [True, False]
    assert not outputs.list_versions(spark, str(tmp_path / "model"))


def test_finetuning_matches_adagrad_after_restart(spark, odd_dir, tmp_path):
    saved = formulas.SavedWeights(odd_dir)
    accumulators = defaultdict(lambda: 0.1)
    for _ in range(5):
        for (attr, key), grad in summed_loss_and_gradient(
            saved, read_labelled_ads(odd_dir), deep=False
        )[1].items():
            accumulators[attr, key] += grad**2
            learning_rate = {"weights": 0.005, "vectors": 0.01}.get(attr, 0)
            getattr(saved, attr)[key] -= (
                learning_rate * grad / np.sqrt(accumulators[attr, key])
            )
    expected = [
        {
            "table_name": table,
            "token": value,
            "linear_weight": weight,
            "embedding": saved.vectors[table, value],
        }
        for (table, value), weight in saved.weights.items()
        if table.startswith("ad/")
    ]
    with stopping_at(outputs.PendingVersion, "commit", 2):
        JOBS["fm_finetune_merge"](spark, odd_dir, str(tmp_path))
    assert_same_rows(
        collect_rows(JOBS["fm_finetune_merge"](spark, odd_dir, str(tmp_path))), expected
    )
    assert outputs.read_table(
        spark, str(tmp_path / "embedding_weights")
    ).count() == len(saved.weights)


def objective_and_minimum(examples, labels, weights, bias_key, is_binary, l2):
    """Return the objective at ``weights`` and its minimum, found by Newton's method.

    Each example maps feature keys to feature values.
    """
    assert weights.keys() == {bias_key}.union(*examples)
    x = np.array(
        [
            [1.0 if key == bias_key else example.get(key, 0.0) for key in weights]
            for example in examples
        ]
    )
    y, w, penalty = (
        np.array(labels),
        np.array(list(weights.values())),
        l2 * np.array([k != bias_key for k in weights]),
    )

    def objective():
        z = x @ w
        return (
            np.mean(np.logaddexp(0, z) - y * z if is_binary else (z - y) ** 2)
            + penalty @ w**2
        )

    fitted_loss = objective()
    for _ in range(4):
        p = sigmoid(x @ w)
        grad, hess = (p - y, p * (1 - p)) if is_binary else (2 * (x @ w - y), 2)
        w = w - np.linalg.solve(
            x.T * hess @ x / len(y) + np.diag(2 * penalty),
            x.T @ grad / len(y) + 2 * penalty * w,
        )
    return fitted_loss, objective()


def fitted_weights(df):
    return {(row["feature"], row["token"]): row["weight"] for row in collect_rows(df)}


def test_linear_click_model_converges_to_minimum(spark, odd_dir, tmp_path):
    rows = read_labelled_ads(odd_dir)
    dense_values = np.array(
        [
            [formulas.finite_or_zero(row[name]) for name in tables.AD_DENSE]
            for row in rows
        ]
    )
    examples = [
        {(name, token(row[name])): 1 for name in tables.AD_CATEGORIES}
        | {(name, ""): value for name, value in zip(tables.AD_DENSE, scaled_values)}
        for row, scaled_values in zip(
            rows, (dense_values - dense_values.min(0)) / np.ptp(dense_values, axis=0)
        )
    ]
    weights = fitted_weights(JOBS["linear_click_fit"](spark, odd_dir, str(tmp_path)))
    loss, min_loss = objective_and_minimum(
        examples, [row["label"] for row in rows], weights, ("bias", ""), True, 1e-5
    )
    assert min_loss <= loss < min_loss + 2e-4
    assert outputs.read_report(spark, str(tmp_path / "objectives"))[
        -1
    ] == pytest.approx(loss)


def test_linear_rating_model_converges_to_minimum(spark, odd_dir, tmp_path):
    rows = [row for row in read(odd_dir, "movie_ratings") if row["rating"] is not None]
    examples = []
    for row in rows:
        genre_counts = Counter(
            [] if row["genres"] is None else row["genres"].split("|")
        )
        genre_features = {
            ("genres", genre): count / genre_counts.total()
            for genre, count in genre_counts.items()
        }
        examples.append(
            {(name, token(row[name])): 1 for name in RATING_FEATURES} | genre_features
        )
    weights = fitted_weights(JOBS["linear_rating_fit"](spark, odd_dir, str(tmp_path)))
    ratings = [row["rating"] for row in rows]
    loss, min_loss = objective_and_minimum(
        examples, ratings, weights, ("bias", ""), False, 1e-5
    )
    assert min_loss <= loss < min_loss + 2e-4
    assert outputs.read_report(spark, str(tmp_path / "objectives"))[
        -1
    ] == pytest.approx(loss)


@pytest.mark.parametrize(
    ("kind", "label"), [("binary", "int(rating > 3)"), ("regression", "rating")]
)
def test_linear_fit_converges_when_weights_exceed_broadcast_threshold(
    configured, tiny_dir, kind, label
):
    ratings_df = tables.MOVIE_RATINGS.read(
        configured({"spark.clickloom.broadcastBytes": 0}), tiny_dir
    )
    train_df = ratings_df.where("rating > 0").selectExpr(
        "rating_id", f"{label} AS label", "gender", "age", "occupation"
    )
    encoded = encoding.one_hot_encode(
        train_df, "rating_id", ["gender", "age", "occupation"]
    )
    model = fit_linear(encoded.rows, "rating_id", encoded.size, kind, l2=1e-5)
    rows = collect_rows(encoded.rows)
    vectors = [dict(zip(row["indices"], row["amounts"])) for row in rows]
    labels = [row["label"] for row in rows]
    weights = dict(model.weights.collect())
    loss, min_loss = objective_and_minimum(
        vectors, labels, weights, BIAS_INDEX, kind == "binary", 1e-5
    )
    assert min_loss <= loss < min_loss + 5e-4
    assert model.objectives == sorted(model.objectives, reverse=True)
    assert model.objectives[-1] == pytest.approx(loss)


def test_click_model_requires_both_classes(spark, tiny_dir, tmp_path):
    clicked_rows = [row for row in read(tiny_dir, "ad_log") if row["label"] != 0]
    with pytest.raises(ValueError, match="both labels"):
        JOBS["linear_click_fit"](
            spark,
            odd_tables.copy_with_overrides(tiny_dir, tmp_path, ad_log=clicked_rows),
        )


@pytest.mark.parametrize(("rating", "bias"), [(4, 4.0), (None, 0.0)])
def test_constant_or_null_ratings_fit_bias_only_model(
    spark, tiny_dir, tmp_path, rating, bias
):
    rows = [{**row, "rating": rating} for row in read(tiny_dir, "movie_ratings")]
    data_dir = odd_tables.copy_with_overrides(tiny_dir, tmp_path, movie_ratings=rows)
    weights = fitted_weights(JOBS["linear_rating_fit"](spark, data_dir))
    assert weights.pop(("bias", "")) == bias and not any(weights.values())
