"""Tests for linear model training with example blocks and sharded weights."""

import numpy as np
import pytest

from clickloom.sources import files
from clickloom.training import linear


def test_fits_large_model_without_collecting_weights_or_rewriting_examples(
    spark, monkeypatch
):
    examples_df = spark.range(0, 300, 1, 2).selectExpr(
        "id",
        "id % 7 + id % 3 * 0.5D + id % 2 AS label",
        "array(id % 7, 999999L) AS indices",
        "array(1D, id % 3) AS amounts",
    )
    writes, original_store = [], files.store
    monkeypatch.setattr(
        files,
        "store",
        lambda df, *args: writes.append(df.columns) or original_store(df, *args),
    )
    monkeypatch.setattr(
        linear, "_fit_vector", lambda *_: pytest.fail("the whole vector is collected")
    )
    monkeypatch.setattr(linear, "_STORED_EVERY", 2)
    fitted = linear.fit_linear(examples_df, "id", 1_000_000, "regression", l2=1e-5)
    assert len(writes) == 2 and len(fitted.objectives) > 2

    ids = np.arange(300)
    x = np.column_stack([np.ones(300), np.eye(7)[ids % 7], ids % 3])
    y = ids % 7 + ids % 3 * 0.5 + ids % 2
    ridge_weights = np.linalg.solve(
        x.T @ x / 300 + np.diag([0] + [1e-5] * 8), x.T @ y / 300
    )
    expected = dict(zip([linear.BIAS_INDEX, *range(7), 999_999], ridge_weights))
    assert dict(fitted.weights.collect()) == pytest.approx(expected, abs=0.05)
    min_objective = (
        np.mean((x @ ridge_weights - y) ** 2)
        + 1e-5 * ridge_weights[1:] @ ridge_weights[1:]
    )
    assert fitted.objectives[-1] == pytest.approx(min_objective, abs=1e-6)
