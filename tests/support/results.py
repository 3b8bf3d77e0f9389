"""Helpers for running jobs and comparing their output rows."""

from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from itertools import count
from math import isclose
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest

from clickloom.plans import catalog

JOBS = catalog.jobs()


def collect_rows(df) -> list[dict]:
    """Collect a DataFrame as a list of row dicts."""
    return df.toArrow().to_pylist()


def run_selected(request, fixture: str, run) -> dict[str, Future]:
    """Call ``run(name)`` in a thread pool for each ``name`` parameter of the selected tests that use ``fixture``.

    Query planning dominates the runtime on small tables, so running jobs concurrently is much faster.
    """
    tests = (
        item
        for item in request.session.items
        if item.module is request.module and fixture in item.fixturenames
    )
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run, name)
            for name in {item.callspec.params["name"]: None for item in tests}
        }


@contextmanager
def stopping_at(
    owner: type, method: str, call: int, after: bool = False, expected: bool = True
):
    """Inject a failure at the given call (1-based) of a method, before or ``after`` the real method runs."""
    original = getattr(owner, method)
    call_counter = count(1)

    def failing_method(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, failing_method)
        with (
            pytest.raises(Exception, match="stopped on purpose")
            if expected
            else nullcontext()
        ):
            yield


def query_duckdb(query: str, data_dir: str) -> list[dict]:
    """Run a SQL query in DuckDB against the Parquet tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return connection.sql(query).to_arrow_table().to_pylist()


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(expected, (list, np.ndarray)):
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that columns and rows match, ignoring row order. Rows are paired by their non-float scalar columns."""
    assert len(actual) == len(expected)
    inexact_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, (float, list))
    }

    def sort_key(row):
        return [
            (value is None, value)
            for name, value in row.items()
            if name not in inexact_columns
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        for name in expected_row:
            assert _values_match(
                actual_row[name], expected_row[name], tolerance
            ), f"{name} of {actual_row} should be {expected_row[name]}"


def auc(labels, scores) -> float:
    """Compute ROC AUC using the rank-sum formula."""
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    num_positive = is_positive.sum()
    return (ranks[is_positive].sum() - num_positive * (num_positive + 1) / 2) / (
        num_positive * (~is_positive).sum()
    )
