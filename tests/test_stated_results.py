"""Every job with a reference SQL query matches that query's result in DuckDB."""

import pytest

from clickloom.plans.catalog import get_job_sql
from tests.support.results import (
    JOBS,
    assert_same_rows,
    collect_rows,
    run_selected,
    query_duckdb,
)

pytestmark = pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_job_sql(job)]
)


@pytest.fixture(scope="module")
def broadcast(request, spark, odd_dir):
    return run_selected(
        request, "broadcast", lambda name: collect_rows(JOBS[name](spark, odd_dir))
    )


@pytest.fixture(scope="module")
def shuffled(request, strained, odd_dir):
    return run_selected(
        request, "shuffled", lambda name: collect_rows(JOBS[name](strained, odd_dir))
    )


@pytest.fixture(scope="module")
def of_nothing(request, spark, empty_dir):
    return run_selected(
        request, "of_nothing", lambda name: collect_rows(JOBS[name](spark, empty_dir))
    )


def test_matches_duckdb_on_edge_cases(name, broadcast, odd_dir):
    expected = query_duckdb(get_job_sql(JOBS[name]), odd_dir)
    assert expected
    assert_same_rows(broadcast[name].result(), expected)


def test_matches_duckdb_with_broadcast_disabled(name, shuffled, odd_dir):
    assert_same_rows(
        shuffled[name].result(), query_duckdb(get_job_sql(JOBS[name]), odd_dir)
    )


def test_matches_duckdb_on_empty_tables(name, of_nothing, empty_dir):
    assert_same_rows(
        of_nothing[name].result(), query_duckdb(get_job_sql(JOBS[name]), empty_dir)
    )
