"""Test that intermediate tables are deleted as soon as the result that depends on them is materialized."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from clickloom.llm.scratch import stored, materialize_with_cleanup


def is_on_disk(df):
    return Path(urlparse(df.inputFiles()[0]).path).exists()


def test_cleanup_removes_only_intermediate_tables(spark):
    input_df = stored(spark.range(5), "given")
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(stored(input_df.filter("id > 1"), "step"))
        return intermediate_dfs[0].selectExpr("sum(id) AS total")

    result = materialize_with_cleanup(spark, build, "total")
    assert result.collect() == [(9,)]
    assert [is_on_disk(df) for df in (input_df, *intermediate_dfs, result)] == [
        True,
        False,
        True,
    ]


def test_failed_build_cleans_up_without_affecting_later_tables(spark):
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(stored(spark.range(5), "step"))
        raise ValueError("stopped")

    with pytest.raises(ValueError, match="stopped"):
        materialize_with_cleanup(spark, build, "total")
    later_df = stored(spark.range(5), "later")
    assert (
        not is_on_disk(intermediate_dfs[0])
        and "towards" not in later_df.inputFiles()[0]
    )
