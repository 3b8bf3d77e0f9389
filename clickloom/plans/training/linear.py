"""Purely linear models, fitted to convergence.

Each job writes and returns the ``weights`` table, and reports the ``objectives`` per iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom import runtime
from clickloom.functions import sql
from clickloom.model import BINARY, REGRESSION
from clickloom.operators import encoding, scaling
from clickloom.plans import datasets
from clickloom.sources import tables
from clickloom.sources.outputs import Output
from clickloom.training.linear import BIAS_INDEX, LinearFit, fit_linear


def _write_linear_fit(
    output: Output,
    fit_result: LinearFit,
    token_index_df: DataFrame,
    dense_indices: dict[str, int],
) -> DataFrame:
    dense_and_bias_rows = [
        (feature, "", index)
        for feature, index in {**dense_indices, "bias": BIAS_INDEX}.items()
    ]
    feature_index_df = token_index_df.union(
        runtime.create_small_dataframe(
            output.spark,
            dense_and_bias_rows,
            "feature string, token string, token_id bigint",
        )
    )
    weights_df = feature_index_df.join(
        fit_result.weights.withColumnRenamed("index", "token_id"), "token_id"
    )
    output.report("objectives", fit_result.objectives)
    return output.table("weights", weights_df.select("feature", "token", "weight"))


def linear_click_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, l2: float = 1e-5
) -> DataFrame:
    """Fit a logistic regression click model on one-hot encoded ad categories and scaled counts.

    Fails unless both classes are present. The scaling ranges are saved in the ``ranges`` report.
    """
    output = Output(spark, output_dir)
    labelled_df = tables.AD_LOG.read(spark, data_dir).filter(datasets.LABELLED_FILTER)
    one_hot, ranges = runtime.run_concurrently(
        spark,
        lambda: encoding.one_hot_encode(
            labelled_df, "impression_id", tables.AD_CATEGORIES
        ),
        lambda: scaling.fit_ranges(labelled_df, tables.AD_DENSE),
    )
    dense_indices = {column: index for index, column in enumerate(ranges, one_hot.size)}
    examples_df = one_hot.rows.selectExpr(
        "impression_id",
        "label",
        f"concat(indices, {sql.array(f'{index}L' for index in dense_indices.values())}) AS indices",
        f"concat(amounts, {sql.array(scaling.scaled(ranges))}) AS amounts",
    )
    fit_result = fit_linear(
        examples_df, "impression_id", one_hot.size + len(dense_indices), BINARY, l2
    )
    output.report("ranges", ranges)
    return _write_linear_fit(output, fit_result, one_hot.positions, dense_indices)


def linear_rating_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, l2: float = 1e-5
) -> DataFrame:
    """Fit a linear rating model on one-hot encoded user and movie features, plus mean-pooled genres."""
    ratings_df = datasets.with_genre_list(
        tables.MOVIE_RATINGS.read(spark, data_dir)
    ).filter("rating IS NOT NULL")
    one_hot = encoding.one_hot_encode(
        ratings_df, "rating_id", datasets.RATING_FEATURES, "genres"
    )
    fit_result = fit_linear(
        one_hot.rows.withColumnRenamed("rating", "label"),
        "rating_id",
        one_hot.size,
        REGRESSION,
        l2,
    )
    return _write_linear_fit(
        Output(spark, output_dir), fit_result, one_hot.positions, {}
    )
