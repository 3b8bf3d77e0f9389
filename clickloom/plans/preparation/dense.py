"""Transform and bucketize the ad log's dense features."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from clickloom import runtime
from clickloom.operators import scaling
from clickloom.sources import tables
from clickloom.sources.outputs import Output

POWERS_OF_TEN = (1, 10, 100, 1000)


def standardize(value: Column) -> Column:
    """Apply a fixed shift and scale. This is the default transform."""
    return (value - 3.0) / 4.2


def dense_transform(
    spark: SparkSession,
    data_dir: str,
    functions: Mapping[str, Callable[[Column], Column]] | None = None,
    boundaries: scaling.Boundaries | None = None,
) -> DataFrame:
    """Apply a function and bucket boundaries per feature, defaulting to ``standardize`` and ``POWERS_OF_TEN``."""
    functions = dict.fromkeys(tables.AD_DENSE, standardize) | dict(functions or {})
    boundaries = dict.fromkeys(tables.AD_DENSE, POWERS_OF_TEN) | dict(boundaries or {})
    return tables.AD_LOG.read(spark, data_dir).select(
        "impression_id",
        scaling.transformed(functions).alias("transformed"),
        scaling.bucketed(boundaries).alias("buckets"),
    )


def dense_quantile_buckets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute approximate deciles of the heavy-tailed count features, with exact cumulative row counts.

    Writes the ``boundaries`` and per-impression ``buckets`` tables, and returns ``boundaries``.
    """
    output = Output(spark, output_dir)
    log_df = tables.AD_LOG.read_spread(spark, data_dir)
    deciles = scaling.fit_quantiles(log_df, tables.AD_DENSE, buckets=10)
    decile_counts = scaling.count_at_boundaries(log_df, deciles).withColumnRenamed(
        "place", "decile"
    )
    buckets = log_df.select("impression_id", scaling.bucketed(deciles).alias("buckets"))
    boundaries, _ = runtime.run_concurrently(
        spark,
        lambda: output.table("boundaries", decile_counts),
        lambda: output.table("buckets", buckets),
    )
    return boundaries
