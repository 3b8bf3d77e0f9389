"""Batch scoring of any table with a model trained by clickloom."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom import runtime
from clickloom.sources import files
from clickloom.sources.outputs import Output
from clickloom.sources.weights import load_model


def score_with_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str,
    key: str,
) -> DataFrame:
    """Score the Parquet table at ``data_dir`` with the latest model in ``model_dir``.

    The table must contain the ``key`` column and the raw columns that the model was trained on.
    """
    input_df = runtime.spread(spark.read.parquet(files.literal_pattern(data_dir)), key)
    return Output(spark, output_dir).table(
        "predictions", load_model(spark, model_dir).predict(input_df, [key])
    )
