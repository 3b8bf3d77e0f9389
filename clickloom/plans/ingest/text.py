"""Ingest CSV data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.plans import datasets
from clickloom.sources import delimited, tables
from clickloom.sources.outputs import Output


def ratings_csv_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    line_breaks_in_fields: bool = True,
) -> DataFrame:
    """Load a directory of ratings CSV files, with a header and quoted titles, into a typed table.

    The job fails if a header does not match the declared schema. Each file is read by a single task, unless
    ``line_breaks_in_fields`` is false, which lets Spark split large files.
    """
    ratings = delimited.read_csv(
        spark, data_dir, tables.MOVIE_RATINGS.schema, line_breaks_in_fields
    )
    return Output(spark, output_dir).table("ratings", ratings)


def census_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the headerless census lines into named, typed fields.

    Lines with the wrong field count or a malformed number are quarantined with their status and raw text.
    """
    parsed_df = datasets.census(spark, data_dir).withColumn(
        "line", F.expr("if(status = 'ok', NULL, line)")
    )
    return (
        Output(spark, output_dir)
        .screened("census", parsed_df, "status = 'ok'")
        .drop("line")
    )
