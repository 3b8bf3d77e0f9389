"""Read and write fixed-length training records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import sampling
from clickloom.plans import datasets
from clickloom.plans.preparation.encoded import fit_and_encode
from clickloom.sources import tables
from clickloom.sources.outputs import Output


def example_records_read(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse training records against their schema and extract the label.

    Valid records are written partitioned by file set; invalid ones are quarantined with their status and content.
    """
    parsed_df = datasets.AD_RECORD.parse(
        tables.EXAMPLE_RECORDS.read_spread(spark, data_dir)
    )
    # Not every string is a valid directory name, so unexpected sets share a partition and file_set stays in the files.
    partition_expr = "if(file_set IN ('train', 'test'), file_set, 'other') AS subset"
    records = parsed_df.selectExpr(
        "* EXCEPT (features)",
        "if(status = 'ok', NULL, features) AS features",
        partition_expr,
    )
    written_df = Output(spark, output_dir).screened(
        "records", records, "status = 'ok'", ["subset"]
    )
    return written_df.drop("features", "subset")


def example_records_write(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 2020
) -> DataFrame:
    """Export the labelled, encoded ad log as train and test records, then read them back and return them.

    Records are Parquet rows with one typed column per feature, partitioned by file set.
    """
    output = Output(spark, output_dir)
    log_df = tables.AD_LOG.read(spark, data_dir)
    encoded_df = fit_and_encode(
        log_df,
        "impression_id",
        ["label"],
        tables.AD_CATEGORIES,
        tables.AD_DENSE,
        output,
    )
    split_df = sampling.split(
        encoded_df.filter(datasets.LABELLED_FILTER),
        "impression_id",
        test_share=0.2,
        seed=seed,
    )
    records = datasets.AD_RECORD.to_columns(
        split_df.withColumnRenamed("subset", "file_set"), "impression_id", "file_set"
    )
    return datasets.AD_RECORD.from_columns(
        output.table("records", records, ["file_set"]), "impression_id", "file_set"
    )
