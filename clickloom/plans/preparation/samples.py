"""Validate, split, weight and batch training samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickloom.features import Category, CategoryList, Dense, Feature
from clickloom.operators import sampling, validation
from clickloom.plans import datasets
from clickloom.sources import tables
from clickloom.sources.outputs import Output

_SEQUENCE_OPTIONS = {"maxlen": datasets.HISTORY_LENGTH, "length": "seq_length"}
SAMPLE_FEATURES = (
    Category("user_id", 10),
    Category("gender", 4, size=2),
    Category("item_id", 8),
    Category("cate_id", 4, size=41),
    Dense("pay_score"),
    CategoryList("hist_item_id", 8, table="item_id", **_SEQUENCE_OPTIONS),
    CategoryList(
        "hist_cate_id",
        4,
        table="cate_id",
        size=41,
        weights="hist_weight",
        **_SEQUENCE_OPTIONS,
    ),
)


def model_inputs_validate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: Sequence[Feature] = SAMPLE_FEATURES,
) -> DataFrame:
    """Validate history samples against the declared features and list each sample's invalid columns.

    Valid samples are written with the declared columns; invalid ones are quarantined.
    """
    validated_df = validation.validate(
        tables.HISTORY_SAMPLES.read(spark, data_dir), "sample_id", features
    )
    written_df = Output(spark, output_dir).screened(
        "samples", validated_df, "size(failed) = 0"
    )
    return written_df.selectExpr("sample_id", "failed", "size(failed) = 0 AS is_valid")


def train_validation_test_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 2020
) -> DataFrame:
    """Hold out a random 20% of the ad log for testing and split the rest, in order, into training and validation.

    The output is written with all columns, partitioned by subset.
    """
    split_df = sampling.split(
        tables.AD_LOG.read(spark, data_dir), "impression_id", 0.2, 0.2, seed=seed
    )
    return (
        Output(spark, output_dir)
        .table("subsets", split_df, ["subset"])
        .select("impression_id", "label", "subset")
    )


def class_balance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sample weight per labelled mobile impression that balances the click and non-click classes."""
    return sampling.balance_classes(
        tables.MOBILE_LOG.read_distinct(spark, data_dir, "click"), "click"
    )


def epoch_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int = 256,
    epochs: int = 10,
    seed: int = 1024,
) -> DataFrame:
    """Shuffle the labelled ad log into batches and write them with features and label, partitioned by epoch."""
    labelled_df = tables.AD_LOG.read_spread(spark, data_dir).filter(
        datasets.LABELLED_FILTER
    )
    batches = sampling.build_shuffled_batches(
        labelled_df, "impression_id", batch_size, epochs, seed
    )
    written_df = Output(spark, output_dir).table("batches", batches, ["epoch"])
    return written_df.select("epoch", "impression_id", "label", "batch_no", "slot")
