"""Multi-task model training on the census dataset."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom import runtime, training
from clickloom.features import Category
from clickloom.model import Model, Task
from clickloom.operators import sampling
from clickloom.plans import datasets
from clickloom.plans.training import steps
from clickloom.plans.training.steps import HOLDOUT_FRACTION, IS_TEST
from clickloom.sources import files
from clickloom.sources.outputs import Output
from clickloom.training import DEEP_ONLY, Settings

KEY = "line_no"
INCOME_AND_MARITAL = (
    Task("label_income", name="income"),
    Task("label_marital", name="marital"),
)
CENSUS_SETTINGS = replace(DEEP_ONLY, batch_size=4096)


def census_multitask_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = CENSUS_SETTINGS,
) -> DataFrame:
    """Train a three-expert MMoE model to predict high income and never-married status.

    Malformed and unlabelled lines are excluded and counted in the ``line_counts`` report.
    """
    output = Output(spark, output_dir)
    status = F.expr("if(status = 'ok' AND label_income IS NULL, 'unlabelled', status)")
    census_df = files.materialize(
        datasets.read_labelled_census(spark, data_dir).withColumn("status", status),
        "census",
    )
    split_df, dense_features, _ = runtime.run_concurrently(
        spark,
        lambda: sampling.split(
            census_df.filter("status = 'ok'"), KEY, HOLDOUT_FRACTION, HOLDOUT_FRACTION
        ),
        lambda: steps.scaled_features(
            census_df.filter("status IN ('ok', 'unlabelled')"), datasets.CENSUS_DENSE
        ),
        lambda: output.count_statuses("line_counts", census_df),
    )
    features = [*map(Category, datasets.CENSUS_CATEGORIES), *dense_features]
    model = Model("mmoe", features, INCOME_AND_MARITAL, options={"tower": ()})
    predictions_df = steps.train(
        output, model, training.stage(split_df, KEY, model), settings
    )
    return predictions_df.selectExpr(
        KEY, "label_income", "label_marital", IS_TEST, "pred_income", "pred_marital"
    )
