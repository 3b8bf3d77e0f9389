"""Compute metrics for deployed models from their prediction log. Redelivered rows are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions import losses, scalars
from clickloom.operators import metrics
from clickloom.sources import tables

IS_VALID_BINARY = (
    "task IN ('ctr', 'ctcvr') AND label IN (0, 1) AND pred BETWEEN 0 AND 1"
)
IS_VALID_RATING = (
    f"task = 'rating' AND {scalars.is_finite('label')} AND {scalars.is_finite('pred')}"
)
IS_VALID_PREDICTION = f"({IS_VALID_BINARY}) OR ({IS_VALID_RATING})"
TASK_LOSS = f"if(task = 'rating', {losses.squared_error('label', 'pred')}, {losses.log_loss('label', 'pred')})"

_GROUP_COLUMNS = ("model_name", "task")


def _read_predictions(
    spark: SparkSession, data_dir: str, condition: str, *extra_exprs: str
) -> DataFrame:
    predictions = tables.SERVED_PREDICTIONS.read(spark, data_dir).filter(condition)
    return predictions.selectExpr(
        "prediction_id", *_GROUP_COLUMNS, "label", "pred", *extra_exprs
    ).distinct()


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss, exact AUC and calibration of click and conversion predictions, per model and task."""
    return metrics.compute_means_and_auc(
        _read_predictions(spark, data_dir, IS_VALID_BINARY), _GROUP_COLUMNS, TASK_LOSS
    ).selectExpr(
        *_GROUP_COLUMNS,
        "n",
        "bigint(positives) AS positives",
        "label_mean",
        "prediction_mean",
        "loss AS log_loss",
        "auc",
    )


def auc_thresholds(
    spark: SparkSession, data_dir: str, thresholds: int = 200
) -> DataFrame:
    """Approximate AUC per model and task from confusion counts at fixed thresholds, as streaming metrics do."""
    return metrics.compute_threshold_auc(
        _read_predictions(spark, data_dir, IS_VALID_BINARY), _GROUP_COLUMNS, thresholds
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE, MAE and calibration of rating predictions, per model."""
    return metrics.compute_means(
        _read_predictions(spark, data_dir, IS_VALID_RATING), ["model_name"], TASK_LOSS
    ).selectExpr(
        "model_name", "n", "loss AS mse", "mae", "label_mean", "prediction_mean"
    )


def weighted_task_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted loss, calibration and AUC, per model and task.

    Missing sample weights default to 1. Rows with zero or negative weight are excluded.
    """
    weighted_df = _read_predictions(
        spark,
        data_dir,
        IS_VALID_PREDICTION,
        f"{scalars.finite_or('sample_weight', 1)} AS weight",
    )
    score_expr = "if(task = 'rating', NULL, pred)"
    return metrics.compute_means_and_auc(
        weighted_df.filter("weight > 0"),
        _GROUP_COLUMNS,
        TASK_LOSS,
        "weight",
        score_expr,
    ).selectExpr(
        *_GROUP_COLUMNS,
        "weight_sum",
        "label_mean",
        "prediction_mean",
        "loss",
        "if(task = 'rating', NULL, auc) AS auc",
    )
