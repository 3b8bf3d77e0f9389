"""Online learning on the mobile log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions import sql
from clickloom.plans import datasets
from clickloom.plans.streams import FILES_PER_BATCH
from clickloom.sources import tables
from clickloom.sources.outputs import Output
from clickloom.streaming.batches import run_available_now
from clickloom.streaming.online import OnlineLearner

_HOUR_CODE_PATTERN = r"\A([0-9]{6})[0-9]{2}\z"


def stream_online_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    rate: float = 0.1,
) -> DataFrame:
    """Train a linear click model day by day, and return the predictions made before training on each day.

    Each labelled impression with a valid hour code is used once, however late it arrives. Late data
    triggers retraining on its day and all subsequent days.
    """
    output = Output(spark, output_dir)
    day_code_expr = (
        f"regexp_extract(hour_code, {sql.text(_HOUR_CODE_PATTERN)}, 1) AS day_code"
    )
    log_df = tables.MOBILE_LOG.read_stream(spark, data_dir, files_per_batch)
    valid_df = log_df.selectExpr(
        "id", day_code_expr, "click", *datasets.MOBILE_COLUMNS
    ).filter("click IN (0, 1) AND day_code != ''")
    learner = OnlineLearner(spark, output.path("model"), valid_df.schema.toDDL(), rate)
    run_available_now(valid_df, output.path("checkpoint"), learner.write)
    return learner.predictions()
