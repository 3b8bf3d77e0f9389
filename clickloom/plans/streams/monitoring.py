"""Streaming metrics for deployed models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import metrics
from clickloom.plans.evaluation.served import TASK_LOSS, IS_VALID_PREDICTION
from clickloom.plans.streams import FILES_PER_BATCH
from clickloom.sources import tables
from clickloom.sources.batch_table import BatchTable
from clickloom.sources.outputs import Output
from clickloom.streaming.batches import run_available_now

_GROUP_COLUMNS = ["hour_start", "model_name", "task"]
_HOUR_START = "timestamp_micros(unix_micros(served_at) - pmod(unix_micros(served_at), 3600000000)) AS hour_start"


def _aggregate_hourly_metrics(predictions_df: DataFrame) -> DataFrame:
    metrics_df = metrics.compute_means(
        predictions_df.distinct(), _GROUP_COLUMNS, TASK_LOSS
    )
    return metrics_df.select(
        *_GROUP_COLUMNS, "n", "label_mean", "prediction_mean", "mae", "loss"
    )


def stream_hourly_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain loss and calibration metrics per UTC hour, model and task, upserting the hours that change.

    Predictions are stored in the ``seen`` table, partitioned by hour, and each batch recomputes only the
    affected hours. Each row counts once in its own hour however late it arrives, and the stream is stateless.
    """
    output = Output(spark, output_dir)
    served_df = tables.SERVED_PREDICTIONS.read_stream(spark, data_dir, files_per_batch)
    valid_df = served_df.filter(f"served_at IS NOT NULL AND ({IS_VALID_PREDICTION})")
    valid_df = valid_df.selectExpr(
        "prediction_id", _HOUR_START, "model_name", "task", "label", "pred"
    )
    seen_table = BatchTable(
        spark,
        output.path("seen"),
        valid_df.schema.toDDL(),
        partition="unix_seconds(hour_start)",
    )
    metrics_table = BatchTable(
        spark,
        output.path("metrics"),
        _aggregate_hourly_metrics(valid_df).schema.toDDL(),
        _GROUP_COLUMNS,
    )

    def upsert_metrics(batch_df: DataFrame, batch_id: int) -> None:
        seen_table.write(batch_df.distinct(), batch_id)
        metrics_table.write(
            _aggregate_hourly_metrics(
                seen_table.read(partitions=seen_table.partitions_of(batch_df))
            ),
            batch_id,
        )

    run_available_now(valid_df, output.path("checkpoint"), upsert_metrics)
    return metrics_table.read()
