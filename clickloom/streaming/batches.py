"""Micro-batch execution of streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_available_now(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Process all data available since the checkpoint, then stop. An interrupted batch is replayed on restart."""
    writer = stream_df.writeStream.option(
        "checkpointLocation", checkpoint_dir
    ).foreachBatch(process_batch)
    writer.trigger(availableNow=True).start().awaitTermination()
