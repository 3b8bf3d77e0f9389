"""Jobs that build histories and sessions from the raw shop log and reshape precomputed histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions import sequences
from clickloom.operators import histories, negatives
from clickloom.operators.histories import SessionConfig
from clickloom.plans import datasets
from clickloom.sources import tables
from clickloom.sources.outputs import Output


def behavior_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    length: int = datasets.HISTORY_LENGTH,
) -> DataFrame:
    """Add padded arrays of the user's previously clicked items and categories to each shop event."""
    events_df = datasets.read_shop_events(spark, data_dir, "cate_id")
    samples_df = histories.with_history(
        events_df, datasets.CLICK_TIMELINE, datasets.HISTORY_FEATURES, length
    ).select(
        "event_id",
        "user_id",
        "item_id",
        "cate_id",
        "click",
        "hist_item_id",
        "hist_cate_id",
        "seq_length",
    )
    return Output(spark, output_dir).table("samples", samples_df)


def negative_history(
    spark: SparkSession,
    data_dir: str,
    length: int = datasets.HISTORY_LENGTH,
    seed: int = 1024,
) -> DataFrame:
    """Sample a random negative item, with its category, for each position in every event's click history."""
    events_df = datasets.read_shop_events(spark, data_dir)
    catalog_df = tables.ITEM_CATALOG.read(spark, data_dir)
    samples_df = negatives.with_negative_history(
        events_df,
        datasets.CLICK_TIMELINE,
        catalog_df,
        datasets.HISTORY_FEATURES,
        length,
        seed,
    )
    return samples_df.select(
        "event_id", "hist_item_id", "seq_length", "neg_hist_item_id", "neg_hist_cate_id"
    )


def session_history(
    spark: SparkSession, data_dir: str, sessions: SessionConfig = SessionConfig()
) -> DataFrame:
    """Return the user's latest click sessions for each shop event as padded input for a session model."""
    events_df = datasets.read_shop_events(spark, data_dir, "cate_id")
    samples_df = histories.with_sessions(
        events_df, datasets.CLICK_TIMELINE, datasets.HISTORY_FEATURES, sessions
    )
    session_exprs = (
        expr
        for rank in range(sessions.count)
        for expr in (f"sess_{rank}_item_id AS sess_{rank}_item", f"sess_{rank}_cate_id")
    )
    return samples_df.selectExpr("event_id", "sess_length", *session_exprs)


def next_step_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode histories into (current, next clicked, negative) item triples for a next-item loss."""
    samples_df = tables.HISTORY_SAMPLES.read(spark, data_dir)
    return histories.explode_next_steps(
        samples_df, "sample_id", "hist_item_id", "neg_hist_item_id", "seq_length"
    )


def sequence_pad_mask(spark: SparkSession, data_dir: str, length: int = 4) -> DataFrame:
    """Truncate or pad each history's valid positions to ``length`` and add length-based and ID-based masks."""
    valid_items_expr = sequences.valid_slots("hist_item_id", "seq_length")
    return (
        tables.HISTORY_SAMPLES.read(spark, data_dir)
        .selectExpr(
            "sample_id",
            f"transform({sequences.last(valid_items_expr, length)}, id -> coalesce(id, 0)) AS kept",
        )
        .selectExpr(
            "sample_id",
            f"{sequences.padded('kept', length)} AS padded",
            "size(kept) AS kept_length",
        )
        .selectExpr(
            "*",
            f"{sequences.length_mask('kept_length', length)} AS length_mask",
            f"{sequences.id_mask('padded')} AS id_mask",
        )
    )
