"""Jobs that pool the pretrained item vectors of each history. Unknown items are included as zero vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions import scalars, sequences, vectors
from clickloom.operators import pooling
from clickloom.operators.lookup import partition_by_block
from clickloom.plans import datasets
from clickloom.plans.datasets import ITEM_DIM
from clickloom.sources import tables

_VALID_POSITIONS = sequences.valid_slots("hist_item_id", "seq_length")


def _explode_item_vectors(spark: SparkSession, data_dir: str, *exprs: str) -> DataFrame:
    """Explode the samples by adding ``exprs`` as columns in order, then look up the ``vector`` of each ``item``."""
    item_lookup = datasets.load_item_vector_lookup(spark, data_dir)
    samples_df = tables.HISTORY_SAMPLES.read_spread(spark, data_dir)
    items_df = partition_by_block(
        samples_df.select("sample_id", "hist_item_id", "hist_weight", "seq_length"),
        "sample_id",
        item_lookup,
    )
    for expr in exprs:
        items_df = items_df.selectExpr("*", expr)
    joined_df = item_lookup.join(items_df, ["item"], {"found": "item_vec"}, "sample_id")
    return joined_df.selectExpr(
        "*", f"{vectors.coalesce_zeros('found', ITEM_DIM)} AS vector"
    )


def history_pooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply sum, mean and max pooling to each history under both the ``length`` and ``nonzero`` ID masks."""
    vectors_df = _explode_item_vectors(
        spark, data_dir, "posexplode_outer(hist_item_id) AS (slot, item)"
    )
    return pooling.pool(
        vectors_df,
        "sample_id",
        ITEM_DIM,
        {"length": "slot < seq_length", "nonzero": "item != 0"},
    )


def history_weighted_pooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each history's weighted sum and mean using both raw and softmax-normalised position weights."""
    weight_expr = scalars.finite_or("get(hist_weight, slot)")
    weighted_items_expr = f"transform({_VALID_POSITIONS}, (item, slot) -> struct(item, {weight_expr} AS weight)) AS weighted"
    vectors_df = _explode_item_vectors(
        spark,
        data_dir,
        weighted_items_expr,
        "array_max(weighted.weight) AS peak",
        "inline_outer(weighted)",
    )
    return pooling.pool_weighted(vectors_df, "sample_id", ITEM_DIM)


def history_k_max_pooling(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the ``k`` largest values per component for each history; ``k`` must not exceed the padded length."""
    vectors_df = _explode_item_vectors(
        spark, data_dir, f"explode({_VALID_POSITIONS}) AS item"
    )
    return pooling.pool_k_max(
        vectors_df, "sample_id", ITEM_DIM, k, datasets.HISTORY_LENGTH
    )
