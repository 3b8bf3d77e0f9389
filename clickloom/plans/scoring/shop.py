"""Scoring jobs for shop events and history samples. Item vectors come from the catalog."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom import runtime
from clickloom.features import CategoryList, Dense
from clickloom.functions import scalars, sql
from clickloom.model import Model
from clickloom.operators import assembly, histories
from clickloom.operators.histories import SessionConfig
from clickloom.plans import datasets, shop_models
from clickloom.plans.datasets import HISTORY_FEATURES, SHOP_DIMS
from clickloom.plans.shop_models import (
    history_list_features,
    history_model,
    shop_features,
    two_task_model,
)
from clickloom.sources import files, tables, weights
from clickloom.sources.outputs import Output

ITEM_ONLY = ("item_id",)
POOLINGS = {
    "summed": {"combiner": "sum"},
    "averaged": {"combiner": "mean"},
    "peak": {"combiner": "max"},
    "weighted": {"combiner": "mean", "length": "seq_length", "weights": "hist_weight"},
}
# Example blocks are ordered by key. Sorting by user co-locates similar histories, which pack well and share tokens.
_USER_SORT_KEY = "struct(user_id, event_id) AS by_user"


def _build_history_submodel(
    family: str, history_features: Sequence[str], scope: str = "", **options
) -> Model:
    features = [
        *shop_features(history_features),
        *history_list_features(history_features, "seq_length"),
    ]
    return Model(
        family, features, options={"history": history_features, **options}, scope=scope
    )


def _predict_samples(
    spark: SparkSession, data_dir: str, model: Model, *outputs: str
) -> DataFrame:
    predictor = datasets.load_shop_predictor(spark, data_dir, model)
    return predictor.predict(
        tables.HISTORY_SAMPLES.read_spread(spark, data_dir), ["sample_id"], outputs
    )


def _score_samples(
    spark: SparkSession, data_dir: str, output_dir: str | None, model: Model
) -> DataFrame:
    return Output(spark, output_dir).table(
        "predictions", _predict_samples(spark, data_dir, model, "logit", "pred")
    )


def history_attention_pooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid history position against the candidate and pool using the normalised attention scores."""
    model = _build_history_submodel(
        "attention_pooling", HISTORY_FEATURES, "din", normalize=True
    )
    return _predict_samples(spark, data_dir, model, "scores", "pooled")


def history_transformer_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each valid history position using positional encoding and the saved transformer block."""
    encoded_df = _predict_samples(
        spark, data_dir, _build_history_submodel("transformer", ITEM_ONLY), "encoded"
    )
    return encoded_df.selectExpr("sample_id", "posexplode(encoded) AS (slot, encoded)")


def history_interest_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each history's interest and evolve it towards the candidate using saved recurrent layers."""
    return _predict_samples(
        spark,
        data_dir,
        _build_history_submodel("interest_evolution", ITEM_ONLY),
        "extracted",
        "evolved",
    )


def score_din(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score samples with the Deep Interest Network (DIN), masking positions that lack an item or category."""
    return _score_samples(
        spark, data_dir, output_dir, history_model("din", HISTORY_FEATURES, None)
    )


def score_bst(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score samples with the Behaviour Sequence Transformer (BST) over their first ``seq_length`` items."""
    return _score_samples(
        spark, data_dir, output_dir, history_model("bst", ITEM_ONLY, "seq_length")
    )


def score_dien(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score samples with the Deep Interest Evolution Network (DIEN) over their first ``seq_length`` items."""
    return _score_samples(
        spark, data_dir, output_dir, history_model("dien", ITEM_ONLY, "seq_length")
    )


def behavior_history_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each event's click history from the raw shop log and score the event with DIN."""
    timeline = replace(
        datasets.CLICK_TIMELINE,
        counted=f"{datasets.CLICK_TIMELINE.counted} AND cate_id != 0",
    )
    events_df = datasets.read_shop_events(
        spark, data_dir, "cate_id", "gender", "pay_score"
    )
    samples_df, predictor = runtime.run_concurrently(
        spark,
        lambda: histories.with_history(
            events_df, timeline, HISTORY_FEATURES, datasets.HISTORY_LENGTH
        ),
        lambda: datasets.load_shop_predictor(
            spark, data_dir, history_model("din", HISTORY_FEATURES, "seq_length")
        ),
    )
    scored_df = predictor.predict(
        samples_df.selectExpr("*", _USER_SORT_KEY), ["by_user", "seq_length"]
    )
    return Output(spark, output_dir).table(
        "predictions", scored_df.select("by_user.event_id", "seq_length", "pred")
    )


def user_top_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, items: int = 10
) -> DataFrame:
    """Rank each user's viewed but never clicked items by DIN score and keep the top ``items``.

    Each item is scored using its latest impression and the user's latest clicks. Ties are broken by item ID.
    """
    timeline = datasets.CLICK_TIMELINE
    impression_columns = "cate_id, gender, pay_score"
    events_df = timeline.placed(tables.BEHAVIOR_LOG.read(spark, data_dir)).filter(
        "item_id != 0 AND cate_id != 0"
    )
    candidates_df = (
        events_df.groupBy("user_id", "item_id")
        .agg(
            F.expr(f"max(struct(event_time, event_id, {impression_columns})) AS last"),
            F.expr("bool_or(click <=> 1) AS clicked"),
        )
        .filter("NOT clicked")
        .selectExpr("user_id", "item_id", "last.*")
    )

    def build_latest_histories() -> DataFrame:
        clicks_df = events_df.filter("click = 1").select(
            "user_id", "event_time", "event_id", *HISTORY_FEATURES
        )
        history_exprs = (f"events.{name} AS hist_{name}" for name in HISTORY_FEATURES)
        latest_df = histories.get_latest_events(
            clicks_df, timeline, datasets.HISTORY_LENGTH
        )
        return files.materialize(
            latest_df.selectExpr("user_id", *history_exprs), "histories"
        )

    histories_df, predictor = runtime.run_concurrently(
        spark,
        build_latest_histories,
        lambda: datasets.load_shop_predictor(
            spark, data_dir, history_model("din", HISTORY_FEATURES, None)
        ),
    )
    # A user has at most one candidate per item. The join shuffles each history once, regardless of candidate count.
    samples_df = runtime.spread(candidates_df, "user_id").join(
        histories_df.hint("merge"), "user_id", "left"
    )
    rank_expr = "row_number() OVER (PARTITION BY user_id ORDER BY round(pred, 9) DESC, item_id) AS place"
    scored_df = predictor.predict(
        samples_df.selectExpr("*", _USER_SORT_KEY), ["by_user", "user_id", "item_id"]
    )
    ranked_df = scored_df.selectExpr("user_id", "item_id", rank_expr, "pred")
    return Output(spark, output_dir).table(
        "ranked_items", ranked_df.filter(F.col("place") <= items)
    )


def score_pooled_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score samples in pure SQL with a factorisation machine over IDs and histories pooled in four ways.

    Item features form one interaction group; category features and gender form another.
    """
    user, gender, item, category = shop_features()
    pooled_items, pooled_categories = (
        [
            CategoryList(
                f"{prefix}_{field.name}",
                field.dim,
                table=field.table,
                missing=None,
                **pooling_options,
            )
            for prefix, pooling_options in POOLINGS.items()
        ]
        for field in (item, category)
    )
    features = [user, gender, item, category, *pooled_items, *pooled_categories]
    pooling_inputs = {
        f"{prefix}_{name}": F.col(f"hist_{name}")
        for prefix in POOLINGS
        for name in HISTORY_FEATURES
    }
    feature_tables = weights.build_feature_tables(
        datasets.load_shop_weights(spark, data_dir).embeddings, features
    )
    samples_df = tables.HISTORY_SAMPLES.read(spark, data_dir).withColumns(
        pooling_inputs
    )
    scored_df = assembly.with_fields(
        samples_df, ["sample_id"], features, feature_tables
    ).selectExpr(
        "sample_id",
        f"{assembly.linear_term([user, gender, category, *pooled_categories])} AS linear_logit",
        f"{assembly.pairwise_term([item, *pooled_items])} AS item_logit",
        f"{assembly.pairwise_term([gender, category, *pooled_categories])} AS category_logit",
        f"{scalars.sigmoid('linear_logit + item_logit + category_logit')} AS pred",
    )
    return Output(spark, output_dir).table("predictions", scored_df)


def session_interest_extract(
    spark: SparkSession, data_dir: str, sessions: SessionConfig = SessionConfig()
) -> DataFrame:
    """Extract one interest vector from each of a user's latest click sessions using saved self-attention weights."""
    clicks_df = histories.get_latest_sessions(
        datasets.read_shop_events(spark, data_dir), datasets.CLICK_TIMELINE, sessions
    )
    items_expr = sql.array(
        f"max(item_id) FILTER (WHERE slot = {slot})" for slot in range(sessions.length)
    )
    sessions_df = clicks_df.groupBy("user_id", "session_rank").agg(
        F.expr("int(count(*)) AS clicks"), F.expr(f"{items_expr} AS hist_item_id")
    )
    model = shop_models.session_model("session_interests", [], sessions, per_row=1)
    predictor = datasets.load_shop_predictor(spark, data_dir, model, extra=True)
    sessions_df = sessions_df.selectExpr(
        "*", "clicks AS session_sizes", "session_rank AS session_ranks"
    )
    interests_df = predictor.predict(
        sessions_df, ["user_id", "session_rank", "clicks"], ["interests"]
    )
    return interests_df.selectExpr("* EXCEPT (interests)", "interests[0] AS interest")


def score_dsin(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sessions: SessionConfig = SessionConfig(),
) -> DataFrame:
    """Score each event that has a user and timestamp with DSIN, using the user's preceding sessions."""
    model = shop_models.session_model(
        "dsin", [*shop_features(), Dense("pay_score")], sessions, sessions.count
    )
    samples_df, predictor = runtime.run_concurrently(
        spark,
        lambda: shop_models.build_session_samples(spark, data_dir, sessions),
        lambda: datasets.load_shop_predictor(spark, data_dir, model, extra=True),
    )
    return Output(spark, output_dir).table(
        "predictions", predictor.predict(samples_df, ["event_id"], ["logit", "pred"])
    )


def _score_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    model: Model,
    *outputs: str,
) -> DataFrame:
    events_df = tables.BEHAVIOR_LOG.read_distinct(
        spark, data_dir, *SHOP_DIMS, "pay_score"
    )
    scored_df = datasets.load_shop_predictor(spark, data_dir, model).predict(
        events_df, ["event_id"], outputs
    )
    return Output(spark, output_dir).table("predictions", scored_df)


def score_shared_bottom(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict click (CTR) and click-and-conversion (CTCVR) rates with a shared-bottom network and two towers."""
    return _score_events(
        spark, data_dir, output_dir, two_task_model("shared_bottom", scope="shared")
    )


def score_esmm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score events with ESMM, where CTCVR is the product of the CTR and CVR tower outputs."""
    return _score_events(
        spark,
        data_dir,
        output_dir,
        two_task_model("esmm"),
        "pred_ctr",
        "pred_cvr",
        "pred_ctcvr",
    )


def score_mmoe(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict CTR and CTCVR with a multi-gate mixture of three experts (MMoE) and include each task's gate weights."""
    outputs = ("pred_ctr", "pred_ctcvr", "gate_ctr", "gate_ctcvr")
    return _score_events(spark, data_dir, output_dir, two_task_model("mmoe"), *outputs)


def score_ple(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict CTR and CTCVR with PLE: two levels of task-specific and shared experts."""
    return _score_events(spark, data_dir, output_dir, two_task_model("ple"))
