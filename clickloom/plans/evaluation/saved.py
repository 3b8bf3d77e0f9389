"""Evaluate, explain, export and persist saved models."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom import runtime
from clickloom.functions import losses, sql, vectors
from clickloom.operators import encoding, fields, metrics
from clickloom.plans import datasets, shop_models
from clickloom.sources import outputs, tables
from clickloom.sources.outputs import Output
from clickloom.sources.weights import Weights


def saved_model_evaluate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the saved DeepFM model on the labelled ad log and return one row of metrics."""
    predictor = Weights.read(spark, data_dir).predictor(
        datasets.build_saved_ad_model("deepfm")
    )
    labelled_df = tables.AD_LOG.read_spread(spark, data_dir).filter(
        datasets.LABELLED_FILTER
    )
    scored_df = predictor.predict(
        labelled_df, ["impression_id", "label"], ["logit", "pred"]
    )
    metrics_df = metrics.compute_means_and_auc(
        scored_df, [], losses.log_loss_from_logit("label", "logit"), score="logit"
    )
    return Output(spark, output_dir).table(
        "metrics",
        metrics_df.selectExpr(
            "n", "label_mean", "prediction_mean", "loss AS log_loss", "auc"
        ),
    )


def saved_multitask_evaluate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate each task of the saved MMoE model on the deduplicated, labelled shop events."""
    model = shop_models.two_task_model("mmoe")
    output_names = [
        task.output(kind) for task in model.tasks for kind in ("logit", "pred")
    ]
    events = datasets.read_conversion_events(spark, data_dir)
    scored_df = datasets.load_shop_predictor(spark, data_dir, model).predict(
        events, ["event_id", "click", "converted"], output_names
    )
    stack_args = (
        f"'{task.name}', {task.label}, {task.output('logit')}, {task.output('pred')}"
        for task in model.tasks
    )
    per_task_df = scored_df.selectExpr(
        f"stack({len(model.tasks)}, {', '.join(stack_args)}) AS (task, label, logit, pred)"
    )
    metrics_df = metrics.compute_means_and_auc(
        per_task_df,
        ["task"],
        losses.log_loss_from_logit("label", "logit"),
        score="logit",
    )
    tasks_df = runtime.create_small_dataframe(
        spark, [(task.name,) for task in model.tasks], "task string"
    )
    count_exprs = ["coalesce(n, 0) AS n", "bigint(coalesce(positives, 0)) AS positives"]
    metric_exprs = ["label_mean", "prediction_mean", "loss AS log_loss", "auc"]
    report_df = tasks_df.join(metrics_df, "task", "left").selectExpr(
        "task", *count_exprs, *metric_exprs
    )
    return Output(spark, output_dir).table("metrics", report_df)


def pair_attention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the saved AFM model's mean and maximum attention weight for each feature pair."""
    predictor = Weights.read(spark, data_dir).predictor(
        datasets.build_saved_ad_model("afm")
    )
    attention_df = predictor.predict(
        tables.AD_LOG.read_spread(spark, data_dir), ["impression_id"], ["attention"]
    )
    left, right = zip(*combinations(tables.AD_CATEGORIES, 2))
    return (
        attention_df.selectExpr("posexplode(attention) AS (pair, share)")
        .groupBy("pair")
        .agg(
            F.expr("avg(share) AS mean_attention"),
            F.expr("max(share) AS max_attention"),
        )
        .selectExpr(
            f"{sql.string_at(left, 'pair')} AS left_feature",
            f"{sql.string_at(right, 'pair')} AS right_feature",
            "mean_attention",
            "max_attention",
        )
    )


def _read_ad_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    df = tables.EMBEDDING_WEIGHTS.read(spark, data_dir).filter(
        sql.is_in("table_name", datasets.AD_TABLES)
    )
    return df.selectExpr(
        "substring_index(table_name, '/', -1) AS feature",
        "token",
        "linear_weight",
        "embedding",
    )


def embedding_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export an id-to-vector table per ad feature, aligned with the log's encoded token ids.

    Tokens without saved weights are zero-filled and have ``is_stored`` set to false.
    """
    log_df = tables.AD_LOG.read(spark, data_dir)
    dictionary, _ = encoding.fit_sorted(
        fields.stack(log_df, tables.AD_CATEGORIES), log_df
    )
    export_df = dictionary.entries.join(
        _read_ad_embeddings(spark, data_dir), ["feature", "token"], "left"
    ).selectExpr(
        "feature",
        "token",
        "token_id",
        f"{vectors.coalesce_zeros('embedding', datasets.AD_DIM)} AS embedding",
        "coalesce(linear_weight, float(0)) AS linear_weight",
        "embedding IS NOT NULL AS is_stored",
    )
    return Output(spark, output_dir).table("embeddings", export_df, ["feature"])


def embedding_l2_penalty(
    spark: SparkSession, data_dir: str, strength: float = 1e-5
) -> DataFrame:
    """Compute each ad feature's L2 penalty over its full embedding table and over the vectors the log looks up."""
    # Aggregate token counts first, so the join is one-to-one regardless of token frequency.
    token_counts = (
        fields.stack(tables.AD_LOG.read(spark, data_dir), tables.AD_CATEGORIES)
        .groupBy("feature", "token")
        .count()
    )
    embeddings = _read_ad_embeddings(spark, data_dir).selectExpr(
        "*", f"{vectors.squared_norm('embedding')} AS norm"
    )
    penalty_terms = embeddings.join(
        token_counts, ["feature", "token"], "left"
    ).selectExpr(
        "feature",
        "1 AS stored",
        "norm",
        "double(linear_weight) * linear_weight AS linear",
        "count * norm AS looked_up",
    )
    zero_terms = spark.sql(
        f"SELECT explode({sql.array(map(sql.text, tables.AD_CATEGORIES))}), 0, 0D, 0D, 0D"
    )
    return (
        penalty_terms.union(zero_terms)
        .groupBy("feature")
        .agg(
            F.sum("stored").alias("stored_rows"),
            (F.sum("norm") * strength).alias("table_penalty"),
            (F.sum("linear") * strength).alias("linear_penalty"),
            (F.sum("looked_up") * (strength / 2)).alias("lookup_penalty"),
        )
    )


def model_save_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save all weights to the ``model`` directory, reload them and return one row per vector."""
    model_dir = Output(spark, output_dir).path("model")
    Weights.read(spark, data_dir).save(model_dir)
    loaded = Weights.load(spark, outputs.latest(spark, model_dir))
    unpivot_expr = "stack(2, 'embedding', embedding, 'linear', array(linear_weight)) AS (kind, numbers)"
    kernel_rows = loaded.layers.selectExpr("layer", "posexplode(kernel)")
    return (
        loaded.embeddings.selectExpr("table_name", "token", unpivot_expr)
        .selectExpr("kind", "table_name AS name", "token AS entry", "numbers")
        .union(loaded.layers.selectExpr("'bias'", "layer", "'0'", "bias"))
        .union(kernel_rows.selectExpr("'kernel'", "layer", "string(pos)", "col"))
    )
