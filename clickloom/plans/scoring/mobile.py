"""Scoring jobs for the mobile log. Impressions are deduplicated before scoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.features import Category
from clickloom.functions import interactions, scalars, sql, vectors
from clickloom.model import Model
from clickloom.operators.fields import aggregate_fields
from clickloom.plans import datasets
from clickloom.plans.datasets import MOBILE_CORE, MOBILE_DIM
from clickloom.sources import files, tables
from clickloom.sources.outputs import Output
from clickloom.sources.weights import Weights, build_embedding_lookup

PAIR_DIM = 4
REGIONS = 4


def score_flen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score with FLEN, which models feature interactions between and within feature groups."""
    predictor = Weights.read(spark, data_dir).predictor(
        Model("flen", datasets.grouped_mobile_features())
    )
    impressions_df = datasets.read_mobile_impressions(spark, data_dir)
    scored_df = predictor.predict(
        impressions_df, ["id"], ["field_interaction", "logit", "pred"]
    )
    return Output(spark, output_dir).table("predictions", scored_df)


def score_grouped_fm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    groups: Mapping[str, str] = datasets.MOBILE_FEATURES,
    interacting: Sequence[str] = ("context", "user"),
) -> DataFrame:
    """Score in pure SQL with a factorisation machine whose features interact only within selected groups.

    ``groups`` maps each feature to its group. Each group in ``interacting`` gets a ``<group>_logit`` column.
    """
    if unknown_groups := set(interacting) - set(groups.values()):
        raise ValueError(f"no feature belongs to the groups {sorted(unknown_groups)}")
    group_expr = sql.string_at(groups.values(), "slot")
    terms = {"linear_logit": interactions.linear_term("linear_weight")}
    for group in interacting:
        group_embedding_expr = f"if({group_expr} = {sql.text(group)}, embedding, NULL)"
        terms[f"{group}_logit"] = interactions.pairwise_term(
            group_embedding_expr, MOBILE_DIM
        )
    dims = {f"mobile/{feature}": MOBILE_DIM for feature in groups}
    embedding_lookup = build_embedding_lookup(
        tables.EMBEDDING_WEIGHTS.read(spark, data_dir), dims
    )
    impressions_df = datasets.read_mobile_impressions(spark, data_dir)
    scored_df = aggregate_fields(
        impressions_df, ["id"], list(groups), "mobile/", embedding_lookup, **terms
    ).selectExpr(
        "*",
        f"{sql.total(map(sql.name, terms))} AS logit",
        f"{scalars.sigmoid('logit')} AS pred",
    )
    return Output(spark, output_dir).table("predictions", scored_df)


def _to_field_aware_weights(saved_weights: Weights) -> Weights:
    """Build one row per field value with its ``mobile/F`` linear weight and concatenated ``pair/F/G`` embeddings."""
    part_by_table = {f"mobile/{field}": -1 for field in MOBILE_CORE}
    for field in MOBILE_CORE:
        other_fields = (other for other in MOBILE_CORE if other != field)
        part_by_table.update(
            (f"pair/{field}/{other}", index) for index, other in enumerate(other_fields)
        )
    parts_df = saved_weights.embeddings.filter(
        sql.is_in("table_name", part_by_table)
    ).selectExpr(
        "split_part(table_name, '/', 2) AS table_name",
        "token",
        "linear_weight",
        "embedding",
        f"{sql.nested_literal(part_by_table, 'map<string, int>')}[table_name] AS part",
    )
    part_exprs = (
        f"if(part = {index}, embedding, NULL)" for index in range(len(MOBILE_CORE) - 1)
    )
    dim_mismatch_expr = f"bool_or(part >= 0 AND size(embedding) != {PAIR_DIM})"
    concat_expr = (
        f"concat({', '.join(vectors.summed(expr, PAIR_DIM) for expr in part_exprs)})"
    )
    # Each sum has at most one term. A dimension mismatch yields an empty embedding, which is rejected on load.
    wide_df = parts_df.groupBy("table_name", "token").agg(
        F.expr("float(sum(if(part = -1, linear_weight, 0))) AS linear_weight"),
        F.expr(
            f"cast(if({dim_mismatch_expr}, array(), {concat_expr}) AS array<float>) AS embedding"
        ),
    )
    return Weights(files.materialize(wide_df, "field-aware"), saved_weights.layers)


def score_onn(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score with an operation-aware neural network (ONN), where each value has an embedding for every other field."""
    features = [
        Category(field, PAIR_DIM * (len(MOBILE_CORE) - 1)) for field in MOBILE_CORE
    ]
    model = Model("onn", features, options={"normalize": True})
    predictor = _to_field_aware_weights(Weights.read(spark, data_dir)).predictor(model)
    impressions_df = tables.MOBILE_LOG.read_distinct(spark, data_dir, *MOBILE_CORE)
    scored_df = predictor.predict(
        impressions_df, ["id"], ["pair_sums", "logit", "pred"]
    )
    return Output(spark, output_dir).table("predictions", scored_df)


def score_region_mixture(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score with a piecewise linear model in pure SQL: four regions, one learner per region and a bias score."""
    dims = {f"mixture/{field}": 2 * REGIONS for field in MOBILE_CORE}
    sums_df = aggregate_fields(
        tables.MOBILE_LOG.read_distinct(spark, data_dir, *MOBILE_CORE),
        ["id"],
        MOBILE_CORE,
        "mixture/",
        build_embedding_lookup(tables.EMBEDDING_WEIGHTS.read(spark, data_dir), dims),
        sums=vectors.summed("embedding", 2 * REGIONS),
        bias=interactions.linear_term("linear_weight"),
    )
    region_scores_expr, learner_scores_expr = interactions.region_mixture(
        "sums", REGIONS
    )
    scored_df = sums_df.selectExpr(
        "id",
        f"{region_scores_expr} AS region_scores",
        f"{learner_scores_expr} AS learner_scores",
        f"{vectors.dot('region_scores', 'learner_scores', REGIONS)} * {scalars.sigmoid('bias')} AS pred",
    )
    return Output(spark, output_dir).table("predictions", scored_df)


def pair_interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inner, outer and bilinear products of the 15 pairs of six fields as features for downstream models."""
    model = Model(
        "pairs",
        [Category(field, MOBILE_DIM, table=f"mobile/{field}") for field in MOBILE_CORE],
    )
    product_columns = [
        "product",
        "inner_product",
        "outer_vec",
        "outer_num",
        "bilinear_all",
        "bilinear_each",
    ]
    impressions_df = tables.MOBILE_LOG.read_distinct(spark, data_dir, *MOBILE_CORE)
    products_df = (
        Weights.read(spark, data_dir)
        .predictor(model)
        .predict(impressions_df, ["id"], product_columns)
    )
    left_fields, right_fields = zip(*combinations(MOBILE_CORE, 2))
    return products_df.selectExpr(
        "*", f"explode(sequence(0, {len(left_fields) - 1})) AS pair"
    ).selectExpr(
        "id",
        f"{sql.string_at(left_fields, 'pair')} AS left_field",
        f"{sql.string_at(right_fields, 'pair')} AS right_field",
        *(f"{column}[pair] AS {column}" for column in product_columns),
    )
