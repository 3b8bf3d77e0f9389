"""Scoring jobs for the ad log. All saved ad models share embeddings, dense scaling and the linear term."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from clickloom import runtime
from clickloom.features import Category
from clickloom.functions import interactions, scalars, sql
from clickloom.model import Model
from clickloom.networks.layers import Layers
from clickloom.operators import scoring
from clickloom.operators.encoding import Encoders
from clickloom.operators.fields import aggregate_fields
from clickloom.plans.datasets import AD_DIM, AD_TABLES, build_saved_ad_model
from clickloom.sources import tables
from clickloom.sources.outputs import Output
from clickloom.sources.weights import (
    Weights,
    build_embedding_lookup,
    collect_layer_arrays,
)

KEY = "impression_id"
# FGCNN generates new fields from a second embedding of each categorical feature.
_SECOND_COLUMNS = {f"second_{column}": column for column in tables.AD_CATEGORIES}
_SECOND_FIELDS = tuple(
    Category(name, AD_DIM, table=f"fgcnn/{column}", linear=False, deep=False)
    for name, column in _SECOND_COLUMNS.items()
)


def _score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    model: Model,
    *extra_outputs: str,
) -> DataFrame:
    predictor = Weights.read(spark, data_dir).predictor(model)
    scored_df = predictor.predict(
        tables.AD_LOG.read_spread(spark, data_dir),
        [KEY],
        [*extra_outputs, "logit", "pred"],
    )
    return Output(spark, output_dir).table("predictions", scored_df)


def _dense_term(layers: Layers) -> str:
    """Build SQL for the dense term, fusing the saved scaling and linear layers into one weight per column."""
    params = {
        key: value.astype(float)
        for key, value in scoring.dry_run(build_saved_ad_model("fm"), layers)[0].items()
    }
    linear_kernel = params["ad/linear", "kernel"][:, 0]
    weights = params["ad/scale", "kernel"] @ linear_kernel
    bias = params["ad/scale", "bias"] @ linear_kernel + params["ad/linear", "bias"][0]
    terms = [
        f"{scalars.finite_or(column)} * {sql.number(weight)}"
        for column, weight in zip(tables.AD_DENSE, weights)
    ]
    return sql.total([*terms, sql.number(bias)])


def score_fm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score with a factorisation machine (FM) in pure SQL: a linear term plus all pairwise interactions."""
    saved_weights = Weights.read(spark, data_dir)
    embeddings, layers = runtime.run_concurrently(
        spark,
        lambda: build_embedding_lookup(saved_weights.embeddings, AD_TABLES),
        lambda: collect_layer_arrays(saved_weights.layers, "ad"),
    )
    impressions_df = tables.AD_LOG.read_spread(spark, data_dir).selectExpr(
        KEY, *tables.AD_CATEGORIES, f"{_dense_term(layers)} AS dense_term"
    )
    terms_df = aggregate_fields(
        impressions_df,
        [KEY, "dense_term"],
        tables.AD_CATEGORIES,
        "ad/",
        embeddings,
        sparse_term=interactions.linear_term("linear_weight"),
        fm_logit=interactions.pairwise_term("embedding", AD_DIM),
    )
    scored_df = terms_df.selectExpr(
        KEY,
        "sparse_term + dense_term AS linear_logit",
        "fm_logit",
        "linear_logit + fm_logit AS logit",
        f"{scalars.sigmoid('logit')} AS pred",
    )
    return Output(spark, output_dir).table("predictions", scored_df)


def score_deepfm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score with DeepFM: linear, pairwise and deep terms on shared embeddings."""
    return _score(
        spark, data_dir, output_dir, build_saved_ad_model("deepfm"), "deep_logit"
    )


def score_wide_deep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score with Wide & Deep: a linear term plus a deep network."""
    return _score(
        spark, data_dir, output_dir, build_saved_ad_model("wdl"), "wide_logit"
    )


def score_nfm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score with a neural factorisation machine (NFM) and include its bi-interaction vector."""
    return _score(
        spark, data_dir, output_dir, build_saved_ad_model("nfm"), "bi_interaction"
    )


def score_afm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score with an attentional factorisation machine (AFM), which weights each feature pair per row."""
    return _score(
        spark, data_dir, output_dir, build_saved_ad_model("afm"), "attention_logit"
    )


def score_dcn(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score with the vector and matrix variants of the Deep & Cross Network (DCN) in a single pass."""
    models = build_saved_ad_model("dcn"), build_saved_ad_model(
        "dcn", "dcnm", form="matrix"
    )
    vector_predictor, matrix_predictor = Weights.read(spark, data_dir).predictors(
        *models
    )
    examples = scoring.encode(
        tables.AD_LOG.read_spread(spark, data_dir),
        vector_predictor.model.features,
        [KEY],
    )
    output_specs = [
        (vector_predictor, {"pred_vector": "pred"}),
        (matrix_predictor, {"pred_matrix": "pred"}),
    ]
    return Output(spark, output_dir).table(
        "predictions", scoring.score_models(examples, [KEY], output_specs)
    )


def score_dcn_mix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score with DCN-Mix: a cross network of gated low-rank experts in parallel with a deep network."""
    return _score(spark, data_dir, output_dir, build_saved_ad_model("dcnmix"))


def score_xdeepfm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score with xDeepFM: a compressed interaction network (CIN) plus linear and deep terms."""
    return _score(
        spark, data_dir, output_dir, build_saved_ad_model("xdeepfm"), "cin_logit"
    )


def score_autoint(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score with AutoInt: three self-attention layers over the fields plus linear and deep terms."""
    return _score(spark, data_dir, output_dir, build_saved_ad_model("autoint"))


def score_fibinet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score with FiBiNET, which reweights fields per row and computes their bilinear interactions."""
    return _score(
        spark, data_dir, output_dir, build_saved_ad_model("fibinet"), "field_weights"
    )


def score_fwfm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score with a field-weighted factorisation machine (FwFM) plus a deep network."""
    return _score(
        spark, data_dir, output_dir, build_saved_ad_model("fwfm"), "fwfm_logit"
    )


def score_deepfefm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score with DeepFEFM: a field-embedded factorisation machine whose pair scores also feed a deep network."""
    return _score(
        spark, data_dir, output_dir, build_saved_ad_model("deepfefm"), "fefm_logit"
    )


def score_pnn(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score with a product-based neural network (PNN) using inner and outer products of all field pairs."""
    return _score(
        spark, data_dir, output_dir, build_saved_ad_model("pnn", outer="matrix")
    )


def score_ifm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score with an input-aware factorisation machine (IFM) and include each field's factor."""
    return _score(spark, data_dir, output_dir, build_saved_ad_model("ifm"), "factors")


def score_difm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score with a dual input-aware factorisation machine (DIFM) and include each field's factor."""
    return _score(spark, data_dir, output_dir, build_saved_ad_model("difm"), "factors")


def score_edcn(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score with EDCN: cross and deep networks with field-wise gating and bridges between their layers."""
    return _score(spark, data_dir, output_dir, build_saved_ad_model("edcn"))


def score_ccpm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score with CCPM: convolution over the fields followed by k-max pooling."""
    return _score(spark, data_dir, output_dir, build_saved_ad_model("ccpm"))


def _score_with_generated_fields(
    spark: SparkSession, data_dir: str, model: Model, *outputs: str
) -> DataFrame:
    model = replace(model, options={"sources": list(_SECOND_COLUMNS)})
    predictor = Weights.read(spark, data_dir, extra=True).predictor(model)
    impressions_df = Encoders(_SECOND_COLUMNS).apply(
        tables.AD_LOG.read_spread(spark, data_dir), KEY
    )
    return predictor.predict(impressions_df, [KEY], outputs)


def generated_field_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 69 fields per ad for downstream models using saved convolution, pooling and recombination layers."""
    model = Model("generated_fields", _SECOND_FIELDS, scope="fgcnn")
    return _score_with_generated_fields(spark, data_dir, model, "new_fields")


def score_fgcnn(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score with FGCNN, which generates new fields by convolution and crosses them with the original fields."""
    model = build_saved_ad_model("fgcnn")
    model = replace(model, features=[*model.features, *_SECOND_FIELDS])
    scored_df = _score_with_generated_fields(spark, data_dir, model, "logit", "pred")
    return Output(spark, output_dir).table("predictions", scored_df)
