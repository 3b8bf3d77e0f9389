"""Jobs that look up saved and pretrained embeddings for events, histories and sessions.

Null IDs, unknown IDs and items without an embedding map to zero vectors.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from clickloom import runtime
from clickloom.features import Category, CategoryList, Dense, Feature
from clickloom.functions import sequences, sql, vectors
from clickloom.operators import assembly, histories
from clickloom.operators.histories import SessionConfig
from clickloom.plans import datasets
from clickloom.plans.datasets import HISTORY_FEATURES, ITEM_DIM, PICTURE_DIM, SHOP_DIMS
from clickloom.plans.shop_models import shop_features
from clickloom.sources import tables, weights


def history_embedding_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the concatenated [item, category] embeddings for each sample's candidate and valid history positions."""
    item, category = features = shop_features(HISTORY_FEATURES)
    feature_tables = weights.build_feature_tables(
        datasets.load_shop_weights(spark, data_dir).embeddings, features
    )
    length_expr = sequences.effective_length("hist_item_id", "seq_length")

    def build_lookup_spec(feature: Category) -> tuple[str, str]:
        ids_expr = f"concat(array({feature.name}), {sequences.valid_slots(f'hist_{feature.name}', length_expr)})"
        return feature.table, f"cast({ids_expr} AS array<string>)"

    def embedding_expr(feature: Category) -> str:
        return vectors.coalesce_zeros(
            f"slice({feature.name}_row, 2, {feature.dim})", feature.dim
        )

    lookup_specs = {
        "items": build_lookup_spec(item),
        "categories": build_lookup_spec(category),
    }
    samples_df = tables.HISTORY_SAMPLES.read_spread(spark, data_dir)
    samples_df = samples_df.select(
        "sample_id", "seq_length", *HISTORY_FEATURES, "hist_item_id", "hist_cate_id"
    )
    concat_expr = f"zip_with(items, categories, (item_id_row, cate_id_row) -> concat({embedding_expr(item)}, {embedding_expr(category)}))"
    embedded_df = feature_tables.find(
        samples_df, "sample_id", {}, lookup_specs
    ).selectExpr("sample_id", f"{concat_expr} AS found")
    return embedded_df.selectExpr(
        "sample_id", "found[0] AS candidate", "slice(found, 2, size(found)) AS history"
    )


def deep_input_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a flat feature vector per shop event from four embeddings, the pay score and the picture vector.

    ``pic_ok`` indicates whether the item has a valid picture vector.
    """
    # Picture vectors are looked up like embeddings; a linear weight of 1 serves as the presence flag.
    picture = Category("picture", PICTURE_DIM, missing=None)
    pictures_df = tables.ITEM_CATALOG.read(spark, data_dir).filter(
        vectors.is_valid_vector("pic_vec", PICTURE_DIM)
    )
    pictures_df = pictures_df.selectExpr(
        "'picture'", "string(item_id)", "float(1)", "pic_vec"
    )
    features = [*shop_features(), picture, Dense("pay_score")]
    feature_tables = weights.build_feature_tables(
        datasets.load_shop_weights(spark, data_dir).embeddings.union(pictures_df),
        features,
    )
    events_df = tables.BEHAVIOR_LOG.read_distinct(
        spark, data_dir, *SHOP_DIMS, "pay_score", "item_id AS picture"
    )
    input_exprs = [
        *map(assembly.embedding_of, shop_features()),
        "array(input_pay_score)",
        assembly.embedding_of(picture),
    ]
    return assembly.with_fields(
        events_df, ["event_id"], features, feature_tables
    ).selectExpr(
        "event_id",
        f"concat({', '.join(input_exprs)}) AS features",
        f"{assembly.linear_term([picture])} = 1 AS pic_ok",
    )


def declared_input_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a flat feature vector per ad, mobile impression and history sample from feature definitions alone."""
    pooled_features = [
        CategoryList(
            f"hist_{field.name}",
            field.dim,
            table=field.table,
            missing=None,
            combiner=combiner,
        )
        for field, combiner in zip(shop_features(HISTORY_FEATURES), ("mean", "sum"))
    ]
    embeddings_df = datasets.load_shop_weights(spark, data_dir).embeddings

    def assemble_source(
        table: tables.Table, df: DataFrame, features: list[Feature]
    ) -> DataFrame:
        assembled_df = assembly.assemble_features(
            df,
            [table.key],
            features,
            weights.build_feature_tables(embeddings_df, features),
        )
        return assembled_df.selectExpr(
            f"{sql.text(table.name)} AS source",
            f"string({table.key}) AS row_id",
            "features",
        )

    ads_table = tables.AD_LOG
    samples_table = tables.HISTORY_SAMPLES
    sources = [
        (
            ads_table,
            ads_table.read_spread(spark, data_dir),
            datasets.build_saved_ad_model("mlp").features,
        ),
        (
            tables.MOBILE_LOG,
            datasets.read_mobile_impressions(spark, data_dir),
            datasets.grouped_mobile_features(),
        ),
        (
            samples_table,
            samples_table.read_spread(spark, data_dir),
            [*shop_features(), *pooled_features, Dense("pay_score")],
        ),
    ]
    return reduce(
        DataFrame.union,
        runtime.run_concurrently(
            spark, *(partial(assemble_source, *source) for source in sources)
        ),
    )


def session_bias_encoding(
    spark: SparkSession, data_dir: str, sessions: SessionConfig = SessionConfig()
) -> DataFrame:
    """Embed the clicks in each user's latest sessions and add the saved session, position and component biases."""
    item_lookup, layers = runtime.run_concurrently(
        spark,
        lambda: datasets.load_item_vector_lookup(spark, data_dir),
        lambda: weights.collect_layer_arrays(
            tables.LAYER_WEIGHTS.read(spark, data_dir), "session"
        ),
    )
    biases = {}
    for name, length in (
        ("rank", sessions.count),
        ("slot", sessions.length),
        ("component", ITEM_DIM),
    ):
        biases[name] = [
            sql.number(value) for value in layers.get((f"session/{name}", "bias"), ())
        ]
        if len(biases[name]) < length:
            raise ValueError(f"layer session/{name} needs a bias of {length} numbers")

    clicks_df = histories.get_latest_sessions(
        datasets.read_shop_events(spark, data_dir), datasets.CLICK_TIMELINE, sessions
    )
    embedded_df = item_lookup.join(
        clicks_df, ["item_id"], {"item_id_vec": "item_vec"}, "event_id"
    ).selectExpr(
        "*",
        f"{vectors.coalesce_zeros('item_id_vec', ITEM_DIM)} AS vector",
        f"{sql.array(biases['rank'])}[session_rank] + {sql.array(biases['slot'])}[slot] AS shift",
    )
    components = zip(vectors.components("vector", ITEM_DIM), biases["component"])
    encoded_expr = sql.array(f"{value} + shift + {bias}" for value, bias in components)
    return embedded_df.selectExpr(
        "event_id", "user_id", "session_rank", "slot", f"{encoded_expr} AS encoded"
    )
