"""Streaming jobs for scoring, feature encoding and user history updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom import runtime
from clickloom.functions import interactions, scalars, sequences
from clickloom.operators import encoding
from clickloom.operators.fields import aggregate_fields
from clickloom.plans import datasets
from clickloom.plans.datasets import MOBILE_DIM, MOBILE_FEATURES
from clickloom.plans.streams import FILES_PER_BATCH
from clickloom.sources import tables, vocabulary, weights
from clickloom.sources.batch_table import BatchTable
from clickloom.sources.outputs import Output
from clickloom.streaming.batches import run_available_now
from clickloom.streaming.histories import HistoryTable


def stream_mobile_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score incoming mobile impressions with a saved factorisation machine, upserting by id.

    The upsert deduplicates redelivered rows however late they arrive, so the stream is stateless.
    """
    output = Output(spark, output_dir)
    embedding_dims = {f"mobile/{feature}": MOBILE_DIM for feature in MOBILE_FEATURES}
    embedding_lookup = weights.build_embedding_lookup(
        tables.EMBEDDING_WEIGHTS.read(spark, data_dir), embedding_dims
    )
    schema = "id string, unknown_features int, logit double, pred double"
    predictions_table = BatchTable(
        spark, output.path("predictions"), schema, keys=["id"]
    )
    logit_expr = f"{interactions.linear_term('linear_weight')} + {interactions.pairwise_term('embedding', MOBILE_DIM)}"

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = aggregate_fields(
            batch_df.selectExpr("id", *datasets.MOBILE_COLUMNS).distinct(),
            ["id"],
            list(MOBILE_FEATURES),
            "mobile/",
            embedding_lookup,
            unknown_features="int(count_if(embedding IS NULL))",
            logit=logit_expr,
        )
        predictions_table.write(
            scored_df.selectExpr("*", f"{scalars.sigmoid('logit')} AS pred"), batch_id
        )

    run_available_now(
        tables.MOBILE_LOG.read_stream(spark, data_dir, files_per_batch),
        output.path("checkpoint"),
        score_batch,
    )
    return predictions_table.read()


def stream_rating_encode(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    genre_slots: int = 6,
) -> DataFrame:
    """Encode the age and last genres of incoming ratings using the vocabulary files; unknown values map to 0."""
    output = Output(spark, output_dir)
    dictionary = encoding.TokenDictionary(
        vocabulary.entries(
            tables.VOCABULARY_LINES.read(spark, data_dir), "age", "genres"
        )
    )
    schema = "rating_id bigint, age_id bigint, genre_ids array<bigint>, genre_count int"
    encoded_table = BatchTable(spark, output.path("encoded"), schema)

    def encode_batch(batch_df: DataFrame, batch_id: int) -> None:
        features_df = runtime.spread(batch_df, "rating_id").selectExpr(
            "rating_id",
            "age",
            f"{sequences.last(sequences.pieces('genres'), genre_slots)} AS genres",
        )
        encoded_df = dictionary.encode(
            features_df, "rating_id", ["age"], "genres"
        ).selectExpr(
            "rating_id",
            "sparse_ids[0] AS age_id",
            f"{sequences.padded('genres', genre_slots)} AS genre_ids",
            "size(genres) AS genre_count",
        )
        encoded_table.write(encoded_df, batch_id)

    run_available_now(
        tables.MOVIE_RATINGS.read_stream(spark, data_dir, files_per_batch),
        output.path("checkpoint"),
        encode_batch,
    )
    return encoded_table.read()


def stream_user_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    length: int = datasets.HISTORY_LENGTH,
    buckets: int = 16,
) -> DataFrame:
    """Maintain each user's latest clicks, padded for input to a history model. Users never expire.

    More ``buckets`` reduce the data read by a small batch. The bucket count cannot be changed later.
    """
    output = Output(spark, output_dir)
    history_path = output.path("histories")
    history_table = HistoryTable(
        spark,
        history_path,
        datasets.CLICK_TIMELINE,
        datasets.HISTORY_FEATURES,
        length,
        buckets,
    )
    events_df = tables.BEHAVIOR_LOG.read_stream(spark, data_dir, files_per_batch)
    run_available_now(events_df, output.path("checkpoint"), history_table.write)
    return history_table.read()
