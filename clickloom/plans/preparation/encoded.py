"""Build model input from raw rows: index or hash categorical features, impute and scale dense features.

Each job writes an ``encoded`` table, along with the encoder state needed to encode new rows consistently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickloom import runtime
from clickloom.functions import scalars, sequences, sql
from clickloom.operators import encoding, fields, ordering, scaling
from clickloom.plans import datasets
from clickloom.sources import files, tables
from clickloom.sources.encoders import UNSEEN, FittedEncoders
from clickloom.sources.outputs import Output


def _write_encoded_outputs(
    output: Output, encoded_df: DataFrame, dictionaries: DataFrame, **encoders
) -> DataFrame:
    written_df, _ = runtime.run_concurrently(
        output.spark,
        lambda: output.table("encoded", encoded_df),
        lambda: output.table("dictionaries", dictionaries),
    )
    output.report("encoders", encoders)
    return written_df


def fit_and_encode(
    df: DataFrame,
    key: str,
    keep: Sequence[str],
    categories: Sequence[str],
    dense: Sequence[str],
    output: Output,
) -> DataFrame:
    """Encode rows as ``sparse_ids`` and ``dense_values``, saving the fitted dictionaries and ranges to ``encoders``."""
    encoders = FittedEncoders.fit(df, categories, dense)
    encoded_df, _ = runtime.run_concurrently(
        output.spark,
        lambda: encoders.encode(df, [key, *keep], categories, dense),
        lambda: encoders.save(output.path("encoders")),
    )
    return encoded_df


def ad_features_prepare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index the ad log's 26 categorical features in sorted order and min-max scale its 13 count features."""
    output = Output(spark, output_dir)
    log_df = tables.AD_LOG.read(spark, data_dir)
    encoded_df = fit_and_encode(
        log_df,
        "impression_id",
        ["label"],
        tables.AD_CATEGORIES,
        tables.AD_DENSE,
        output,
    )
    return output.table("encoded", encoded_df)


def saved_encoders_apply(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    later_share: float = 0.2,
) -> DataFrame:
    """Fit and save encoders on the earlier ads, then encode all ads; ``is_later`` flags the held-out rows."""
    output = Output(spark, output_dir)
    log_df = tables.AD_LOG.read(spark, data_dir)
    log_df = log_df.withColumn(
        "is_later", ordering.is_in_tail(log_df, ["impression_id"], later_share)
    )
    FittedEncoders.fit(
        log_df.filter("NOT is_later"), tables.AD_CATEGORIES, tables.AD_DENSE
    ).save(output.path("encoders"))
    return _encode_with_saved(
        output, log_df, ["impression_id", "label", "is_later"], output.path("encoders")
    )


def encode_new_ads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    encoders_dir: str,
) -> DataFrame:
    """Encode the ad log with the encoders that an earlier job saved in ``encoders_dir``; unseen values map to -1."""
    log_df = tables.AD_LOG.read(spark, data_dir)
    return _encode_with_saved(
        Output(spark, output_dir), log_df, ["impression_id", "label"], encoders_dir
    )


def _encode_with_saved(
    output: Output, df: DataFrame, keep: Sequence[str], encoders_dir: str
) -> DataFrame:
    encoded_df = FittedEncoders.load(output.spark, encoders_dir).encode(
        df, keep, tables.AD_CATEGORIES, tables.AD_DENSE
    )
    unseen_count_expr = (
        f"size(sparse_ids) - size(array_remove(sparse_ids, {UNSEEN})) AS unseen_count"
    )
    return output.table(
        "encoded",
        encoded_df.selectExpr(*keep, "sparse_ids", unseen_count_expr, "dense_values"),
    )


def ad_features_hashed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = datasets.AD_HASH_BUCKETS,
) -> DataFrame:
    """Hash the ad log's categorical features and scale its count features, without dictionaries or a shuffle."""
    output = Output(spark, output_dir)
    log_df = tables.AD_LOG.read(spark, data_dir)
    ranges = scaling.fit_ranges(log_df, tables.AD_DENSE)
    hash_exprs = (
        f"int({scalars.hash_bucket(scalars.token(column), buckets)})"
        for column in tables.AD_CATEGORIES
    )
    encoded_df = log_df.selectExpr(
        "impression_id",
        "label",
        f"{sql.array(hash_exprs)} AS buckets",
        f"{sql.array(scaling.scaled(ranges))} AS dense_values",
    )
    output.report("encoders", {"buckets": buckets, "ranges": ranges})
    return output.table("encoded", encoded_df)


def mobile_features_prepare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the mobile log's hour code and index its 21 features, grouped into context, user and item fields."""
    features = list(datasets.MOBILE_FEATURES)
    extra_exprs = (
        "click",
        f"{scalars.extract_day('hour_code')} AS day_text",
        f"{scalars.extract_hour('hour_code')} AS hour_text",
    )
    log_df = tables.MOBILE_LOG.read(spark, data_dir).selectExpr(
        *datasets.MOBILE_COLUMNS
    )
    dictionary, sizes = encoding.fit_sorted(fields.stack(log_df, features), log_df)

    encoded_df = dictionary.encode(
        datasets.read_mobile_impressions(spark, data_dir, *extra_exprs), "id", features
    ).selectExpr(
        "* EXCEPT (sparse_ids)",
        *(
            f"slice(sparse_ids, {features.index(members[0]) + 1}, {len(members)}) AS {group}_ids"
            for group, members in datasets.MOBILE_GROUPS.items()
        ),
    )
    group_map = sql.nested_literal(datasets.MOBILE_FEATURES, "map<string, string>")
    entries = dictionary.entries.selectExpr(
        "*", f"{group_map}[feature] AS feature_group"
    )
    return _write_encoded_outputs(
        Output(spark, output_dir), encoded_df, entries, vocabulary_sizes=sizes
    )


def census_features_prepare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode valid census lines as two labels, 29 indexed categorical features and 11 scaled dense features."""
    output = Output(spark, output_dir)
    valid_df = files.materialize(
        datasets.read_labelled_census(spark, data_dir), "census"
    ).filter("status = 'ok'")
    labels = ["label_income", "label_marital"]
    encoded_df = fit_and_encode(
        valid_df,
        "line_no",
        labels,
        datasets.CENSUS_CATEGORIES,
        datasets.CENSUS_DENSE,
        output,
    )
    return output.table("encoded", encoded_df)


def _max_genre_count(ratings: DataFrame) -> int:
    return ratings.selectExpr("coalesce(max(size(genres)), 0)").collect()[0][0]


def rating_features_prepare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index six rating features in sorted order, and genres from 1 by first appearance; 0 is reserved for padding."""
    output = Output(spark, output_dir)
    ratings = datasets.with_genre_list(tables.MOVIE_RATINGS.read(spark, data_dir))
    (feature_dictionary, sizes), genre_dictionary, max_genres = (
        runtime.run_concurrently(
            spark,
            lambda: encoding.fit_sorted(
                fields.stack(ratings, datasets.RATING_FEATURES), ratings
            ),
            lambda: encoding.fit_list(ratings, "genres", "rating_id"),
            lambda: _max_genre_count(ratings),
        )
    )
    dictionary = encoding.TokenDictionary(
        feature_dictionary.entries.union(genre_dictionary.entries)
    )
    indexed_df = dictionary.encode(
        runtime.spread(ratings, "rating_id"),
        "rating_id",
        datasets.RATING_FEATURES,
        "genres",
    )
    encoded_df = indexed_df.selectExpr(
        "* EXCEPT (genres)",
        f"{sequences.padded('genres', max_genres)} AS genre_ids",
        "size(genres) AS genre_count",
    )
    return _write_encoded_outputs(
        output,
        encoded_df,
        dictionary.entries,
        vocabulary_sizes=sizes,
        padded_length=max_genres,
    )


def rating_features_hashed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Hash six rating features and the genre list; genre bucket 0 is reserved for padding."""
    output = Output(spark, output_dir)
    ratings = datasets.with_genre_list(tables.MOVIE_RATINGS.read(spark, data_dir))
    sizes, max_genres = runtime.run_concurrently(
        spark,
        lambda: datasets.rating_hash_sizes(ratings),
        lambda: _max_genre_count(ratings),
    )
    hashed_df = ratings.selectExpr(
        "rating_id",
        f"{sql.array(f'{size}L' for size in sizes.values())} AS hash_sizes",
        f"{sql.array(scalars.hash_bucket(scalars.token(name), size) for name, size in sizes.items())} AS buckets",
        f"transform(genres, genre -> int({scalars.hash_bucket('genre', datasets.GENRE_BUCKETS, True)})) AS genres",
    )
    encoded_df = hashed_df.selectExpr(
        "* EXCEPT (genres)",
        f"{sequences.padded('genres', max_genres)} AS genre_buckets",
        "size(array_remove(genres, 0)) AS genre_count",
    )
    output.report(
        "encoders",
        {
            "hash_sizes": sizes,
            "genre_buckets": datasets.GENRE_BUCKETS,
            "padded_length": max_genres,
        },
    )
    return output.table("encoded", encoded_df)


def linear_input_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse one-hot input for a linear rating model, with the genre list as mean-pooled counts."""
    ratings = datasets.with_genre_list(tables.MOVIE_RATINGS.read(spark, data_dir)).drop(
        "rating"
    )
    one_hot = encoding.one_hot_encode(
        ratings, "rating_id", datasets.RATING_FEATURES, "genres"
    )
    return one_hot.rows.selectExpr(
        "rating_id", f"{one_hot.size}L AS vector_size", "indices", "amounts"
    )
