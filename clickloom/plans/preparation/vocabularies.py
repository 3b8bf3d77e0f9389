"""Jobs that load, apply and extend vocabularies and compute their sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions import scalars
from clickloom.operators import encoding, fields
from clickloom.plans import datasets
from clickloom.sources import outputs, tables, vocabulary
from clickloom.sources.outputs import Output

ENCODED_FEATURES = (
    "site_id",
    "site_category",
    "app_id",
    "app_category",
    "device_model",
)
INCREMENTAL_FEATURES = ("site_id", "app_id", "device_model", "device_id")
MOBILE_TEXT_FEATURES = (
    *("site_id", "site_domain", "site_category"),
    *("app_id", "app_domain", "app_category"),
    *("device_id", "device_ip", "device_model"),
)


def vocabulary_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load vocabulary files into a lookup table, and flag malformed, duplicate and conflicting lines.

    The accepted rows of ``vocabulary`` form the lookup table. Flagged lines are quarantined and
    counted in the ``line_counts`` report.
    """
    output = Output(spark, output_dir)
    validated_df = vocabulary.with_status(tables.VOCABULARY_LINES.read(spark, data_dir))
    vocabulary_df = output.screened("vocabulary", validated_df, "status = 'ok'")
    output.count_statuses("line_counts", vocabulary_df)
    return vocabulary_df


def vocabulary_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode five mobile features using their vocabulary files, mapping out-of-vocabulary values to 0."""
    vocabulary_df = vocabulary.entries(
        tables.VOCABULARY_LINES.read(spark, data_dir), *ENCODED_FEATURES
    )
    impressions_df = tables.MOBILE_LOG.read_distinct(spark, data_dir, *ENCODED_FEATURES)
    code_columns = {feature: f"{feature}_code" for feature in ENCODED_FEATURES}
    encoded_df = encoding.TokenDictionary(vocabulary_df).encode_columns(
        impressions_df, "id", code_columns
    )
    return Output(spark, output_dir).table(
        "encoded", encoded_df.select("id", *code_columns.values())
    )


def vocabulary_extend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new values from the mobile log into the stored vocabularies, preserving existing IDs.

    The first run starts from the vocabulary files; later runs start from the table that the last
    completed run wrote to ``output_dir``. New values are assigned IDs in order of first-seen hour.
    """
    output = Output(spark, output_dir)
    if outputs.list_versions(spark, output.path("vocabulary")):
        existing_df = outputs.read_table(spark, output.path("vocabulary"))
    else:
        existing_df = vocabulary.entries(
            tables.VOCABULARY_LINES.read(spark, data_dir), *INCREMENTAL_FEATURES
        )
    tokens_df = (
        tables.MOBILE_LOG.read(spark, data_dir)
        .withColumnRenamed("hour_code", "seen")
        .unpivot("seen", list(INCREMENTAL_FEATURES), "feature", "token")
        .filter("token IS NOT NULL")
    )
    return output.table(
        "vocabulary", encoding.extend_dictionary(existing_df, tokens_df)
    )


def vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vocabulary, hash and padded sizes and the automatic embedding dimension per categorical ad feature."""
    tokens_df = fields.stack(tables.AD_LOG.read(spark, data_dir), tables.AD_CATEGORIES)
    return encoding.count_distinct_tokens(tokens_df, tables.AD_CATEGORIES).selectExpr(
        "feature",
        "size AS vocabulary_size",
        f"{datasets.HASH_SPACE_FACTOR} * size AS hash_size",
        "size + 1 AS padded_size",
        f"{scalars.auto_dim('size')} AS auto_dim",
    )


def vocabulary_sizes_approx(
    spark: SparkSession, data_dir: str, relative_error: float = 0.01
) -> DataFrame:
    """Estimate the cardinality of the string features in both ad logs to size hash spaces cheaply."""
    columns_by_table = {
        tables.AD_LOG: tables.AD_CATEGORIES,
        tables.MOBILE_LOG: MOBILE_TEXT_FEATURES,
    }
    ads_df, mobile_df = (
        fields.stack(table.read(spark, data_dir), columns).selectExpr(
            f"'{table.name}/' || feature AS feature", "token"
        )
        for table, columns in columns_by_table.items()
    )
    feature_names = [
        f"{table.name}/{column}"
        for table, columns in columns_by_table.items()
        for column in columns
    ]
    return encoding.count_distinct_tokens(
        ads_df.union(mobile_df), feature_names, relative_error
    ).selectExpr(
        "split_part(feature, '/', 1) AS source",
        "split_part(feature, '/', 2) AS feature",
        "size AS estimate",
        f"{datasets.HASH_SPACE_FACTOR} * size AS hash_size",
        f"{scalars.auto_dim('size')} AS auto_dim",
    )
