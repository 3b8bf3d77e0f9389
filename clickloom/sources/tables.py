"""The input tables and their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clickloom import runtime
from clickloom.sources import files


@dataclass(frozen=True)
class Table:
    """A Parquet file or folder at ``<data_dir>/<name>.parquet``, always read with its declared schema."""

    name: str
    schema: str
    key: str | None = None

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table."""
        return spark.read.schema(self.schema).parquet(self._pattern(data_dir))

    def read_spread(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table for expensive per-row work, repartitioning across all cores if it has few splits."""
        return runtime.spread(self.read(spark, data_dir), self.key)

    def read_distinct(
        self, spark: SparkSession, data_dir: str, *columns: str
    ) -> DataFrame:
        """Read the key and the given expressions, deduplicating redelivered rows.

        Rows with the same key are exact duplicates, so whole rows are compared. This is a plain hash
        aggregation, which also collapses any number of duplicates before the shuffle.
        """
        deduplicated_df = (
            self.read(spark, data_dir).selectExpr(self.key, *columns).distinct()
        )
        # The shuffle already distributes the rows, unless there are so few that AQE coalesces its partitions.
        return runtime.spread(deduplicated_df, self.key, bytes_per_core=256 << 10)

    def read_stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int
    ) -> DataFrame:
        """Read the table as a file stream, oldest files first."""
        reader = spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # Use a glob pattern so the path can be either a single file or a folder.
        return reader.parquet(self._pattern(data_dir).removesuffix("t") + "[t]")

    def _pattern(self, data_dir: str) -> str:
        return files.literal_pattern(f"{str(data_dir).rstrip('/')}/{self.name}.parquet")


AD_DENSE = tuple(f"i{number}" for number in range(1, 14))
AD_CATEGORIES = tuple(f"c{number}" for number in range(1, 27))

# Display ad impressions: 13 heavy-tailed counts, 26 anonymized categorical features and a click label.
AD_LOG = Table(
    "ad_log",
    ", ".join(
        ["impression_id bigint", "label int"]
        + [f"{column} double" for column in AD_DENSE]
        + [f"{column} string" for column in AD_CATEGORIES]
    ),
    "impression_id",
)
# Encoded ad impressions as training records, each a list of named features.
EXAMPLE_RECORDS = Table(
    "example_records",
    """record_id bigint, file_set string,
    features array<struct<name: string, int64_list: array<bigint>, float_list: array<float>>>""",
    "record_id",
)
# Mobile ad impressions; ``hour_code`` is formatted as YYMMDDHH. An impression may be delivered more than once.
MOBILE_LOG = Table(
    "mobile_log",
    """id string, click int, hour_code string, c1 int, banner_pos int, site_id string,
    site_domain string, site_category string, app_id string, app_domain string, app_category string,
    device_id string, device_ip string, device_model string, device_type int, device_conn_type int,
    c14 int, c15 int, c16 int, c17 int, c18 int, c19 int, c20 int, c21 int""",
    "id",
)
# Ratings with movie and user attributes; ``genres`` is delimited by ``|``.
MOVIE_RATINGS = Table(
    "movie_ratings",
    """rating_id bigint, user_id bigint, movie_id bigint, rating int, rated_at bigint, title string,
    genres string, gender string, age int, occupation int, zip string""",
    "rating_id",
)
# Raw lines of manually maintained ``value,key`` files, one file per feature.
VOCABULARY_LINES = Table(
    "vocabulary_lines", "line_no bigint, feature string, line string", "line_no"
)
# Raw lines of a headerless census CSV file.
CENSUS_LINES = Table("census_lines", "line_no bigint, line string", "line_no")
# E-commerce item impressions with clicks and conversions. Events may be late or duplicated.
BEHAVIOR_LOG = Table(
    "behavior_log",
    """event_id bigint, user_id bigint, gender int, item_id bigint, cate_id bigint, pay_score double,
    click int, conversion int, event_time timestamp, received_at timestamp""",
    "event_id",
)
# Catalog items, each with a pretrained embedding and image features.
ITEM_CATALOG = Table(
    "item_catalog",
    "item_id bigint, cate_id bigint, item_vec array<float>, pic_vec array<float>",
    "item_id",
)
# Labelled e-commerce samples with a padded history, ordered oldest first.
HISTORY_SAMPLES = Table(
    "history_samples",
    """sample_id bigint, user_id bigint, gender int, item_id bigint, cate_id bigint,
    pay_score double, hist_item_id array<bigint>, hist_cate_id array<bigint>,
    hist_weight array<float>, neg_hist_item_id array<bigint>, seq_length int, label int""",
    "sample_id",
)
# Predictions from deployed models with their observed labels. Rows may be late or duplicated.
SERVED_PREDICTIONS = Table(
    "served_predictions",
    """prediction_id bigint, model_name string, task string, label double, pred double,
    sample_weight double, served_at timestamp, logged_at timestamp""",
    "prediction_id",
)
# Saved weights per feature value; ``table_name`` and ``token`` form a unique composite key.
EMBEDDING_WEIGHTS = Table(
    "embedding_weights",
    "table_name string, token string, linear_weight float, embedding array<float>",
)
# Saved network layers, named ``model/layer``; a kernel has one array per input.
LAYER_WEIGHTS = Table(
    "layer_weights",
    "layer string, kernel array<array<float>>, bias array<float>",
    "layer",
)
# A second pair of weight tables, for the feature-generation model and the session model.
EXTRA_EMBEDDING_WEIGHTS = Table("extra_embedding_weights", EMBEDDING_WEIGHTS.schema)
EXTRA_LAYER_WEIGHTS = Table("extra_layer_weights", LAYER_WEIGHTS.schema, "layer")
