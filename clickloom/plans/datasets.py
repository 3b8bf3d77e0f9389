"""Feature definitions and readers for the input tables, shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.features import Category, Dense
from clickloom.functions import scalars, sequences, sql
from clickloom.model import Model
from clickloom.operators import encoding, fields
from clickloom.operators.histories import Timeline
from clickloom.operators.lookup import Lookup
from clickloom.operators.scoring import Predictor
from clickloom.sources import delimited, tables
from clickloom.sources.records import RecordSchema
from clickloom.sources.weights import Weights

LABELLED_FILTER = "label IN (0, 1)"

AD_DIM = 4
AD_HASH_BUCKETS = 1000
AD_TABLES = {f"ad/{column}": AD_DIM for column in tables.AD_CATEGORIES}
AD_RECORD = RecordSchema(tables.AD_CATEGORIES, tables.AD_DENSE, id_limit=1000)

MOBILE_DIM = 16
MOBILE_GROUPS = {
    "context": (
        "hour",
        "banner_pos",
        "site_id",
        "site_domain",
        "site_category",
        "device_conn_type",
    ),
    "user": (
        "c1",
        "device_id",
        "device_model",
        "device_type",
        *(f"c{number}" for number in range(14, 22)),
    ),
    "item": ("app_id", "app_domain", "app_category"),
}
MOBILE_FEATURES = {
    feature: group for group, members in MOBILE_GROUPS.items() for feature in members
}
MOBILE_COLUMNS = tuple(
    f"{scalars.extract_hour('hour_code')} AS hour" if feature == "hour" else feature
    for feature in MOBILE_FEATURES
)
MOBILE_CORE = (
    "site_id",
    "site_category",
    "app_id",
    "app_category",
    "device_id",
    "device_model",
)

RATING_FEATURES = ("movie_id", "user_id", "gender", "age", "occupation", "zip")
GENRE_BUCKETS = 100
# Ratio of hash buckets to vocabulary size, chosen to keep collisions rare.
HASH_SPACE_FACTOR = 5

# The fields of a census line in file order, after its row index.
CENSUS_FIELDS = tuple(
    """age class_worker det_ind_code det_occ_code education wage_per_hour hs_college marital_stat
    major_ind_code major_occ_code race hisp_origin sex union_member unemp_reason full_or_part_emp
    capital_gains capital_losses stock_dividends tax_filer_stat region_prev_res state_prev_res
    det_hh_fam_stat det_hh_summ instance_weight mig_chg_msa mig_chg_reg mig_move_reg mig_same
    mig_prev_sunbelt num_emp fam_under_18 country_father country_mother country_self citizenship
    own_or_self vet_question vet_benefits weeks_worked year income_50k""".split()
)
# Numeric fields; all others are categorical.
CENSUS_DENSE = tuple(
    """age wage_per_hour capital_gains capital_losses stock_dividends instance_weight num_emp
    own_or_self vet_benefits weeks_worked year""".split()
)
CENSUS_CODES = ("det_ind_code", "det_occ_code")
CENSUS_LABEL_SOURCES = ("income_50k", "marital_stat")
CENSUS_CATEGORIES = tuple(
    field for field in CENSUS_FIELDS if field not in CENSUS_DENSE + CENSUS_LABEL_SOURCES
)

SHOP_DIMS = {"user_id": 10, "gender": 4, "item_id": 8, "cate_id": 4}
ITEM_DIM = SHOP_DIMS["item_id"]
PICTURE_DIM = 5
HISTORY_LENGTH = 20
HISTORY_FEATURES = ("item_id", "cate_id")
CLICK_TIMELINE = Timeline(
    "user_id", "event_time", "event_id", counted="click = 1 AND item_id != 0"
)


def build_saved_ad_model(family: str, scope: str = "", **options) -> Model:
    """Build the definition of a saved ad model whose model-specific layers are named ``<scope or family>/...``."""
    features = [
        Category(column, AD_DIM, table=f"ad/{column}")
        for column in tables.AD_CATEGORIES
    ]
    features += [Dense(column) for column in tables.AD_DENSE]
    return Model(
        family,
        features,
        options=options,
        scope=scope,
        linear_layer="ad/linear",
        scale_layer="ad/scale",
    )


def grouped_mobile_features() -> list[Category]:
    """Return the 21 mobile features, each assigned to the context, user or item group."""
    return [
        Category(name, MOBILE_DIM, table=f"mobile/{name}", group=group)
        for name, group in MOBILE_FEATURES.items()
    ]


def read_mobile_impressions(
    spark: SparkSession, data_dir: str, *extra: str
) -> DataFrame:
    """Read deduplicated mobile impressions with their id, the ``extra`` expressions and the 21 features."""
    return tables.MOBILE_LOG.read_distinct(spark, data_dir, *extra, *MOBILE_COLUMNS)


def with_genre_list(ratings: DataFrame) -> DataFrame:
    """Select the key, rating and feature columns, splitting ``genres`` into an array."""
    return ratings.selectExpr(
        "rating_id",
        "rating",
        *RATING_FEATURES,
        f"{sequences.pieces('genres')} AS genres",
    )


def rating_hash_sizes(ratings: DataFrame) -> dict[str, int]:
    """Compute the number of hash buckets for each user and movie feature."""
    counts = dict(
        encoding.count_distinct_tokens(
            fields.stack(ratings, RATING_FEATURES), RATING_FEATURES
        ).collect()
    )
    return {name: max(HASH_SPACE_FACTOR * counts[name], 1) for name in RATING_FEATURES}


def census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all census lines with their parse status and parsed fields."""
    lines = tables.CENSUS_LINES.read_spread(spark, data_dir)
    return delimited.parse_lines(
        lines, CENSUS_FIELDS, CENSUS_DENSE + CENSUS_CODES, skip=1
    )


def read_labelled_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all census lines with their parse status, two labels and features, dropping the label source columns."""
    return census(spark, data_dir).selectExpr(
        "line_no",
        "status",
        f"{scalars.map_label('income_50k', {' 50000+.': 1, ' - 50000.': 0})} AS label_income",
        f"{scalars.map_label('marital_stat', {' Never married': 1}, otherwise=0)} AS label_marital",
        *map(sql.name, CENSUS_CATEGORIES + CENSUS_DENSE),
    )


def read_shop_events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated shop events with the columns needed for the user timeline, plus ``columns``."""
    return tables.BEHAVIOR_LOG.read_distinct(
        spark, data_dir, "user_id", "event_time", "item_id", "click", *columns
    )


def read_conversion_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated, labelled shop events with features, ``click`` and ``converted`` (post-click conversion)."""
    events = tables.BEHAVIOR_LOG.read_distinct(
        spark, data_dir, *SHOP_DIMS, "pay_score", "click", "conversion"
    )
    return events.filter("click IN (0, 1) AND conversion IN (0, 1)").selectExpr(
        "*", "click * conversion AS converted"
    )


def load_item_vector_lookup(spark: SparkSession, data_dir: str) -> Lookup:
    """Load a lookup of the catalog's pretrained ``item_vec``, keyed by ``item_id``."""
    return Lookup(
        tables.ITEM_CATALOG.read(spark, data_dir).select("item_id", "item_vec"),
        "item_id",
    )


def load_pretrained_item_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog's pretrained vectors as rows of the ``shop/item_id`` embedding table."""
    catalog = tables.ITEM_CATALOG.read(spark, data_dir).filter("item_vec IS NOT NULL")
    return catalog.selectExpr(
        "'shop/item_id' AS table_name",
        "string(item_id) AS token",
        "float(0) AS linear_weight",
        "item_vec AS embedding",
    )


def load_shop_weights(
    spark: SparkSession, data_dir: str, extra: bool = False
) -> Weights:
    """Load the saved weights, replacing the item embeddings with the catalog's pretrained vectors."""
    saved_weights = Weights.read(spark, data_dir, extra)
    non_item_embeddings = saved_weights.embeddings.filter(
        "table_name != 'shop/item_id'"
    )
    return Weights(
        non_item_embeddings.union(load_pretrained_item_embeddings(spark, data_dir)),
        saved_weights.layers,
    )


def load_shop_predictor(
    spark: SparkSession, data_dir: str, model: Model, extra: bool = False
) -> Predictor:
    """Load and validate a saved shop model."""
    return load_shop_weights(spark, data_dir, extra).predictor(model)
