"""Check query plans and partition sizes to verify that operators scale to large and skewed tables."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from clickloom import CategoryList
from clickloom.operators import assembly, histories, metrics, ordering
from clickloom.operators.fields import aggregate_fields
from clickloom.operators.histories import Timeline
from clickloom.operators.lookup import Lookup, NamedTables
from clickloom.sources.outputs import Output
from tests.support.results import JOBS

ROWS = 24_000


def get_query_plan(df, mode="simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode=mode)
    return buffer.getvalue()


def max_partition_fraction(df) -> float:
    sizes = [
        size
        for _, size in df.groupBy(F.spark_partition_id())
        .agg(F.count(F.hash(*df.columns)))
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(configured):
    """Return a DataFrame where half the rows share one ``value``, in a session with broadcast joins disabled."""
    spark = configured(
        {
            "spark.clickloom.broadcastBytes": 0,
            "spark.clickloom.taskBytes": 1,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 16,
        }
    )
    return spark.range(ROWS).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 1000) AS value", "id % 7 AS other"
    )


@pytest.fixture
def entries(skewed):
    return skewed.sparkSession.range(1000).selectExpr(
        "'value' AS feature", "string(id) AS token", "id + 1 AS weight"
    )


def test_lookup_is_broadcast_only_within_size_threshold(skewed, entries):
    def get_join_plan(threshold_bytes):
        skewed.sparkSession.conf.set("spark.clickloom.broadcastBytes", threshold_bytes)
        return get_query_plan(
            Lookup(entries, "token").join(
                skewed, ["string(value)"], {"weight": "weight"}, "id"
            )
        )

    assert "BroadcastHashJoin" in get_join_plan(
        50_000
    ) and "Broadcast" not in get_join_plan(45_000)


def test_skewed_join_key_is_spread_across_partitions(skewed, entries):
    joined_df = Lookup(entries, "token").join(
        skewed, ["string(value)"], {"weight": "weight"}, "id"
    )
    assert joined_df.filter("weight = value + 1").count() == ROWS
    assert max_partition_fraction(joined_df) < 0.08


def test_exploded_fields_are_joined_and_aggregated_without_shuffle(skewed, entries):
    weights = Lookup(entries, "feature", "token")
    aggregated_df = aggregate_fields(
        skewed, ["id"], ["value", "other"], "", weights, total="sum(weight)"
    )
    post_explode_plan = get_query_plan(aggregated_df).partition("Generate")[0]
    assert "Join" in post_explode_plan and "Exchange" not in post_explode_plan


def test_high_volume_user_is_spread_across_partitions(skewed):
    events_df = skewed.selectExpr("*", "timestamp_seconds(id div 5000) AS time")
    history_df = histories.with_history(
        events_df, Timeline("value", "time", "id", "other > 3"), ["other"], 5
    )
    assert max_partition_fraction(history_df) < 0.15


def test_row_numbers_are_exact_without_single_partition_sort(skewed):
    numbered_df = ordering.number_rows(
        skewed.selectExpr("-id AS key"), ["key"], "place"
    ).rows
    assert numbered_df.filter(f"place = key + {ROWS - 1}").count() == ROWS
    assert len(numbered_df.inputFiles()) == 16


def test_exact_auc_uses_range_partitioning(skewed):
    scored_df = skewed.selectExpr(
        "value AS model", "id % 3 % 2 AS label", f"id / {ROWS} AS pred"
    )
    plan = get_query_plan(metrics.compute_means_and_auc(scored_df, ["model"], "0"))
    assert "rangepartitioning" in plan and "SinglePartition" not in plan


@pytest.mark.parametrize(
    "name", ["dense_transform", "sequence_pad_mask", "next_step_pairs"]
)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(spark, tiny_dir, name):
    assert not re.search(
        "Exchange|Python|Arrow", get_query_plan(JOBS[name](spark, tiny_dir))
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    plan = get_query_plan(JOBS["regression_metrics"](spark, tiny_dir), "formatted")
    assert "EqualTo(task,rating)" in re.search("PushedFilters: .*", plan).group()
    assert "served_at" not in re.search("ReadSchema: .*", plan).group()


@pytest.fixture
def unbroadcast(configured):
    """Return a session with AQE and broadcasts disabled, so plans are static and lookups use the large-table path."""
    base_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    return configured(
        {
            **base_conf,
            "spark.clickloom.broadcastBytes": 0,
            "spark.sql.maxMetadataStringLength": 1000,
        }
    )


@pytest.mark.parametrize(
    ("name", "log"),
    [
        ("deep_input_assemble", "behavior_log"),
        ("vocabulary_encode", "mobile_log"),
        ("score_fm", "ad_log"),
        ("score_deepfm", "ad_log"),
        ("ad_features_prepare", "ad_log"),
        ("history_embedding_lookup", "history_samples"),
    ],
)
def test_large_lookups_scan_the_log_once(unbroadcast, tiny_dir, monkeypatch, name, log):
    monkeypatch.setattr(Output, "table", lambda output, name, df: df)
    assert (
        get_query_plan(JOBS[name](unbroadcast, tiny_dir)).count(f"/{log}.parquet") == 1
    )


def test_shuffle_count_is_independent_of_feature_count(unbroadcast):
    lookup_tables = NamedTables(
        unbroadcast.range(100).selectExpr("string(id % 20)", "string(id)", "id")
    )

    def count_exchanges(num_features):
        scalar_lookups = {
            f"found{i}": (str(i), f"string(id + {i})") for i in range(num_features)
        }
        return get_query_plan(
            lookup_tables.find(unbroadcast.range(100), "id", scalar_lookups, {})
        ).count("- Exchange")

    assert count_exchanges(2) == count_exchanges(20) <= 4


def test_negative_sampling_from_large_catalog_builds_histories_once(
    unbroadcast, tiny_dir
):
    shuffle_plan = get_query_plan(JOBS["negative_history"](unbroadcast, tiny_dir))
    unbroadcast.conf.unset("spark.clickloom.broadcastBytes")
    broadcast_plan = get_query_plan(JOBS["negative_history"](unbroadcast, tiny_dir))
    assert (
        shuffle_plan.count("Window ") == broadcast_plan.count("Window ")
        and "Python" not in broadcast_plan
    )


def test_only_tiny_tables_share_a_broadcast(configured):
    spark = configured({"spark.sql.adaptive.enabled": False})
    entries_df = spark.range(100).selectExpr("string(id % 4)", "string(id)", "id")
    lookup_tables = NamedTables(
        entries_df, {"0": 1000, "1": 1000, "2": 1000, "3": 30 << 20}
    )
    result_df = lookup_tables.find(
        spark.range(1),
        "id",
        {f"at{i}": (str(i), f"string(id + {i})") for i in range(4)},
        {},
    )
    assert get_query_plan(result_df).count("- BroadcastExchange") == 2
    assert tuple(result_df.first()) == (0, 0, 1, 2, 3)


def test_duplicate_arrays_in_a_row_are_looked_up_once(unbroadcast, monkeypatch):
    def spy_join(lookup, df, *args):
        slot_counts.append(df.filter("slot IS NOT NULL").count())
        return original_join(lookup, df, *args)

    slot_counts, original_join = [], Lookup.join
    monkeypatch.setattr(Lookup, "join", spy_join)
    lookup_tables = NamedTables(
        unbroadcast.range(10).selectExpr("'t'", "string(id)", "id")
    )
    values_sql = "(0, array('1', '77'), array('1', '77')), (1, array('2'), array('3', '2')), (2, NULL, NULL)"
    df = unbroadcast.sql(f"SELECT * FROM VALUES {values_sql} AS lists(id, a, b)")
    result_df = lookup_tables.find(
        df, "id", {}, {"x": ("t", "a"), "y": ("t", "a"), "z": ("t", "b")}
    ).drop("a", "b")
    assert sorted(map(tuple, result_df.collect())) == [
        (0, *[[1, None]] * 3),
        (1, [2], [2], [3, 2]),
        (2, [], [], []),
    ]
    assert slot_counts == [5]


def test_sequence_pooling_does_not_shuffle_embeddings(spark):
    lookup_tables = NamedTables(
        spark.range(10).selectExpr("'tags'", "string(id)", "array(0F, float(id))")
    )
    df = spark.range(100).selectExpr("xxhash64(id) AS key", "array(1, id % 9) AS tags")
    plan = get_query_plan(
        assembly.with_fields(df, ["key"], [CategoryList("tags", 1)], lookup_tables)
    )
    post_explode_plan = plan.partition("Generate")[0]
    assert "Join" in post_explode_plan and "Exchange" not in post_explode_plan


def test_history_is_shuffled_once_not_per_candidate(unbroadcast, tiny_dir, monkeypatch):
    monkeypatch.setattr(Output, "table", lambda output, name, df: df)
    plan = get_query_plan(JOBS["user_top_items"](unbroadcast, tiny_dir))
    assert re.search(r"SortMergeJoin \[user_id#\w+\], \[user_id#\w+\], LeftOuter", plan)


def test_histories_are_packed_by_user(unbroadcast, tiny_dir, monkeypatch):
    monkeypatch.setattr(Output, "table", lambda output, name, df: df)
    assert "Sort [by_user#" in get_query_plan(
        JOBS["behavior_history_score"](unbroadcast, tiny_dir)
    )
