"""Tests for the output invariants of preparation jobs that use hashing or random sampling."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickloom.operators import sampling
from clickloom.plans.catalog import get_job_sql
from clickloom.plans.datasets import RATING_FEATURES
from clickloom.sources import outputs, tables
from tests.support import formulas, odd_tables
from tests.support.formulas import token
from tests.support.odd_tables import read
from tests.support.results import JOBS, assert_same_rows, collect_rows, query_duckdb


def index_by_key(rows, key):
    return {row[key]: row for row in rows}


def assert_uniform_hash_distribution(pairs, buckets):
    """Assert that each token maps to exactly one of ``buckets`` and no bucket far exceeds its expected count."""
    pairs = set(pairs)
    assert len(dict(pairs)) == len(pairs)
    bucket_counts = Counter(bucket for _, bucket in pairs)
    assert set(bucket_counts) <= set(buckets)
    expected_count = len(pairs) / len(buckets)
    assert max(bucket_counts.values()) <= expected_count + 6 * expected_count**0.5 + 6


def test_hashed_ad_features_depend_only_on_token(spark, odd_dir, tmp_path):
    log = index_by_key(read(odd_dir, "ad_log"), "impression_id")
    label_encoded = index_by_key(
        query_duckdb(get_job_sql(JOBS["ad_features_prepare"]), odd_dir), "impression_id"
    )
    hashed = index_by_key(
        collect_rows(JOBS["ad_features_hashed"](spark, odd_dir, str(tmp_path))),
        "impression_id",
    )
    assert hashed.keys() == log.keys()
    tokens = {
        key: [token(row[column]) for column in tables.AD_CATEGORIES]
        for key, row in log.items()
    }
    assert_uniform_hash_distribution(
        (pair for key in log for pair in zip(tokens[key], hashed[key]["buckets"])),
        range(1000),
    )
    assert all(
        hashed[key]["dense_values"] == pytest.approx(label_encoded[key]["dense_values"])
        for key in log
    )
    assert (
        outputs.read_report(spark, str(tmp_path / "encoders"))["ranges"]["i1"][0]
        == -7.5
    )


def test_hashed_genres_reserve_bucket_zero_for_padding(spark, odd_dir):
    ratings = index_by_key(read(odd_dir, "movie_ratings"), "rating_id")
    hashed = index_by_key(
        collect_rows(JOBS["rating_features_hashed"](spark, odd_dir)), "rating_id"
    )
    for i, feature in enumerate(RATING_FEATURES):
        pairs = {
            (token(row[feature]), hashed[key]["buckets"][i])
            for key, row in ratings.items()
        }
        assert {row["hash_sizes"][i] for row in hashed.values()} == {5 * len(pairs)}
        assert_uniform_hash_distribution(pairs, range(5 * len(pairs)))

    genres_by_id = {
        key: [] if row["genres"] is None else row["genres"].split("|")
        for key, row in ratings.items()
    }
    max_length = max(map(len, genres_by_id.values()))
    pairs = set()
    for key, genres in genres_by_id.items():
        pairs |= set(
            zip(
                genres + ["0"] * (max_length - len(genres)),
                hashed[key]["genre_buckets"],
                strict=True,
            )
        )
        assert hashed[key]["genre_count"] == len(genres) - genres.count("0")
    assert_uniform_hash_distribution(pairs - {("0", 0)}, range(1, 100))
    assert "0" not in dict(pairs - {("0", 0)})


def test_cardinality_estimates_are_accurate_and_independent_of_partitioning(
    spark, strained, small_dir
):
    estimates = collect_rows(JOBS["vocabulary_sizes_approx"](spark, small_dir))
    logs = {name: read(small_dir, name) for name in ("ad_log", "mobile_log")}
    assert Counter(row["source"] for row in estimates) == {
        "ad_log": 26,
        "mobile_log": 9,
    }
    for row in estimates:
        exact_count = len(
            {token(entry[row["feature"]]) for entry in logs[row["source"]]}
        )
        assert abs(row["estimate"] - exact_count) <= max(0.05 * exact_count, 2)
        assert row["hash_size"] == 5 * row["estimate"]
        assert (
            (row["auto_dim"] // 6) ** 4
            <= row["estimate"]
            < (row["auto_dim"] // 6 + 1) ** 4
        )
    assert_same_rows(
        collect_rows(JOBS["vocabulary_sizes_approx"](strained, small_dir)), estimates
    )


def test_deciles_have_bounded_rank_error_and_exact_counts(spark, odd_dir, tmp_path):
    log = [{**row, "i13": float("nan")} for row in read(odd_dir, "ad_log")]
    data_dir = odd_tables.copy_with_overrides(odd_dir, tmp_path / "data", ad_log=log)
    deciles = collect_rows(
        JOBS["dense_quantile_buckets"](spark, data_dir, str(tmp_path))
    )
    assert len(deciles) == 12 * 9
    for row in deciles:
        values = np.array([entry[row["feature"]] for entry in log], float)
        values = values[np.isfinite(values)]
        quantile = row["decile"] / 10
        assert row["n"] == len(values) and row["boundary"] in values
        assert (values < row["boundary"]).sum() <= (quantile + 0.002) * len(values) + 1
        assert (
            row["rows_at_or_below"]
            == (values <= row["boundary"]).sum()
            >= (quantile - 0.002) * len(values) - 1
        )

    edges = [row["boundary"] for row in deciles if row["feature"] == "i2"]
    buckets = index_by_key(
        collect_rows(outputs.read_table(spark, str(tmp_path / "buckets"))),
        "impression_id",
    )
    for row in log:
        assert buckets[row["impression_id"]]["buckets"][1] == sum(
            edge <= formulas.finite_or_zero(row["i2"]) for edge in edges
        )


def test_transform_and_boundaries_can_be_set_per_feature(spark, tiny_dir):
    result = index_by_key(
        collect_rows(
            JOBS["dense_transform"](spark, tiny_dir, {"i2": F.abs}, {"i2": [0]})
        ),
        "impression_id",
    )
    for row in read(tiny_dir, "ad_log"):
        actual = result[row["impression_id"]]
        i1 = formulas.finite_or_zero(row["i1"])
        i2 = formulas.finite_or_zero(row["i2"])
        assert actual["transformed"][:2] == [(i1 - 3.0) / 4.2, abs(i2)]
        assert actual["buckets"][1] == (i2 >= 0)


def test_split_samples_20_percent_for_test_and_uses_last_rows_for_validation(
    spark, strained, odd_dir, tmp_path
):
    rows = collect_rows(
        JOBS["train_validation_test_split"](spark, odd_dir, str(tmp_path))
    )
    subsets = [
        row["subset"] for row in sorted(rows, key=lambda row: row["impression_id"])
    ]
    assert len(subsets) == len(read(odd_dir, "ad_log"))
    for part in (subsets, subsets[: len(subsets) // 2], subsets[len(subsets) // 2 :]):
        assert abs(part.count("test") - len(part) / 5) <= 2 * len(part) ** 0.5
    non_test = [subset for subset in subsets if subset != "test"]
    train_count = len(non_test) * 4 // 5
    assert non_test == ["train"] * train_count + ["validation"] * (
        len(non_test) - train_count
    )
    assert len(list(tmp_path.glob("subsets/*/data/subset=*"))) == 3
    assert_same_rows(
        collect_rows(JOBS["train_validation_test_split"](strained, odd_dir)), rows
    )


def test_validation_split_sorts_null_times_first(strained):
    df = strained.range(10).selectExpr("id", "if(id < 3, string(9 - id), NULL) AS time")
    split_df = sampling.split(df, "id", validation_share=0.5, order=["time"])
    assert {row.id for row in split_df.filter("subset = 'validation'").collect()} == {
        8,
        9,
        0,
        1,
        2,
    }


def test_each_epoch_is_reshuffled_into_full_batches(spark, strained, small_dir):
    rows = collect_rows(JOBS["epoch_batches"](spark, small_dir, epochs=3))
    ids = sorted(
        row["impression_id"]
        for row in read(small_dir, "ad_log")
        if row["label"] in (0, 1)
    )
    assert len(rows) == 3 * len(ids) and all(0 <= row["slot"] < 256 for row in rows)
    positions = {
        (row["epoch"], row["impression_id"]): row["batch_no"] * 256 + row["slot"]
        for row in rows
    }
    orders = [[positions[epoch, key] for key in ids] for epoch in range(3)]
    assert all(sorted(order) == list(range(len(ids))) for order in orders)
    for first, second in combinations([range(len(ids)), *orders], 2):
        assert abs(np.corrcoef(first, second)[0, 1]) < 5 / len(ids) ** 0.5
    assert_same_rows(
        collect_rows(JOBS["epoch_batches"](strained, small_dir, epochs=3)), rows
    )


def test_records_round_trip_and_rerun_overwrites_them(spark, odd_dir, tmp_path):
    for _ in range(2):
        records = index_by_key(
            collect_rows(JOBS["example_records_write"](spark, odd_dir, str(tmp_path))),
            "impression_id",
        )
    labelled = [
        row
        for row in query_duckdb(get_job_sql(JOBS["ad_features_prepare"]), odd_dir)
        if row["label"] in (0, 1)
    ]
    for row in labelled:
        record = records[row["impression_id"]]
        assert (record["label"], record["sparse_ids"]) == (
            row["label"],
            row["sparse_ids"],
        )
        assert record["dense_values"] == np.float32(row["dense_values"]).tolist()
    stored_df = outputs.read_table(spark, str(tmp_path / "records"))
    assert stored_df.count() == len(records) == len(labelled)
    assert {("c26", "bigint"), ("i13", "float"), ("label", "float")} <= set(
        stored_df.dtypes
    )
    assert (
        0.12
        < np.mean([record["file_set"] == "test" for record in records.values()])
        < 0.28
    )


def test_negatives_are_sampled_uniformly_from_other_catalog_items(
    spark, strained, odd_dir
):
    rows = collect_rows(JOBS["negative_history"](spark, odd_dir))
    categories = {
        row["item_id"]: row["cate_id"] or 0
        for row in read(odd_dir, "item_catalog")
        if row["item_id"]
    }
    histories = dict(
        (row["event_id"], [click["item_id"] for click in clicks])
        for row, clicks in formulas.with_click_history(
            read(odd_dir, "behavior_log"), "item_id"
        )
    )
    assert sorted(row["event_id"] for row in rows) == sorted(histories)
    sample_counts = Counter()
    for row in rows:
        items = histories[row["event_id"]]
        padding, negatives = [0] * (20 - len(items)), row["neg_hist_item_id"][
            : len(items)
        ]
        assert (row["hist_item_id"], row["seq_length"]) == (items + padding, len(items))
        assert row["neg_hist_item_id"] == negatives + padding and all(
            positive != negative for positive, negative in zip(items, negatives)
        )
        assert (
            row["neg_hist_cate_id"]
            == [categories[item] for item in negatives] + padding
        )
        sample_counts.update(negatives)
    expected_count = sample_counts.total() / len(categories)
    assert (
        sample_counts.keys() == categories.keys()
        and max(sample_counts.values())
        <= 1.1 * expected_count + 6 * expected_count**0.5 + 6
    )
    assert_same_rows(collect_rows(JOBS["negative_history"](strained, odd_dir)), rows)


def test_no_negative_is_sampled_when_catalog_has_no_other_item(
    spark, tiny_dir, tmp_path
):
    only_item_id = Counter(
        row["item_id"] for row in read(tiny_dir, "behavior_log")
    ).most_common(1)[0][0]
    data_dir = odd_tables.copy_with_overrides(
        tiny_dir, tmp_path, item_catalog=[{"item_id": only_item_id}, {"item_id": 0}]
    )
    negatives = defaultdict(set)
    for row in collect_rows(JOBS["negative_history"](spark, data_dir)):
        for positive, negative in zip(row["hist_item_id"], row["neg_hist_item_id"]):
            negatives[positive in (0, only_item_id)].add(negative)
    assert negatives == {True: {0}, False: {only_item_id}}


@pytest.mark.parametrize("k", [0, 21])
def test_k_max_pooling_rejects_out_of_range_k(spark, tiny_dir, k):
    with pytest.raises(ValueError, match="k must lie between"):
        JOBS["history_k_max_pooling"](spark, tiny_dir, k=k)


def test_vocabulary_extension_preserves_ids_and_is_idempotent(
    spark, tiny_dir, odd_dir, tmp_path
):
    def extend_vocabulary(data_dir):
        rows = collect_rows(JOBS["vocabulary_extend"](spark, data_dir, str(tmp_path)))
        return {(row["feature"], row["token"]): row["token_id"] for row in rows}, sum(
            row["is_new"] for row in rows
        )

    initial_vocab, _ = extend_vocabulary(tiny_dir)
    extended_vocab, added_count = extend_vocabulary(odd_dir)
    assert initial_vocab.items() < extended_vocab.items() and added_count == len(
        extended_vocab
    ) - len(initial_vocab)
    assert extend_vocabulary(odd_dir) == (extended_vocab, 0)
