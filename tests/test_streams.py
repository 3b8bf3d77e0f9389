"""Streaming jobs match the full-table result regardless of micro-batch boundaries or interruptions."""

import re
from collections import Counter, defaultdict
from contextlib import nullcontext
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from clickloom.plans.catalog import get_job_sql
from clickloom.sources import outputs
from clickloom.sources.batch_table import BatchTable
from tests.support import formulas, odd_tables
from tests.support.results import (
    JOBS,
    assert_same_rows,
    collect_rows,
    query_duckdb,
    stopping_at,
)

SOURCES = {
    "stream_mobile_score": "mobile_log",
    "stream_rating_encode": "movie_ratings",
    "stream_hourly_metrics": "served_predictions",
    "stream_user_history": "behavior_log",
}


@pytest.mark.parametrize("name", SOURCES)
def test_late_files_and_restarts_do_not_affect_results(spark, odd_dir, tmp_path, name):
    input_tables = {
        table: pq.read_table(f"{odd_dir}/{table}.parquet")
        for table in odd_tables.TABLE_NAMES
    }
    source_table = input_tables.pop(SOURCES[name])
    data_dir = odd_tables.write(tmp_path / "data [1]", input_tables)
    source_dir = tmp_path / "data [1]" / f"{SOURCES[name]}.parquet"
    source_dir.mkdir()

    # The rows are in random order, so duplicates and late rows land in different files. The first run is
    # interrupted before its batch is committed, the second after the commit but before the stream checkpoints it.
    commit = outputs.PendingVersion, "commit"
    interruptions = [
        stopping_at(*commit, 1),
        stopping_at(*commit, 2, after=True),
        nullcontext(),
    ]
    for part, interruption in enumerate(interruptions):
        pq.write_table(
            source_table.take(list(range(part, source_table.num_rows, 3))),
            source_dir / f"part-{part}.parquet",
        )
        with interruption:
            result_df = JOBS[name](
                spark, data_dir, str(tmp_path / "output"), files_per_batch=1
            )
    assert_same_rows(
        collect_rows(result_df), query_duckdb(get_job_sql(JOBS[name]), odd_dir)
    )


def write_stream_batch(data_dir, table, schema_dir, rows):
    source_dir = data_dir / f"{table}.parquet"
    source_dir.mkdir(exist_ok=True)
    pq.write_table(
        odd_tables.table_from_rows(schema_dir, table, rows),
        source_dir / f"part-{len(list(source_dir.iterdir()))}.parquet",
    )


@pytest.fixture
def partitions_read(monkeypatch):
    """Record the partition directories scanned by partition-filtered reads."""
    scanned_partitions = set()
    original_read = BatchTable.read

    def spy_read(table, narrow=lambda df: df, partitions=None):
        df = original_read(table, narrow, partitions)
        scanned_partitions.update(
            path.split("/")[-2] for path in df.inputFiles() if partitions is not None
        )
        return df

    monkeypatch.setattr(BatchTable, "read", spy_read)
    return scanned_partitions


def test_late_rows_are_deduplicated_reading_only_their_hour_partition(
    spark, tiny_dir, tmp_path, partitions_read
):
    def make_prediction(prediction_id, days):
        served_at = odd_tables.START + timedelta(days=days)
        return {
            "prediction_id": prediction_id,
            "task": "rating",
            "label": 1.0,
            "pred": float(prediction_id),
            "served_at": served_at,
        }

    for rows in (
        [make_prediction(1, 0), make_prediction(2, 30), make_prediction(3, 60)],
        [make_prediction(1, 0), make_prediction(5, 0), make_prediction(5, 0)],
    ):
        partitions_read.clear()
        write_stream_batch(tmp_path, "served_predictions", tiny_dir, rows)
        result_df = JOBS["stream_hourly_metrics"](
            spark, str(tmp_path), str(tmp_path / "output")
        )
    assert result_df.orderBy("hour_start").select("n", "prediction_mean").collect() == [
        (2, 3),
        (1, 2),
        (1, 3),
    ]
    assert partitions_read == {f"part={odd_tables.START.timestamp():.0f}"}


def test_single_user_batch_reads_only_one_bucket(
    spark, tiny_dir, tmp_path, partitions_read
):
    def make_click(event_id, user):
        return {
            "event_id": event_id,
            "user_id": user,
            "item_id": event_id + 1,
            "click": 1,
            "event_time": odd_tables.START,
        }

    for rows in ([make_click(user, user) for user in range(50)], [make_click(99, 7)]):
        write_stream_batch(tmp_path, "behavior_log", tiny_dir, rows)
        result_df = JOBS["stream_user_history"](
            spark, str(tmp_path), str(tmp_path / "output")
        )
    updated_df = result_df.filter("seq_length > 1").selectExpr(
        "user_id", "slice(hist_item_id, 1, 3)"
    )
    assert updated_df.collect() == [(7, [8, 100, 0])]
    assert result_df.count() == 50 and len(partitions_read) == 1


@pytest.mark.parametrize("keys", [["key"], []], ids=["upsert", "append"])
def test_batch_writes_are_idempotent_across_replays_and_compaction(
    spark, tmp_path, keys
):
    table = BatchTable(
        spark, str(tmp_path), "key bigint, batch int", keys, merge_every=2
    )
    expected = {}
    assert table.read().isEmpty()
    for batch_id in [0, 1, 1, 2, 3, 4, 5, 6]:
        batch_df = spark.range(batch_id, batch_id + 3).selectExpr(
            "nullif(id, 2) AS key", f"{batch_id} AS batch"
        )
        table.write(batch_df, batch_id)
        expected.update((row.key if keys else row, row) for row in batch_df.collect())
        assert Counter(
            BatchTable.open(spark, str(tmp_path)).read().collect()
        ) == Counter(expected.values())
    with pytest.raises(ValueError, match="another checkpoint"):
        table.write(batch_df, 0)
    with pytest.raises(ValueError, match="written by a stream"):
        outputs.read_table(spark, str(tmp_path))


def test_pruning_retains_current_and_requested_snapshots(spark, tmp_path):
    table = BatchTable(
        spark, str(tmp_path), "key int, batch int", ["key"], merge_every=2
    )
    for batch_id in range(5):
        table.write(
            spark.sql(f"SELECT {batch_id % 2} AS key, {batch_id} AS batch"), batch_id
        )
    table.prune(keep_as_of=2)
    assert [
        version.number for version in outputs.list_versions(spark, str(tmp_path))
    ] == [2, 3, 4, 5]
    assert (dict(table.read(as_of=2).collect()), dict(table.read().collect())) == (
        {0: 2, 1: 1},
        {0: 4, 1: 3},
    )


def compute_online_predictions(log):
    rows_by_day = defaultdict(list)
    for row in formulas.distinct(log, "id"):
        if row["click"] in (0, 1) and re.fullmatch("[0-9]{8}", row["hour_code"] or ""):
            rows_by_day[row["hour_code"][:6]].append(row)
    weights = defaultdict(float)
    squared_grad_sums = defaultdict(lambda: 0.1)
    for day, rows in sorted(rows_by_day.items()):
        gradients = defaultdict(float)
        for row in rows:
            keys = [
                "bias",
                *(
                    (name, formulas.mobile_token(row, name))
                    for name in sum(formulas.MOBILE_GROUPS, [])
                ),
            ]
            pred = formulas.sigmoid(sum(weights[key] for key in keys))
            yield {"id": row["id"], "day_code": day, "pred": pred}
            for key in keys:
                gradients[key] += pred - row["click"]
        for key, grad in gradients.items():
            squared_grad_sums[key] += grad**2
            weights[key] -= 0.1 * grad / squared_grad_sums[key] ** 0.5


def test_online_training_is_unaffected_by_late_data_and_restarts(
    spark, strained, odd_dir, tmp_path
):
    log = [
        row
        for row in odd_tables.read(odd_dir, "mobile_log")
        if not "240306" <= (row["hour_code"] or "") < "3"
    ]
    late_rows = [row for row in log if (row["hour_code"] or "").startswith("240302")][
        ::2
    ]
    job = JOBS["stream_online_training"]
    dirs = (str(tmp_path), str(tmp_path / "output"))

    write_stream_batch(
        tmp_path, "mobile_log", odd_dir, [row for row in log if row not in late_rows]
    )
    job(spark, *dirs)
    write_stream_batch(tmp_path, "mobile_log", odd_dir, late_rows)
    with stopping_at(outputs.PendingVersion, "commit", 2, after=True):
        job(spark, *dirs)
    assert late_rows and job(strained, *dirs).count() == len(
        list(compute_online_predictions(log))
    )

    # Duplicate rows do not update the model. Each daily version stores only the weights for that day's
    # feature values, plus the bias.
    versions = outputs.list_versions(spark, f"{dirs[1]}/model/days")
    write_stream_batch(tmp_path, "mobile_log", odd_dir, log[:20])
    assert_same_rows(
        collect_rows(job(spark, *dirs)), list(compute_online_predictions(log))
    )
    assert outputs.list_versions(spark, f"{dirs[1]}/model/days") == versions
    scored_ids = {row.id for row in versions[-1].table(spark, "predictions").collect()}
    names = sum(formulas.MOBILE_GROUPS, [])
    feature_values = {
        (name, formulas.mobile_token(row, name))
        for row in log
        if row["id"] in scored_ids
        for name in names
    }
    assert versions[-1].table(spark, "weights").count() == len(feature_values) + 1
