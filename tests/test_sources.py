"""File I/O: text formats, versioned outputs and model directories."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from clickloom import runtime
from clickloom.operators.encoding import TokenDictionary
from clickloom.sources import delimited, files, outputs, tables
from clickloom.sources.outputs import Output
from clickloom.sources.weights import Weights
from tests.support.results import JOBS, assert_same_rows, collect_rows, stopping_at

HEADER = (
    "rating_id,user_id,movie_id,rating,rated_at,title,genres,gender,age,occupation,zip"
)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    # Synthetic titles that cover CSV parsing edge cases.
    titles = [
        'a, "b"',
        '""',
        '"',
        "\\",
        '\\"',
        "a\\",
        " a ",
        "\t",
        "a\nb",
        "a\r\nb",
        "\r",
        "#",
        "é😀",
        "null",
        "\0",
    ]
    titles += ["﻿a", HEADER, "x" * 30_000, "", None]
    rows = [
        (2**63 - 1 - i, None, -1, 5, 0, title, title, "F", 1, 2, title)
        for i, title in enumerate(titles)
    ]
    ratings_df = runtime.create_small_dataframe(
        spark, rows, tables.MOVIE_RATINGS.schema
    )
    delimited.write_csv(ratings_df, str(tmp_path / "files"))
    expected = [
        {name: None if value == "" else value for name, value in row.items()}
        for row in collect_rows(ratings_df)
    ]
    assert_same_rows(
        collect_rows(JOBS["ratings_csv_load"](spark, str(tmp_path / "files"))), expected
    )


@pytest.mark.parametrize(
    "text",
    [
        HEADER.replace("user_id,movie_id", "movie_id,user_id") + "\n1,2,3,4,5,,,,6,7,8",
        HEADER + "\n1,x",
    ],
)
def test_csv_load_fails_on_header_mismatch_or_malformed_record(spark, tmp_path, text):
    (tmp_path / "ratings.csv").write_text(text)
    with pytest.raises(Exception, match="header does not conform|MALFORMED_RECORD"):
        JOBS["ratings_csv_load"](spark, str(tmp_path))


def test_line_numbers_increase_across_file_splits(configured, tmp_path):
    lines = [str(number) * (number % 3) for number in range(400)]
    (tmp_path / "lines.txt").write_text("\n".join(lines) + "\n")
    session = configured({"spark.sql.files.maxPartitionBytes": 200})
    lines_by_number = dict(
        delimited.read_lines(session, str(tmp_path / "lines.txt")).collect()
    )
    assert [lines_by_number[number] for number in sorted(lines_by_number)] == lines


@pytest.mark.parametrize(
    ("name", "table", "sound"),
    [
        ("census_ingest", "census", "status = 'ok'"),
        ("example_records_read", "records", "status = 'ok'"),
        ("vocabulary_load", "vocabulary", "status = 'ok'"),
        ("model_inputs_validate", "samples", "size(failed) = 0"),
    ],
)
def test_invalid_rows_are_quarantined(spark, odd_dir, tmp_path, name, table, sound):
    result_df = JOBS[name](spark, odd_dir, str(tmp_path))
    stored_df = outputs.read_table(spark, str(tmp_path / table))
    expected = {
        "accepted": result_df.filter(sound).count(),
        "quarantine": result_df.filter(f"NOT {sound}").count(),
    }
    assert dict(stored_df.groupBy("outcome").count().collect()) == expected


def test_rerun_overwrites_table_unless_interrupted(spark, tmp_path):
    output = Output(spark, str(tmp_path / "out {a,b} [1] 100%"))
    for size in (3, 5):
        output.table("numbers", spark.range(size))
    with stopping_at(outputs.PendingVersion, "commit", 1):
        output.table("numbers", spark.range(7))
    assert outputs.read_table(spark, output.path("numbers")).count() == 5


@pytest.fixture
def weights(spark, tiny_dir):
    saved = Weights.read(spark, tiny_dir)
    return Weights(saved.embeddings, saved.layers.filter("layer LIKE 'ad/%'"))


def test_interrupted_save_preserves_previous_model(spark, weights, tmp_path):
    with stopping_at(outputs.PendingVersion, "commit", 1):
        weights.save(str(tmp_path))
    with pytest.raises(FileNotFoundError):
        outputs.latest(spark, str(tmp_path))

    weights.save(str(tmp_path))
    with stopping_at(outputs.PendingVersion, "commit", 1):
        Weights(weights.embeddings.limit(1), weights.layers).save(str(tmp_path))
    assert (
        Weights.load(spark, outputs.latest(spark, str(tmp_path))).sizes()
        == weights.sizes()
    )


def test_model_load_rejects_mismatch_with_recorded_sizes(spark, weights, tmp_path):
    weights.save(str(tmp_path))
    part_file = next(tmp_path.glob("*/embeddings/*.parquet"))
    pq.write_table(
        pq.read_table(part_file).slice(0, 1), part_file.with_name("stray.parquet")
    )
    with pytest.raises(ValueError, match="recorded sizes"):
        Weights.load(spark, outputs.latest(spark, str(tmp_path)))


def test_intermediate_tables_are_written_to_shared_directory(spark):
    path, *_ = files.materialize(spark.range(3), "numbers").inputFiles()
    assert Path(path.removeprefix("file:")).is_relative_to(
        files.shared_root(spark).removeprefix("file:")
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        files.shared_root(cluster_session)
