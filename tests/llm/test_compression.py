"""Tests for the compression classifier: accuracy and calibration on held-out labels, and edge cases."""

import pytest
from pyspark.sql import functions as F

from clickloom.llm import compression, queries
from tests.llm.corpus import EDGE_CASE_ROWS, random_text, table
from tests.support.results import auc

LABELS_SCHEMA = "doc_id long, quality int"


def corrupted_text(seed, num_words):
    """Generate deliberately corrupted synthetic text."""
    return "### ".join(random_text(seed, num_words).upper().split())


def test_held_out_scores_are_accurate_and_calibrated(spark, small_dir):
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    held_out = (
        queries.quality_classifier(spark, small_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    assert auc(held_out.quality, held_out.score) > 0.95
    assert (held_out.predicted == held_out.quality).mean() > 0.93
    assert held_out.predicted[held_out.quality == 1].mean() > 0.97
    assert held_out.score.mean() == pytest.approx(held_out.quality.mean(), abs=0.05)
    assert (held_out.predicted == (held_out.score >= 0.3)).all()


def test_held_out_labels_do_not_affect_scores(spark, tiny_dir, tmp_path):
    docs = queries.documents(spark, tiny_dir)
    flipped_quality = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels = spark.read.parquet(f"{tiny_dir}/labels.parquet").withColumn(
        "quality", flipped_quality
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    original_df, flipped_df = (
        queries.with_quality_scores(docs, str(path)).select("doc_id", "score")
        for path in (tiny_dir, tmp_path)
    )
    assert dict(original_df.collect()) == dict(flipped_df.collect())


def test_handles_edge_cases_and_scores_long_texts_without_truncation(spark):
    labelled_rows = [
        (i, corrupted_text(i, 100) if i % 4 == 0 else random_text(i, 100))
        for i in range(80)
    ]
    labels = [(i, int(i % 4 > 0)) for i in range(80)] * 2 + [
        (None, 1),
        (1, None),
        (2, 0),
        (555, 0),
        (9001, 1),
    ]
    docs = table(
        spark,
        [
            *labelled_rows,
            (100, f"{random_text(1, 5000)} {corrupted_text(1, 60_000)}"),
            (101, random_text(2, 60_000)),
            *EDGE_CASE_ROWS,
        ],
    )
    model = compression.fit(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    rows = model.score(docs).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == 82 + len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert [scores[i] > 0.5 for i in range(80)] == [i % 4 > 0 for i in range(80)]
    assert scores[100] < 0.3 < scores[101] and scores[9001] == scores[9002]


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    docs = table(spark, [(1, "one text"), (2, "another one"), (3, None)])
    model = compression.fit(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [row.score for row in model.score(docs).collect()] == pytest.approx(
        [score] * 3
    )
    assert model.score(table(spark, [])).isEmpty()
