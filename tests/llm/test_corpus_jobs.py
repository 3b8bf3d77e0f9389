"""Tests for the corpus jobs on the input tables, and for each pipeline stage."""

from collections import Counter

import pytest

import corpus_pipeline
from clickloom.llm import queries
from clickloom.llm.scratch import stored
from clickloom.plans.catalog import get_job_sql
from clickloom.sources import files
from tests.llm.corpus import EDGE_CASE_ROWS, table, split_words
from tests.support.results import assert_same_rows, collect_rows, query_duckdb


@pytest.mark.parametrize("job", [queries.substring_dedup, queries.nearest_vectors])
def test_job_matches_reference_sql(spark, tiny_dir, job):
    assert_same_rows(
        collect_rows(job(spark, tiny_dir)), query_duckdb(get_job_sql(job), tiny_dir)
    )


def stage_results(spark, docs, data_dir):
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
        yield docs.collect()


def test_each_stage_transforms_previous_stage_output(spark, tiny_dir):
    input_rows = queries.documents(spark, tiny_dir).collect()
    quality_by_id = dict(
        spark.read.parquet(f"{tiny_dir}/labels.parquet")
        .select("doc_id", "quality")
        .collect()
    )
    rows = [
        (row.doc_id, row.text, "hot" if row.doc_id % 2 else row.source)
        for row in input_rows
    ]
    longest_clean_row = max(
        (row for row in rows if quality_by_id.get(row[0])), key=lambda row: len(row[1])
    )
    rows += [
        (1000, longest_clean_row[1], "copies"),
        (1001, f"{longest_clean_row[1]} the", "copies"),
        *EDGE_CASE_ROWS,
    ]
    accepted, deduplicated, sanitised, mixed, encoded = stage_results(
        spark, table(spark, rows), tiny_dir
    )
    assert all(
        list(result[0].asDict()) == corpus_pipeline.COLUMNS
        for result in (accepted, deduplicated, sanitised, mixed)
    )

    accepted_counts = Counter(quality_by_id.get(row.doc_id) for row in accepted)
    assert (
        accepted_counts[1] > 0.95 * Counter(quality_by_id.values())[1]
        and accepted_counts[0] < 0.5 * Counter(quality_by_id.values())[0]
    )

    assert {1000, 1001} <= {row.doc_id for row in set(accepted) - set(deduplicated)}
    assert (
        len({row.text or "" for row in deduplicated})
        == len(deduplicated)
        > 0.8 * len(accepted)
    )

    assert Counter(row.doc_id for row in sanitised) == Counter(
        row.doc_id for row in deduplicated
    )
    assert any("@mail" in (row.text or "") for row in deduplicated)
    assert all(
        "@mail" not in row.text and row.n_chars == len(row.text)
        for row in sanitised
        if row.text
    )

    assert set(mixed) < set(sanitised)
    assert {
        row.source for row in set(sanitised) - set(mixed) if split_words(row.text)
    } == {"hot"}

    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed * queries.SEGMENTATIONS
    )
    assert all(row.round_trip for row in encoded)


def test_pipeline_cleans_up_intermediate_outputs(configured, tiny_dir, tmp_path):
    session = configured({"spark.sql.shuffle.partitions": 2})
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "shared_root", lambda _: str(tmp_path))
        encoded = corpus_pipeline.run(session, tiny_dir).collect()
    assert len(encoded) > 100 and all(row.round_trip for row in encoded)
    assert [
        marker.parent.name.partition("-")[0] for marker in tmp_path.rglob("_SUCCESS")
    ] == ["sentencepiece_encoding"]


def test_empty_corpus_produces_no_tokens(spark, tiny_dir, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tiny_dir}/{name}.parquet").limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
