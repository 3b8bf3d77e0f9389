"""From raw documents to training tokens: filter, deduplicate, sanitise, mix and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT_DIR

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables. All
but the last return the columns of ``documents`` and drop any others. Empty input produces empty output, and
long texts are never truncated.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm import mixing, privacy, queries, segmentations, simhash
from clickloom.llm.scratch import materialize_with_cleanup

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows that the compression classifier rejects. Null and empty texts are scored as typical documents."""
    return (
        queries.with_quality_scores(docs.select(COLUMNS), sf_dir)
        .filter("predicted = 1")
        .select(COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group. Null and empty texts form one group."""
    return simhash.drop_near_duplicates(
        docs.select(COLUMNS), queries.SHINGLE_WORDS, queries.SIMHASH_RADIUS
    )


def sanitise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and the terms that reveal it. All rows are kept, and ``n_chars`` is recomputed for changed texts."""
    n_chars = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return (
        privacy.sanitise(docs.select(COLUMNS))
        .withColumn("n_chars", n_chars)
        .select(COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the largest sources to balance the mixture, and sort documents by their start position in it.

    A document is kept in full if its first word is scheduled. None is repeated, and those without words are dropped.
    A corpus with a single source, or with equally sized sources, is not downsampled.
    """
    scheduled_docs = mixing.interleave(
        docs, queries.SOURCE_WEIGHTS, keep=COLUMNS
    ).filter("first_word = 0 AND slot IS NOT NULL")
    return scheduled_docs.orderBy("slot", "offset").select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample distinct encodings of each row, preserving row order. A null or empty text gets one encoding with no ids."""
    return segmentations.sample_segmentations(
        docs, queries.SEGMENTATIONS, queries.SEGMENTATION_ALPHA
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", sanitise),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``. Each reads the previous stage's output from the shared directory.

    Once a stage is materialised, its intermediate tables and the previous stage's output are deleted, so the shared
    directory never holds the output of more than two stages.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return queries.documents(spark, sf_dir)
        *upstream_stages, (name, stage) = stages
        return materialize_with_cleanup(
            spark, lambda: stage(spark, run_stages(upstream_stages), sf_dir), name
        )

    return run_stages(STAGES)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), arguments.data_dir).write.parquet(
        arguments.output_dir
    )
