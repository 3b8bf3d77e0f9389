"""Corpus processing jobs. Each applies one operator to a full table in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom import runtime
from clickloom.llm import (
    compression,
    expressions,
    markov,
    mixing,
    nearest,
    privacy,
    repeats,
    rules,
    segmentations,
    simhash,
    token_counts,
)

# Minimum predicted probability of good quality required to accept a document.
QUALITY_THRESHOLD = 0.3
SHINGLE_WORDS = 3
SIMHASH_RADIUS = 2
# Uniform weights, or the closest weights that drop at most 20% of the corpus.
SOURCE_WEIGHTS = mixing.even_shares
SEGMENTATIONS = 2
# The default vocabulary scores pieces by negative rank, so 1,000 ranks change the sampling weight by a factor of e.
SEGMENTATION_ALPHA = 0.001


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return runtime.spread(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        "doc_id",
        bytes_per_core=4 << 20,
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log10 probability under hidden Markov and unigram models, holding out one of seven folds."""
    scored = markov.score_documents(
        documents(spark, data_dir), training=~_in_fold(2, 7)
    )
    return scored.selectExpr(
        "doc_id",
        "NOT training AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_score AS base_score",
        "score",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and return word counts and a hash of the remaining words."""
    deduplicated = repeats.remove_duplicate_spans(
        documents(spark, data_dir), min_words=50
    )
    digest = F.sha2(F.array_join(expressions.words(F.col("text")), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = rules.apply_rules(documents(spark, data_dir), report=metric_names)
    base_failed = rules.RULES["too_short"](evaluated) | rules.RULES["repeated_phrases"](
        evaluated
    )
    return evaluated.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def with_quality_scores(docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``score`` and ``predicted`` columns from a classifier trained with 20% of the labels held out."""
    labels = docs.sparkSession.read.parquet(f"{data_dir}/labels.parquet").filter(
        ~_in_fold(0, 5)
    )
    scored = compression.fit(docs, labels).score(docs)
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and predicted label from the compression-based classifier."""
    scored = with_quality_scores(documents(spark, data_dir), data_dir)
    return scored.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "score", "predicted", "margin"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(
        documents(spark, data_dir), SHINGLE_WORDS, SIMHASH_RADIUS
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token count and score of each text's best segmentation."""
    return token_counts.count_tokens(documents(spark, data_dir))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document part's slot in the longest mixture that follows ``SOURCE_WEIGHTS`` without repetition."""
    return mixing.interleave(
        documents(spark, data_dir), SOURCE_WEIGHTS, keep=["doc_id", "source"]
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th embedding by inner product, quantising vectors in steps of 1/1024."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = embeddings.select(
        "vec_id", nearest.quantise(F.col("embedding"), 1024).alias("vector")
    )
    return nearest.top_k(vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII entity counts by kind, a hash of the entity spans, and all redacted spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return privacy.sanitise(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in privacy.PII_PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*privacy.PII_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample two distinct segmentations of each text, with their probabilities and a round-trip decoding check."""
    return segmentations.sample_segmentations(
        documents(spark, data_dir), SEGMENTATIONS, SEGMENTATION_ALPHA
    )
