"""Tests for joining packed blocks of examples to large embedding tables."""

import pyarrow as pa

from clickloom import Category
from clickloom.operators import scoring
from clickloom.operators.blocks import EmbeddingTable


def test_blocks_are_full_and_contiguous_regardless_of_shuffle_order(configured):
    spark = configured(
        {"spark.clickloom.broadcastBytes": 0, "spark.clickloom.blockRows": 300}
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    embeddings_df = spark.range(50).selectExpr(
        "'a' AS table_name", "string(id) AS token", "array(float(id)) AS weights"
    )
    df = spark.range(999, -1, -1, 4).selectExpr("id", "id % 60 AS a").repartition(1)
    features = [Category("a")]

    def process_batches(batches, embeddings):
        for block in batches:
            in_vocabulary = embeddings.find("a", block["input_a"].combine_chunks()) >= 0
            yield pa.table(
                {
                    "id": block["id"],
                    "first": pa.repeat(block["id"][0], len(block)),
                    "known": in_vocabulary,
                }
            )

    examples_df = scoring.encode(df, features, ["id"])
    schema = "id bigint, first bigint, known boolean"
    result_df = EmbeddingTable(embeddings_df, {"a": 1}).map_batches(
        examples_df, "id", features, process_batches, schema
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (i, i // 300 * 300, i % 60 < 50) for i in range(1000)
    ]
