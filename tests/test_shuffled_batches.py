"""Rows replicated for each epoch are packed before the shuffle."""

import re

from clickloom.functions import scalars
from clickloom.operators import sampling


def test_packed_shuffle_preserves_columns_and_seeded_order(spark, monkeypatch, capsys):
    def build_batches():
        return sampling.build_shuffled_batches(df, "id", 16, 3, seed=7)

    df = spark.range(500).selectExpr(
        "id", "nullif(string(id % 5), '0') AS text", "array(id / 3, NULL) AS numbers"
    )
    position_expr = f"(row_number() OVER (PARTITION BY epoch ORDER BY {scalars.uniform(7, 'epoch', 'id')}, id) - 1)"
    replicated_df = df.selectExpr("explode(sequence(0, 2)) AS epoch", "*")
    expected = sorted(
        replicated_df.selectExpr(
            "*", f"{position_expr} div 16", f"{position_expr} % 16"
        ).collect()
    )
    build_batches().explain()
    assert re.search(r"Exchange .*\n.*MapInArrow", capsys.readouterr().out)
    assert sorted(build_batches().collect()) == expected
    monkeypatch.setattr(sampling, "_MOST_PACKED_RANGES", 0)
    assert sorted(build_batches().collect()) == expected
