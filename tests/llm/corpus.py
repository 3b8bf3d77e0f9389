"""Small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "row doc digest size range spans score margin fingerprint words key training place start n".split()
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "one"),
    (9005, "Twice THE same ÉCOLE row \U0001f600 \x1c\x00 end"),
    (9005, "Twice THE same ÉCOLE row \U0001f600 \x1c\x00 end"),
    (9005, "the same id with another text"),
    (None, "a row without an id"),
    (-7, "a negative id"),
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def random_text(seed, num_words, vocab_size=5000, prefix="w"):
    """Generate random text with a Zipf-like word distribution."""
    rng = random.Random(seed)
    return " ".join(
        f"{prefix}{int(vocab_size ** rng.random())}" for _ in range(num_words)
    )


def table(spark, rows, num_partitions=3):
    """Build a DataFrame from ``(doc_id, text[, source])`` tuples, adding null and conflicting columns."""
    records = [
        {"doc_id": row[0], "text": row[1], "source": row[2] if len(row) > 2 else None}
        for row in rows
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).repartition(
        num_partitions
    )
    return df.selectExpr(
        "*",
        "bigint(length(text)) AS n_chars",
        *(f"'other' AS `{name}`" for name in CONFLICTING_COLUMNS),
    )
