"""Text and array column expressions shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def text() -> Column:
    """Return the ``text`` column, with null replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def doc_id() -> Column:
    """Return the ``doc_id`` column, cast to long."""
    return F.col("doc_id").cast("long")


def texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_columns``, dropping all other columns regardless of name."""
    return docs.select(doc_id().alias("doc_id"), text().alias("text"), *extra_columns)


def document_key() -> Column:
    """Build a join key from the id and a text hash, to distinguish documents with null or duplicate ids."""
    return F.struct(doc_id().alias("doc_id"), F.xxhash64(text()).alias("digest"))


def pack_row(docs: DataFrame) -> Column:
    """Pack all columns into one struct to avoid name collisions with intermediate columns."""
    return F.struct(docs["*"])


def unpack_row(packed: DataFrame, **extra_columns: Column) -> DataFrame:
    """Expand the ``row`` struct and add ``extra_columns``, which replace fields of the same name."""
    names = packed.schema["row"].dataType.names
    row_columns = [
        extra_columns.pop(name.lower(), packed["row"].getField(name)).alias(name)
        for name in names
    ]
    return packed.select(
        *row_columns, *(column.alias(name) for name, column in extra_columns.items())
    )


def words(value: Column) -> Column:
    """Split a text into words on ASCII whitespace, preserving order."""
    return F.regexp_extract_all(value, F.lit(WORD), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for every array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of non-negative integers with an associative ``combine``, in O(n log n)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda total, i: combine(
                total, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    def scan(initial: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(initial) + 1).cast("int")),
            initial,
            scan_step,
        )

    return let(values, scan)
