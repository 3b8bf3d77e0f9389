"""Exact global row numbering without moving all rows to a single partition."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions import sql
from clickloom.sources import files

# monotonically_increasing_id() stores the per-partition row index in the lower 33 bits and the partition id above.
_PARTITION_ID = "int(shiftright(_place, 33))"
ROW_IN_PARTITION = f"(_place & {2**33 - 1}L)"


@dataclass(frozen=True)
class NumberedRows:
    """Numbered rows and the row count of each non-empty group."""

    rows: DataFrame
    sizes: dict[str, int]

    @property
    def count(self) -> int:
        """The total row count across all groups."""
        return sum(self.sizes.values())


def partition_offset(sizes: Mapping[int, int], partition_id: str) -> str:
    """Build an expression for the total row count of all partitions before ``partition_id``."""
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
        )
    )
    return f"{sql.nested_literal(offsets, 'array<bigint>')}[{partition_id}]"


def number_rows(
    df: DataFrame, order_cols: Sequence[str], output_col: str, per: str | None = None
) -> NumberedRows:
    """Add a zero-based row number ordered by ``order_cols``, which must uniquely identify each row.

    Rows are range-partitioned, sorted and materialized; only row counts are collected to the driver.
    If ``per`` names a low-cardinality string column, numbering restarts for each of its values.
    """
    sort_keys = [per, *order_cols] if per else list(order_cols)
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_df = files.materialize(
        sorted_df.selectExpr("*", "monotonically_increasing_id() AS _place"), "sorted"
    )

    group_expr = sql.name(per) if per else "''"
    partition_sizes = Counter()
    group_sizes = Counter()
    for partition_id, label, size in (
        sorted_df.groupBy(F.expr(_PARTITION_ID), F.expr(group_expr)).count().collect()
    ):
        partition_sizes[partition_id] += size
        group_sizes[label] += size
    labels = sorted(group_sizes)
    offsets = dict(
        zip(labels, accumulate((group_sizes[label] for label in labels), initial=0))
    )

    group_offset = f"{sql.nested_literal(offsets, 'map<string, bigint>')}[{group_expr}]"
    position = f"{partition_offset(partition_sizes, _PARTITION_ID)} + {ROW_IN_PARTITION} - {group_offset}"
    return NumberedRows(
        sorted_df.selectExpr(
            "* EXCEPT (_place)", f"{position} AS {sql.name(output_col)}"
        ),
        dict(group_sizes),
    )


def is_in_tail(df: DataFrame, order_cols: Sequence[str], fraction: float) -> Column:
    """Return a predicate matching rows after the first ``floor((1 - fraction) * n)``, ordered by ``order_cols``.

    Only ``order_cols`` are sorted, nulls first. The predicate compares each row with the first
    sort key of the tail, so the full rows are never shuffled.
    """
    numbered = number_rows(df.select(*order_cols), order_cols, "_position")
    head_count = math.floor((1 - Fraction(str(fraction))) * numbered.count)
    if head_count == numbered.count:
        return F.lit(False)
    (boundary_row,) = numbered.rows.filter(f"_position = {head_count}").collect()
    cutoff = [
        F.lit(boundary_row[column]).cast(df.schema[column].dataType).alias(column)
        for column in order_cols
    ]
    return F.struct(*order_cols) >= F.struct(*cutoff)
