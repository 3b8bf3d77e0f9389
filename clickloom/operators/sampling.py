"""Dataset splits, class weights and shuffled batches.

All randomness comes from hashing the row key with a seed, so results are deterministic across
runs, partitionings and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom import runtime
from clickloom.functions import scalars, sql
from clickloom.operators import ordering, packing

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
# Number of rows split by target range at a time. Serializing pays off if each range gets a few hundred.
_SHUFFLE_CHUNK_ROWS = 1 << 17
_MOST_PACKED_RANGES = 512


def split(
    frame: DataFrame,
    key: str,
    test_share: float = 0.0,
    validation_share: float = 0.0,
    order: Sequence[str] = (),
    seed: int = 2020,
) -> DataFrame:
    """Add ``subset``, assigning a random fraction of rows to test and the rest to train or validation.

    Validation takes the last non-test rows, sorted by ``order`` (if any) and then by ``key``.
    """
    if not (0 <= test_share <= 1 and 0 <= validation_share <= 1):
        raise ValueError("shares must lie between 0 and 1")
    is_test = F.expr(
        f"{scalars.uniform(seed, sql.name(key))} < {sql.number(test_share)}"
    )
    subset = F.when(is_test, TEST)
    if validation_share:
        subset = subset.when(
            ordering.is_in_tail(
                frame.filter(~is_test), [*order, key], validation_share
            ),
            VALIDATION,
        )
    return frame.withColumn("subset", subset.otherwise(TRAIN))


def split_by_time(
    frame: DataFrame, key: str, time_col: str, test_share: float
) -> DataFrame:
    """Add ``subset``, assigning the latest ``test_share`` of rows to test and all earlier rows to train."""
    return frame.withColumn(
        "subset",
        F.when(ordering.is_in_tail(frame, [time_col, key], test_share), TEST).otherwise(
            TRAIN
        ),
    )


def balance_classes(
    frame: DataFrame, label: str, classes: Sequence[int] = (0, 1), counted: str = "true"
) -> DataFrame:
    """Filter to ``classes`` and add a ``sample_weight`` that gives each class the same total weight.

    Weights are computed from rows matching the ``counted`` predicate; a class with no such rows gets null.
    """
    labelled = frame.filter(F.col(label).isin(*classes))
    class_counts = dict(labelled.filter(counted).groupBy(label).count().collect())
    weights = {
        str(value): sum(class_counts.values()) / (len(class_counts) * count)
        for value, count in class_counts.items()
    }
    weight_expr = f"{sql.nested_literal(weights, 'map<string, double>')}[string({sql.name(label)})]"
    return labelled.selectExpr("*", f"{weight_expr} AS sample_weight")


def build_shuffled_batches(
    materialized_df: DataFrame, key: str, batch_size: int, epochs: int, seed: int
) -> DataFrame:
    """Repeat the rows in a new random order for each ``epoch`` and assign ``batch_no`` and ``slot``.

    Each row gets a uniform random sort key, so equal-width ranges have similar row counts. Counting them reads
    only ``key``; the full rows are shuffled once, in columnar batches, and sorted only within each range.
    """
    if batch_size < 1 or epochs < 1:
        raise ValueError("batch_size and epochs must be at least 1")
    num_ranges = min(
        math.ceil(runtime.scan_partition_count(materialized_df) / 2),
        runtime.partition_count_for(materialized_df),
    )
    random_expr, *epoch_random_exprs = (
        scalars.uniform(seed, str(epoch), sql.name(key))
        for epoch in ("epoch", *range(epochs))
    )
    partition_ids = sql.array(
        f"{epoch * num_ranges} + int(({expr}) * {num_ranges})"
        for epoch, expr in enumerate(epoch_random_exprs)
    )
    assigned = materialized_df.selectExpr("*", f"{partition_ids} AS _range")
    exploded = assigned.withColumn("_range", F.explode("_range"))
    partition_sizes = dict(exploded.groupBy("_range").count().collect())
    if num_ranges <= _MOST_PACKED_RANGES:
        partitioned = _repartition_serialized(assigned, epochs, epochs * num_ranges)
    else:
        partitioned = exploded.repartitionById(epochs * num_ranges, "_range")
    sorted_df = (
        partitioned.selectExpr(f"int(_range div {num_ranges}) AS epoch", "*")
        .selectExpr("*", f"{random_expr} AS _draw")
        .sortWithinPartitions("_draw", sql.name(key))
        .selectExpr("*", "monotonically_increasing_id() AS _place")
    )
    offset = f"{ordering.partition_offset(partition_sizes, '_range')} - epoch * {sum(partition_sizes.values()) // epochs}L"
    position = f"({offset} + {ordering.ROW_IN_PARTITION})"
    return sorted_df.selectExpr(
        "* EXCEPT (_draw, _range, _place)",
        f"{position} div {batch_size} AS batch_no",
        f"int({position} % {batch_size}) AS slot",
    )


def _repartition_serialized(df: DataFrame, epochs: int, partitions: int) -> DataFrame:
    """Replicate each row to every partition id in its ``_range`` array, shuffling the rows as Parquet bytes."""

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in packing.rebatch(batches, _SHUFFLE_CHUNK_ROWS):
            table = chunk.drop_columns("_range").combine_chunks()
            for partition_ids in (
                chunk["_range"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(-1, epochs)
                .T
            ):
                order = np.argsort(partition_ids, kind="stable")
                for indices in np.split(
                    order, np.flatnonzero(np.diff(partition_ids[order])) + 1
                ):
                    yield pa.record_batch(
                        {
                            "_range": partition_ids[indices[:1]],
                            "_rows": [packing.to_parquet_bytes(table.take(indices))],
                        }
                    )

    def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for partition_id, table in zip(
                batch["_range"], map(packing.unpacked, batch["_rows"])
            ):
                yield from table.append_column(
                    "_range", pa.repeat(partition_id, len(table))
                ).to_batches()

    runtime.ship_package(df.sparkSession)
    partitioned = df.mapInArrow(serialize, "_range int, _rows binary").repartitionById(
        partitions, "_range"
    )
    return partitioned.mapInArrow(deserialize, df.withColumn("_range", F.lit(0)).schema)
