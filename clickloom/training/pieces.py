"""Utilities for shuffling whole arrays between example *blocks* and model *shards*."""

from __future__ import annotations

import gc
import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_PIECE_BYTES = 16 << 20
# Shard size bounds: smaller shards are not worth the task overhead, and larger ones use too much memory.
_FEWEST_SHARD_BYTES = 4 << 20
_MOST_SHARD_BYTES = 64 << 20

# Messages keyed by the ID of their destination shard or block.
KeyedMessages = Iterable[tuple[int, object]]


def shard_count(spark: SparkSession, size_bytes: int) -> int:
    """Return the number of shards for a model of the given size."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, 2 + size_bytes // _FEWEST_SHARD_BYTES
    )
    return max(parallelism, math.ceil(size_bytes / _MOST_SHARD_BYTES))


def map_arrow_partitions(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], KeyedMessages]
) -> RDD:
    """Apply ``func`` to each partition, passing it Arrow batches instead of individual rows."""

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _freeze_worker_gc()
        return (
            pa.record_batch([[pickle.dumps(message)]], ["piece"])
            for message in func(batches)
        )

    def deserialize(rows: Iterator[Row]) -> KeyedMessages:
        _freeze_worker_gc()
        return (pickle.loads(row.piece) for row in rows)

    return df.mapInArrow(serialize, "piece binary").rdd.mapPartitions(deserialize)


def concat_partitions(left: RDD, right: RDD) -> RDD:
    """Concatenate the matching partitions of two co-partitioned RDDs, ``left`` first, without a shuffle.

    Both hold pickled batches, which ``RDD.union`` would reserialize in an extra Python worker to align batch sizes.
    """
    return RDD(left._jrdd.union(right._jrdd), left.context, left.context.serializer)


def group_messages(messages: KeyedMessages) -> Iterable[tuple[int, dict[type, list]]]:
    """Group a partition's messages by destination shard or block, then by message type."""
    _freeze_worker_gc()
    by_destination = defaultdict(lambda: defaultdict(list))
    for destination, message in messages:
        by_destination[destination][type(message)].append(message)
    return by_destination.items()


def arrow_rdd_to_dataframe(
    spark: SparkSession, tables: RDD, schema: StructType
) -> DataFrame:
    """Convert an RDD of Arrow tables to a DataFrame with the given schema."""
    arrow_schema = to_arrow_schema(schema)

    def serialize(table: pa.Table) -> Iterator[tuple[bytes]]:
        rows_per_batch = math.ceil(len(table) * _PIECE_BYTES / (table.nbytes + 1)) + 1
        for batch in (
            table.select(arrow_schema.names)
            .cast(arrow_schema)
            .to_batches(rows_per_batch)
        ):
            yield (batch.serialize().to_pybytes(),)

    def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _freeze_worker_gc()
        return (
            pa.ipc.read_record_batch(payload.as_buffer(), arrow_schema)
            for batch in batches
            for payload in batch[0]
        )

    return spark.createDataFrame(tables.flatMap(serialize), "piece binary").mapInArrow(
        deserialize, schema
    )


@cache
def _freeze_worker_gc() -> None:
    """Exclude loaded modules from post-task garbage collection, which otherwise takes longer than a short task."""
    gc.collect()
    gc.freeze()
