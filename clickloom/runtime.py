"""Spark session utilities: configuration, parallelism and shipping this package to executors."""

from __future__ import annotations

import io
import math
import threading
import zipfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from importlib import resources
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.sources import files

# Below this size per core, a table has too few row groups to keep all cores evenly busy.
_IDLE_BYTES_PER_CORE = 8 << 20
# Lower bound on the compressed size of a row with a key and a few features.
_ESTIMATED_ROW_BYTES = 16
_MAX_ROWS_PER_TASK = 4 << 20
# The JVM does not JIT-compile methods whose bytecode exceeds this size.
_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
_COMPILED_BYTES = 8000


@dataclass(frozen=True)
class Setting:
    """An integer setting that can be overridden in the session configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a table that is broadcast instead of shuffled.
BROADCAST_BYTES = Setting("spark.clickloom.broadcastBytes", 64 << 20)
# Bytes of stored input per task when building histories or batches.
TASK_BYTES = Setting("spark.clickloom.taskBytes", 16 << 20)
# Number of examples a task holds in memory while training or scoring; does not affect results.
BLOCK_ROWS = Setting("spark.clickloom.blockRows", 32_768)
# Maximum number of training steps between checkpoints; does not affect results.
CHECKPOINT_STEPS = Setting("spark.clickloom.checkpointSteps", 256)


def _estimated_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def scan_partition_count(df: DataFrame) -> int:
    """Return a partition count for a file-backed DataFrame based on its size, with at least one per core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(cores, math.ceil(_estimated_bytes(df) / TASK_BYTES.of(df.sparkSession)))


def estimate_row_count(df: DataFrame) -> int:
    """Estimate the row count from source file sizes, falling back to ``count()`` if they are unknown."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    max_source_bytes = max(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return (
        max_source_bytes // _ESTIMATED_ROW_BYTES
        if max_source_bytes < 1 << 62
        else df.count()
    )


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a full-row shuffle: the session setting, with at least one per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def partition_count_for(df: DataFrame) -> int:
    """Return ``shuffle_partition_count``, increased for large DataFrames to limit the rows per partition."""
    return max(
        shuffle_partition_count(df.sparkSession),
        estimate_row_count(df) // _MAX_ROWS_PER_TASK,
    )


def spread(
    df: DataFrame, key: str, bytes_per_core: int = _IDLE_BYTES_PER_CORE
) -> DataFrame:
    """Repartition a DataFrame by ``key`` if it is too small to use all cores; larger ones are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, key)
        if _estimated_bytes(df) < cores * bytes_per_core
        else df
    )


def is_scan(df: DataFrame) -> bool:
    """Return whether the plan is a scan with only projections and filters, and so has a deterministic row order."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.children().isEmpty()


def materialize_unless_scan(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame so that repeated reads are cheap; a plain scan is returned unchanged."""
    return df if is_scan(df) else files.materialize(df, "rows")


@contextmanager
def wide_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit whole-stage codegen to JIT-compilable method sizes, unless the session sets its own limit."""
    is_unset = spark.conf.get(_METHOD_LIMIT, None) is None
    if is_unset:
        spark.conf.set(_METHOD_LIMIT, _COMPILED_BYTES)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_METHOD_LIMIT)


def force_shuffle_reuse(shuffled_df: DataFrame) -> DataFrame:
    """Make all consumers of a shuffled DataFrame within a plan reuse the same exchange.

    Spark reuses an exchange only if its consumers need the same rows and columns. This predicate is
    always true, but it is non-deterministic and references every column, so the optimiser cannot
    push the consumers' filters and projections below it.
    """
    return shuffled_df.where("spark_partition_id() >= 0 OR string(struct(*)) = ''")


def read_parquet_folders(
    spark: SparkSession, paths: Sequence[str], schema: str
) -> DataFrame:
    """Recursively read the Parquet files under ``paths``; return an empty DataFrame if there are no paths."""
    if not paths:
        return create_small_dataframe(spark, [], schema)
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(*map(files.literal_pattern, paths))
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so that reading it needs no Python tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers; done once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            _add_sources(archive, resources.files(__package__), __package__)
        path = files.scratch_path(spark, __package__) + ".zip"
        files.create_file_atomically(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def _add_sources(archive: zipfile.ZipFile, folder, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
