"""Materialize intermediate tables in shared storage to truncate lineage and survive executor loss."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from clickloom.sources import files

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Temporary folder for intermediate tables while ``materialize_with_cleanup`` builds its result.
_workspace: ContextVar[files.ManagedFolder | None] = ContextVar(
    "workspace", default=None
)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as Parquet and read it back, cleaning up the shuffle files used to compute it.

    Materializing an aggregate before a join also lets Spark apply its skew join optimisation.
    """
    spark = df.sparkSession
    workspace = _workspace.get()
    path = (
        f"{workspace.path}/{files.unique(label)}"
        if workspace
        else files.scratch_path(spark, label)
    )
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(df.schema).parquet(files.literal_pattern(path))


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build``, then delete its intermediate tables, even on failure."""
    workspace = files.create_scratch_folder(spark, f"towards-{label}")
    try:
        token = _workspace.set(workspace)
        try:
            df = build()
        finally:
            _workspace.reset(token)
        return stored(df, label)
    finally:
        workspace.remove()
