"""Utilities for small files and scratch folders on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters so that the pattern matches exactly ``path``."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def unique(label: str) -> str:
    """Return a file name with a random suffix to avoid collisions between runs."""
    return f"{label}-{uuid.uuid4().hex[:12]}"


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, f"{literal_pattern(folder)}/{pattern}"
    )
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    folder, _, _ = path.rpartition("/")
    fs, temp_path = _get_filesystem_and_path(spark, f"{folder}/{unique('_draft')}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    target_path = _get_filesystem_and_path(spark, path)[1]
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"could not create {path}")


def shared_root(spark: SparkSession) -> str:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickloom-"))
    return sc.getCheckpointDir()


class ManagedFolder:
    """A uniquely named folder created by this library, which never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent}/{unique(label)}"
        self._system, self._located = _get_filesystem_and_path(spark, self.path)
        self._system.mkdirs(self._located)

    def remove(self) -> None:
        """Remove the folder now."""
        self._system.delete(self._located, True)

    def remove_at_exit(self) -> None:
        """Remove the folder when the Spark application ends."""
        self._system.deleteOnExit(self._located)


@cache
def _scratch_root(application: str, root: str) -> str:
    folder = ManagedFolder(SparkSession.active(), root, f"scratch-{application}")
    folder.remove_at_exit()
    return folder.path


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage for temporary data that is removed when the application ends."""
    return f"{_scratch_root(spark.sparkContext.applicationId, shared_root(spark))}/{unique(label)}"


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create a scratch folder in shared storage that can be removed before the application ends."""
    return ManagedFolder(
        spark,
        _scratch_root(spark.sparkContext.applicationId, shared_root(spark)),
        label,
    )


def store(frame: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to a new path as Parquet and read it back, preserving column order."""
    frame.write.parquet(path, partitionBy=list(partition_by) or None)
    stored_df = frame.sparkSession.read.schema(frame.schema).parquet(
        literal_pattern(path)
    )
    return stored_df.select(*frame.columns) if partition_by else stored_df


def materialize(
    frame: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize a DataFrame in shared storage to truncate its lineage and survive executor loss."""
    return store(frame, scratch_path(frame.sparkSession, label), partition_by)
