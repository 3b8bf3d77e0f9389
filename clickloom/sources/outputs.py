"""Versioned job outputs: a rerun supersedes them and an interrupted run cannot corrupt them.

Each write goes to a new numbered folder and is committed by writing its manifest. Readers use the
highest committed version. Nothing is overwritten, so older versions remain until their owner
deletes them.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickloom.sources import files

MANIFEST = "_manifest.json"

log = logging.getLogger("clickloom")


@dataclass(frozen=True)
class Version:
    """A committed version of an output."""

    number: int
    path: str

    def manifest(self, spark: SparkSession) -> dict[str, Any]:
        """Read the metadata committed with this version."""
        return json.loads(files.read_text(spark, f"{self.path}/{MANIFEST}"))

    def table(self, spark: SparkSession, table_name: str = "data") -> DataFrame:
        """Read one of this version's tables using the schema it was written with."""
        schema = StructType.fromJson(self.manifest(spark)["schemas"][table_name])
        df = spark.read.schema(schema).parquet(
            files.literal_pattern(f"{self.path}/{table_name}")
        )
        return df if df.columns == schema.names else df.select(*schema.names)


def list_versions(spark: SparkSession, folder: str) -> list[Version]:
    """List the committed versions in a folder, oldest first."""
    paths = [
        match.rpartition("/")[0]
        for match in files.glob_paths(spark, folder, f"v[0-9]*/{MANIFEST}")
    ]
    return [
        Version(int(path.rpartition("/v")[2].partition("-")[0]), path) for path in paths
    ]


def latest(spark: SparkSession, folder: str) -> Version:
    """Return the latest committed version."""
    versions = list_versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"{folder} holds no complete version")
    return versions[-1]


class PendingVersion:
    """A version being written; readers ignore it until ``commit``."""

    def __init__(self, spark: SparkSession, folder: str, number: int | None = None):
        if number is None:
            number = (
                max(
                    (version.number for version in list_versions(spark, folder)),
                    default=0,
                )
                + 1
            )
        self.spark, self.number = spark, number
        self.folder = files.ManagedFolder(spark, folder, f"v{number:010d}")
        self._schemas: dict[str, Any] = {}

    def add(
        self, df: DataFrame, table_name: str = "data", partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table to this version and return a DataFrame backed by the written files."""
        self._schemas[table_name] = df.schema.jsonValue()
        return files.store(df, f"{self.folder.path}/{table_name}", partition_by)

    def commit(self, **metadata: Any) -> Version:
        """Atomically publish the version, recording ``metadata`` in its manifest."""
        manifest_json = json.dumps({**metadata, "schemas": self._schemas}, indent=1)
        files.create_file_atomically(
            self.spark, f"{self.folder.path}/{MANIFEST}", manifest_json.encode()
        )
        return Version(self.number, self.folder.path)


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest version of a job's output table."""
    version = latest(spark, folder)
    if "layout" in version.manifest(spark):
        raise ValueError(
            f"{folder} is written by a stream, in several versions; read it with BatchTable.open"
        )
    return version.table(spark)


def read_report(spark: SparkSession, folder: str) -> Any:
    """Read the latest version of a job's report."""
    return latest(spark, folder).manifest(spark)["report"]


class Output:
    """The output location for a job's tables and reports; defaults to a new folder under the shared root."""

    def __init__(self, spark: SparkSession, folder: str | None):
        self.spark = spark
        self.folder = str(
            folder or f"{files.shared_root(spark)}/{files.unique('output')}"
        )

    def path(self, name: str) -> str:
        """Return the folder of a named output."""
        return f"{self.folder.rstrip('/')}/{name}"

    def within(self, name: str) -> Output:
        """Return a nested output location for one of several models or stages."""
        return Output(self.spark, self.path(name))

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Publish a table and return a DataFrame backed by the written files."""
        pending_version = PendingVersion(self.spark, self.path(name))
        stored_df = pending_version.add(df, partition_by=partition_by)
        log.info("wrote %s", pending_version.commit().path)
        return stored_df

    def report(self, name: str, content: Any) -> None:
        """Publish and log a small metrics report."""
        PendingVersion(self.spark, self.path(name)).commit(report=content)
        log.info("%s: %s", name, content)

    def count_statuses(self, name: str, df: DataFrame) -> None:
        """Report row counts by ``status``, which must be a low-cardinality column."""
        self.report(name, dict(df.groupBy("status").count().collect()))

    def screened(
        self,
        name: str,
        df: DataFrame,
        valid_condition: str,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Publish valid rows under ``outcome=accepted`` and the rest under ``outcome=quarantine``.

        Both partitions are written in a single pass over the input and committed atomically.
        """
        routed_df = df.selectExpr(
            "*", f"if({valid_condition}, 'accepted', 'quarantine') AS outcome"
        )
        return self.table(name, routed_df, ["outcome", *partition_by]).drop("outcome")
