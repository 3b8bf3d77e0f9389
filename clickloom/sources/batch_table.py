"""Incrementally written tables whose write cost scales with the batch size."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom import runtime
from clickloom.functions import sql
from clickloom.sources import files, outputs


def get_latest_rows(df: DataFrame, keys: Sequence[str], order_column: str) -> DataFrame:
    """Return the latest row per key according to ``order_column``, dropping that column."""
    latest_row = F.expr(
        f"max_by(struct({sql.names(df.drop(order_column).columns)}), {sql.name(order_column)}) AS _row"
    )
    return df.groupBy(*keys).agg(latest_row).select("_row.*")


class BatchTable:
    """A table that numbered batches append to or, given ``keys``, upsert into.

    Each batch is committed as one version, so a batch replayed after a restart is detected and skipped.
    A version holds only its batch's rows, and reads return the latest row per key. To keep reads
    fast, every 16th version also compacts the previous 15, every 256th the previous 255, and so
    on. Each row is therefore rewritten only a few times, however many batches follow.

    ``partition`` is a SQL expression that evaluates to an integer or a string of digits. Each value
    has its own folder, which allows partition pruning. The table folder is listed once, on
    construction, and concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str] = (),
        partition: str | None = None,
        merge_every: int = 16,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.keys = list(keys)
        self.partition = partition
        self.merge_every = merge_every
        self._layout = {
            "keys": self.keys,
            "partition": partition,
            "merge_every": merge_every,
        }
        self._versions = {
            version.number: version for version in outputs.list_versions(spark, folder)
        }
        self._written: dict[int, files.ManagedFolder] = {}
        self.batches = max(self._versions, default=0)
        if self.batches and self.facts(self.batches - 1)["layout"] != self._layout:
            raise ValueError(f"{folder} was written with other keys or partitions")

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> BatchTable:
        """Open an existing table, using the schema and layout of its latest version."""
        version = outputs.latest(spark, folder)
        schema = version.table(spark).drop("_batch", "part").schema.toDDL()
        return cls(spark, folder, schema, **version.manifest(spark)["layout"])

    def write(self, df: DataFrame, batch_id: int, **metadata: Any) -> None:
        """Commit a batch with its ``metadata``; usable with ``foreachBatch``. Requires at most one row per key."""
        if batch_id == self.batches - 1:
            return
        if batch_id != self.batches:
            raise ValueError(
                f"{self.folder} expects batch {self.batches}; it belongs to another checkpoint"
            )
        version = batch_id + 1
        df = df.withColumn("_batch", F.lit(batch_id).cast("long"))
        if versions_to_compact := [
            previous
            for previous in self._live(batch_id)
            if previous > self._starts_after(version)
        ]:
            df = df.unionByName(self._stored(versions_to_compact))
            df = (
                get_latest_rows(
                    df.withColumn("_order", F.col("_batch")), self.keys, "_order"
                )
                if self.keys
                else df
            )
        if self.partition:
            df = df.withColumn("part", F.expr(self.partition)).hint("rebalance", "part")
        pending_version = outputs.PendingVersion(self.spark, self.folder, version)
        pending_version.add(df, partition_by=["part"] if self.partition else ())
        self._versions[version], self._written[version] = (
            pending_version.commit(layout=self._layout, **metadata),
            pending_version.folder,
        )
        self.batches = version

    def read(
        self,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
        partitions: Collection[str] | None = None,
        as_of: int | None = None,
    ) -> DataFrame:
        """Read the snapshot as of batch ``as_of`` (default: latest), applying ``key_filter`` before deduplication."""
        live_versions = list(self._live(self.batches if as_of is None else as_of + 1))
        df = key_filter(self._stored(live_versions, partitions))
        return (
            get_latest_rows(df, self.keys, "_batch")
            if self.keys and len(live_versions) > 1
            else df.drop("_batch")
        )

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows written by a batch."""
        return (
            self._stored([batch_id + 1])
            .filter(F.col("_batch") == batch_id)
            .drop("_batch")
        )

    def facts(self, batch_id: int) -> dict[str, Any]:
        """Return the metadata committed with a batch."""
        return self._versions[batch_id + 1].manifest(self.spark)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in ``df``."""
        return {
            value
            for (value,) in df.selectExpr(f"string({self.partition})")
            .distinct()
            .collect()
        }

    def partitions(self) -> set[str]:
        """Return the values of all non-empty partitions."""
        return {
            value
            for version in self._live(self.batches)
            for value in self._folders(version)
        }

    def prune(self, keep_as_of: int) -> None:
        """Delete versions written by this instance that neither the current nor the ``keep_as_of`` snapshot needs."""
        for version in self._written.keys() - {
            *self._live(self.batches),
            *self._live(keep_as_of + 1),
        }:
            self._written.pop(version).remove()
            del self._versions[version]

    def _starts_after(self, version: int) -> int:
        """Return the latest earlier version that is not compacted into ``version``."""
        span = 1
        while version % (span * self.merge_every) == 0:
            span *= self.merge_every
        return version - span

    def _live(self, version: int) -> Iterator[int]:
        """Yield the versions that make up the snapshot as of ``version``."""
        while version:
            yield version
            version = self._starts_after(version)

    def _folders(self, version: int) -> dict[str, str]:
        partition_paths = files.glob_paths(
            self.spark, f"{self._versions[version].path}/data", "part=*"
        )
        return {path.rpartition("=")[2]: path for path in partition_paths}

    def _stored(
        self, numbers: Sequence[int], partitions: Collection[str] | None = None
    ) -> DataFrame:
        if partitions is None:
            paths = [f"{self._versions[version].path}/data" for version in numbers]
        else:
            paths = [
                path
                for version in numbers
                for value, path in self._folders(version).items()
                if value in partitions
            ]
        return runtime.read_parquet_folders(
            self.spark, paths, f"{self.schema}, _batch bigint"
        )
