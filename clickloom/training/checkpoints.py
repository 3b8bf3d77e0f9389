"""Checkpoints for iterative jobs, written after every step so that a job can resume."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions import sql
from clickloom.networks.layers import Layers
from clickloom.sources import files, outputs


def checksum(columns: Sequence[str]) -> str:
    """Build an aggregate expression for an order-independent checksum. Rows must be distinct."""
    return f"bit_xor(xxhash64({sql.names(columns)}))"


def table_digest(df: DataFrame) -> int | None:
    """Compute the checksum of a table. Rows must be distinct."""
    return df.selectExpr(checksum(df.columns)).collect()[0][0]


def layer_digest(layers: Layers) -> str:
    """Compute the SHA-256 digest of a model's layers."""
    return hashlib.sha256(
        b"".join(layers[key].tobytes() for key in sorted(layers))
    ).hexdigest()


def resolve_run_folder(spark: SparkSession, folder: str | None, *run_key: Any) -> str:
    """Return a run's checkpoint folder; without ``folder``, it lasts only as long as the application.

    A run is identified by ``run_key``: its inputs and settings. A different run in the same folder
    therefore starts from scratch instead of resuming from another run's checkpoints.
    """
    run_id = hashlib.sha256(json.dumps(run_key, sort_keys=True).encode()).hexdigest()[
        :16
    ]
    return f"{folder or files.scratch_path(spark, 'checkpoints')}/run-{run_id}"


class Checkpoints:
    """A run's versioned checkpoints, each a full state table with progress metadata; see ``resolve_run_folder``."""

    def __init__(self, spark: SparkSession, folder: str | None, *run_key: Any):
        self.spark = spark
        self.folder = resolve_run_folder(spark, folder, *run_key)
        self._written: list[files.ManagedFolder] = []

    def latest(self) -> tuple[DataFrame, dict[str, Any]] | None:
        """Return the state and progress of the latest committed checkpoint, or None if there is none."""
        versions = outputs.list_versions(self.spark, self.folder)
        return (
            (
                versions[-1].table(self.spark),
                versions[-1].manifest(self.spark)["progress"],
            )
            if versions
            else None
        )

    def save(self, state_df: DataFrame, **progress: Any) -> DataFrame:
        """Write a checkpoint and return the stored state. Of this instance's checkpoints, the last two are retained."""
        pending_version = outputs.PendingVersion(self.spark, self.folder)
        stored_df = pending_version.add(state_df)
        pending_version.commit(progress=progress)
        self._written.append(pending_version.folder)
        if len(self._written) > 2:
            self._written.pop(0).remove()
        return stored_df
