"""Per-user click histories, updated incrementally from an event stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions import sequences, sql
from clickloom.operators.histories import Timeline, get_latest_events
from clickloom.sources.batch_table import BatchTable


class HistoryTable:
    """A table of one row per user with up to ``length`` events, used as both streaming state and output.

    Keeping the latest distinct events is idempotent and independent of arrival order, so no watermark
    is needed and late events are always processed. Users are hash-partitioned into ``buckets``, and
    each batch reads only the buckets that contain its users.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        timeline: Timeline,
        features: Sequence[str],
        length: int,
        buckets: int,
    ):
        self.timeline = timeline
        self.features = features
        self.length = length
        fields = {
            timeline.time: "timestamp",
            timeline.key: "bigint",
            **dict.fromkeys(features, "bigint"),
        }
        event_schema = ", ".join(
            f"{sql.name(name)}: {data_type}" for name, data_type in fields.items()
        )
        schema = (
            f"{sql.name(timeline.user)} bigint, events array<struct<{event_schema}>>"
        )
        bucket_expr = f"pmod(xxhash64({sql.name(timeline.user)}), {buckets})"
        self._table = BatchTable(spark, folder, schema, [timeline.user], bucket_expr)

    def write(self, events_df: DataFrame, batch_id: int) -> None:
        """Merge a batch of events into the affected users' histories; usable as a ``foreachBatch`` callback."""
        timeline = self.timeline
        user_col = self.timeline.user
        clicks_df = (
            timeline.placed(events_df)
            .filter(timeline.counted)
            .selectExpr(
                *map(sql.name, (user_col, timeline.time, timeline.key)),
                *(
                    f"bigint(coalesce({name}, 0)) AS {name}"
                    for name in map(sql.name, self.features)
                ),
            )
        )
        partitions = self._table.partitions_of(clicks_df) if self._table.batches else ()
        existing_df = self._table.read(
            lambda df: df.join(
                clicks_df.select(user_col).distinct(), user_col, "left_semi"
            ),
            partitions,
        )
        combined_df = clicks_df.union(
            existing_df.selectExpr(sql.name(user_col), "inline(events)")
        )
        self._table.write(
            get_latest_events(combined_df, timeline, self.length), batch_id
        )

    def read(self) -> DataFrame:
        """Return each user's padded ``hist_<feature>`` arrays (oldest first), ``seq_length`` and ``last_click_time``."""
        history_exprs = (
            f"{sequences.padded(f'events.{sql.name(name)}', self.length)} AS {sql.name('hist_' + name)}"
            for name in self.features
        )
        return self._table.read().selectExpr(
            sql.name(self.timeline.user),
            *history_exprs,
            "size(events) AS seq_length",
            f"array_max(events.{sql.name(self.timeline.time)}) AS last_click_time",
        )
