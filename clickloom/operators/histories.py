"""Point-in-time click history and session features for each event.

A window partitioned only by user would send all events of a very active user to one task. To avoid
this skew, events are range-partitioned by (user, time) into *segments* of similar size, and windows
run per segment. When a user spans several segments, the few earlier clicks that a segment depends
on are replicated into it as context rows, so the result matches that of a per-user window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom import runtime
from clickloom.functions import sequences, sql
from clickloom.sources import files

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"


@dataclass(frozen=True)
class Timeline:
    """The user, timestamp and key columns that define the order of events.

    ``counted`` is a SQL predicate selecting the events to include in later histories. ``key`` must
    be unique per event. Events with a null user or timestamp are dropped.
    """

    user: str
    time: str
    key: str
    counted: str

    def over(
        self, *partition_cols: str, frame: str = "", newest_first: bool = False
    ) -> str:
        """Build an OVER clause partitioned by user and ``partition_cols``, ordered by time and key."""
        direction = " DESC" if newest_first else ""
        order_by = ", ".join(
            sql.name(column) + direction for column in (self.time, self.key)
        )
        return f"OVER (PARTITION BY {sql.names([self.user, *partition_cols])} ORDER BY {order_by} {frame})"

    def placed(self, events: DataFrame) -> DataFrame:
        """Return the events with a non-null user and timestamp."""
        return events.filter(
            f"{sql.name(self.user)} IS NOT NULL AND {sql.name(self.time)} IS NOT NULL"
        )


@dataclass(frozen=True)
class SessionConfig:
    """Sessionization settings: inactivity timeout, number of sessions to keep and events per session."""

    gap_seconds: int = 30 * 60
    count: int = 5
    length: int = 10

    def __post_init__(self):
        if self.count < 1 or self.length < 1:
            raise ValueError("at least one session of one event must be kept")

    def is_break(self, previous_time: str, current_time: str) -> str:
        """Build a predicate for a session start: the gap exceeds ``gap_seconds`` or ``previous_time`` is null."""
        return f"coalesce(unix_micros({current_time}) - unix_micros({previous_time}) > {self.gap_seconds * 10**6}L, true)"


def with_history(
    events: DataFrame, timeline: Timeline, features: Sequence[str], length: int
) -> DataFrame:
    """Add ``hist_<feature>`` and ``seq_length`` from the user's latest counted events before each event.

    Arrays are ordered oldest to newest, replace nulls with 0 and are right-padded with 0 to ``length``.
    """
    if length < 1:
        raise ValueError("a history needs at least one slot")
    segments = _materialize_segments(events, timeline)
    recency_rank = f"row_number() {timeline.over('_segment', newest_first=True)}"
    tail_events = (
        _get_carryover_events(segments, timeline)
        .selectExpr("*", f"{recency_rank} AS _age")
        .filter(f"_age <= {length}")
    )
    df = _replicate_tail_events(
        segments, tail_events, timeline, f"lead(_segment, {length}) {timeline.over()}"
    )
    df = df.repartitionById(_segment_count(events), "_segment")

    recent_window = timeline.over(
        "_segment", "_counted", frame=f"ROWS {length - 1} PRECEDING"
    )
    df = df.selectExpr(
        "*", f"{_running_lists(features, length, recent_window)} AS _running"
    )
    df = df.selectExpr(
        "*",
        f"last(_running, true) {timeline.over('_segment', frame=_PRECEDING_FRAME)} AS _history",
    )
    return df.filter("NOT _context").selectExpr(
        *map(sql.name, events.columns),
        *(
            f"{_list_or_zeros('_history', name, length)} AS {sql.name('hist_' + name)}"
            for name in features
        ),
        "coalesce(_history._length, 0) AS seq_length",
    )


def with_sessions(
    events: DataFrame,
    timeline: Timeline,
    features: Sequence[str],
    config: SessionConfig,
) -> DataFrame:
    """Add ``sess_length`` and ``sess_<rank>_<feature>`` from the user's latest sessions before each event.

    Rank 0 is the latest session, which may still be active. Arrays have the same layout as in
    ``with_history``; a missing session is all padding.
    """
    segments = _materialize_segments(events, timeline)
    carryover_events = _get_carryover_events(segments, timeline).withColumn(
        "_began", F.col(timeline.time)
    )
    tail_events = _assign_session_ids(
        _get_session_tails(carryover_events, timeline, config, "_segment"),
        timeline,
        config,
    )
    eviction_window = (
        f"OVER (PARTITION BY {sql.name(timeline.user)} ORDER BY _session "
        f"RANGE BETWEEN {config.count} FOLLOWING AND {config.count} FOLLOWING)"
    )
    eviction_segment = f"least(lead(_segment, {config.length}) {timeline.over('_session')}, min(_segment) {eviction_window})"
    df = _replicate_tail_events(
        segments, tail_events, timeline, eviction_segment
    ).repartitionById(_segment_count(events), "_segment")

    time_col = sql.name(timeline.time)
    preceding_window = timeline.over("_segment", frame=_PRECEDING_FRAME)
    recent_window = timeline.over(
        "_segment", "_counted", "_session", frame=f"ROWS {config.length - 1} PRECEDING"
    )
    session_start_window = timeline.over(
        "_segment", "_opens", frame=f"ROWS {max(config.count - 2, 0)} PRECEDING"
    )
    # On the first click of a session, ``_latest`` still holds the session that just ended.
    for expr in (
        f"_counted AND {config.is_break(f'last(if(_counted, {time_col}, NULL), true) {preceding_window}', time_col)} AS _opens",
        f"sum(int(_opens)) {timeline.over('_segment', frame=_CUMULATIVE_FRAME)} AS _session",
        f"{_running_lists(features, config.length, recent_window)} AS _running",
        f"last(_running, true) {preceding_window} AS _latest",
        f"if(_opens, reverse(collect_list(if(_opens, _latest, NULL)) {session_start_window}), NULL) AS _ended",
        f"last(_ended, true) {preceding_window} AS _earlier",
    ):
        df = df.selectExpr("*", expr)

    session_exprs = [
        "_latest",
        *(f"get(_earlier, {rank})" for rank in range(config.count - 1)),
    ]
    return df.filter("NOT _context").selectExpr(
        *map(sql.name, events.columns),
        f"least(int(_latest IS NOT NULL) + {sequences.length('_earlier')}, {config.count}) AS sess_length",
        *(
            f"{_list_or_zeros(session, name, config.length)} AS {sql.name(f'sess_{rank}_{name}')}"
            for rank, session in enumerate(session_exprs)
            for name in features
        ),
    )


def get_latest_events(events: DataFrame, timeline: Timeline, length: int) -> DataFrame:
    """Collect each user's last ``length`` distinct events, oldest first, as ``events`` structs of (time, key, ...)."""
    fields = dict.fromkeys(
        [timeline.time, timeline.key, *events.drop(timeline.user).columns]
    )
    # Spark also applies this limit in each task before the shuffle, so very active users do not cause skew.
    ranked = events.distinct().selectExpr(
        "*", f"row_number() {timeline.over(newest_first=True)} AS _age"
    )
    sorted_events = F.sort_array(F.collect_list(F.struct(*fields)))
    return (
        ranked.filter(f"_age <= {length}")
        .groupBy(timeline.user)
        .agg(sorted_events.alias("events"))
    )


def get_latest_sessions(
    events: DataFrame, timeline: Timeline, config: SessionConfig
) -> DataFrame:
    """Return the last events of each user's latest sessions, with ``session_rank`` and ``slot``."""
    clicks = _range_partition(events.filter(timeline.counted), timeline).withColumn(
        "_began", F.col(timeline.time)
    )
    # Prune each segment first, so the per-user window only processes a few rows per segment.
    tail_events = _get_session_tails(
        _get_session_tails(clicks, timeline, config, "_segment"), timeline, config
    )
    return tail_events.selectExpr(
        *map(sql.name, events.columns),
        "int(_rank) AS session_rank",
        f"row_number() {timeline.over('_session')} - 1 AS slot",
    )


def explode_next_steps(
    samples: DataFrame, key: str, items_col: str, negatives_col: str, length_col: str
) -> DataFrame:
    """Explode each history into one row per ``step`` with its item, the next item and the next negative sample."""
    items_col = sql.name(items_col)
    negatives_col = sql.name(negatives_col)
    prefix_expr = f"slice({items_col}, 1, greatest({sequences.effective_length(items_col, sql.name(length_col))} - 1, 0))"
    return samples.selectExpr(
        sql.name(key),
        items_col,
        negatives_col,
        f"posexplode({prefix_expr}) AS (step, _item)",
    ).selectExpr(
        sql.name(key),
        "step",
        "_item AS item_id",
        f"get({items_col}, step + 1) AS clicked_item_id",
        f"get({negatives_col}, step + 1) AS unclicked_item_id",
    )


def _segment_count(events: DataFrame) -> int:
    # An explicit partition count stops AQE from coalescing segments, whose rows become much wider downstream.
    return min(
        runtime.scan_partition_count(events), runtime.partition_count_for(events)
    )


def _range_partition(events: DataFrame, timeline: Timeline) -> DataFrame:
    order_cols = (timeline.user, timeline.time, timeline.key)
    partitioned = timeline.placed(events).repartitionByRange(
        _segment_count(events), *order_cols
    )
    return partitioned.selectExpr("*", "spark_partition_id() AS _segment")


def _materialize_segments(events: DataFrame, timeline: Timeline) -> DataFrame:
    # Every query plan resamples the range boundaries, so materialize the segments before reusing them.
    flagged = _range_partition(events, timeline).selectExpr(
        "*", f"coalesce({timeline.counted}, false) AS _counted"
    )
    return files.materialize(flagged, "segments")


def _get_carryover_events(segments: DataFrame, timeline: Timeline) -> DataFrame:
    """Return counted events whose user appears in a later segment, with that user's last segment as ``_final``."""
    first_users = segments.groupBy("_segment").agg(
        F.min(timeline.user).alias(timeline.user)
    )
    final_segments = first_users.groupBy(timeline.user).agg(
        F.expr("max(_segment) AS _final")
    )
    # The broadcast side has at most one row per segment, i.e. per shuffle partition.
    return (
        segments.filter("_counted")
        .join(F.broadcast(final_segments), timeline.user)
        .filter("_segment < _final")
    )


def _replicate_tail_events(
    segments: DataFrame,
    tail_events: DataFrame,
    timeline: Timeline,
    eviction_segment: str,
) -> DataFrame:
    """Replicate each tail event into its user's later segments, up to and including ``eviction_segment``."""
    columns = [sql.name(column) for column in segments.columns if column != "_segment"]
    context_rows = (
        tail_events.selectExpr("*", f"least({eviction_segment}, _final) AS _until")
        .filter("_until > _segment")
        .selectExpr(
            *columns,
            "true AS _context",
            "explode(sequence(_segment + 1, _until)) AS _segment",
        )
    )
    return segments.selectExpr(*columns, "false AS _context", "_segment").union(
        context_rows
    )


def _running_lists(features: Sequence[str], length: int, window: str) -> str:
    """Build a struct of padded feature arrays over ``window`` and their ``_length``; null for uncounted events."""

    def collect_padded(name: str) -> str:
        ids = f"collect_list(if(_counted, coalesce({name}, 0), NULL)) {window}"
        return (
            f"slice(concat({ids}, array_repeat(0L, {length})), 1, {length}) AS {name}"
        )

    array_exprs = ", ".join(collect_padded(sql.name(feature)) for feature in features)
    return (
        f"if(_counted, struct({array_exprs}, int(count(*) {window}) AS _length), NULL)"
    )


def _list_or_zeros(struct_expr: str, feature: str, length: int) -> str:
    return f"coalesce({struct_expr}.{sql.name(feature)}, array_repeat(0L, {length}))"


def _assign_session_ids(
    clicks: DataFrame, timeline: Timeline, config: SessionConfig, *partition_cols: str
) -> DataFrame:
    """Assign ``_session``. Gaps end at ``_began``, the known session start, so pruning cannot split a session."""
    is_session_start = config.is_break(
        f"lag({sql.name(timeline.time)}) {timeline.over(*partition_cols)}", "_began"
    )
    flagged = clicks.withColumn("_session", F.expr(f"int({is_session_start})"))
    return flagged.withColumn(
        "_session",
        F.expr(
            f"sum(_session) {timeline.over(*partition_cols, frame=_CUMULATIVE_FRAME)}"
        ),
    )


def _get_session_tails(
    clicks: DataFrame, timeline: Timeline, config: SessionConfig, *partition_cols: str
) -> DataFrame:
    """Return the last events of the latest sessions, per user and ``partition_cols``."""
    partition_by = sql.names([timeline.user, *partition_cols])
    ranked = _assign_session_ids(clicks, timeline, config, *partition_cols).withColumns(
        {
            "_rank": F.expr(
                f"max(_session) OVER (PARTITION BY {partition_by}) - _session"
            ),
            "_age": F.expr(
                f"row_number() {timeline.over(*partition_cols, '_session', newest_first=True)}"
            ),
            "_began": F.expr(
                f"min(_began) OVER (PARTITION BY {partition_by}, _session)"
            ),
        }
    )
    return ranked.filter(f"_rank < {config.count} AND _age <= {config.length}")
