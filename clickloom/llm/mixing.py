"""Interleave sources according to target weights using Pfair scheduling (Baruah et al., 1996).

Each source's documents are shuffled, concatenated and split into blocks with a fixed word count. For a
source with weight w, block j (zero-based) is released at slot floor(j / w) and must be scheduled before
its deadline, ceil((j + 1) / w). Assigning each slot to the released block with the earliest deadline
meets all deadlines, so after any number of slots every source is less than one block from its target
share. Tasks compute the schedule over separate slot ranges. Each range starts with the pending blocks
carried over from earlier ranges, so the result matches a single sequential pass over all slots.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom import runtime
from clickloom.llm import expressions
from clickloom.llm.scratch import stored

# Slots per scheduling range, and the minimum range size per source. Neither affects the result.
RANGE_SLOTS = runtime.Setting("spark.clickloom.rangeSlots", 1 << 16)
_RANGE_SLOTS_PER_SOURCE = 4

Source = str | None
Weights = Mapping[Source, float]


def interleave(
    docs: DataFrame,
    weights: Weights | Callable[[Mapping[Source, int]], Weights] | None = None,
    volume: float | None = None,
    block_words: int = 1024,
    seed: int = 0,
    keep: Sequence[str] = ("*",),
) -> DataFrame:
    """Interleave documents by ``source`` so that every prefix of the mixture matches the target weights.

    ``weights`` is a mapping keyed by source, or a function of the source sizes in blocks. Weights of
    sources with no words are redistributed among the rest, and sources with no weight are not used. If
    ``weights`` is omitted, the mixture uses ``even_shares`` and never repeats data.

    By default, the mixture is the longest that satisfies the weights without repeating data, so a corpus
    that already matches them is used in full. If ``volume`` is set, the mixture is that multiple of the
    corpus length instead, and an exhausted source starts a new epoch.

    Returns one row per document segment (the part of a document within one block) per epoch that uses it.
    Rows contain the ``keep`` columns plus the following, which overwrite columns of the same name: the
    segment's ``first_word`` and ``n_words``, its ``offset`` in the source's ``block``, the ``epoch``, the
    source's ``weight``, and the block's ``release``, ``deadline`` and ``slot``. An unscheduled segment
    has a single row with the last three set to null.

    A null source is treated as its own source. Null or empty text produces one unscheduled, zero-word
    segment, and long text spans as many blocks as needed. Duplicate rows and rows with null IDs are
    separate documents. Deadline ties are broken by source name, nulls first. Empty input produces empty output.
    """
    if block_words < 1 or (
        volume is not None and (volume < 0 or (volume > 1 and weights is None))
    ):
        raise ValueError("blocks need a word, and a volume beyond 0 to 1 needs weights")
    offsets_df, sizes = _assign_offsets(docs, keep, block_words, seed)
    if weights is None:
        shares = even_shares(sizes) if volume is None else even_shares(sizes, volume)
    else:
        target_weights = weights(sizes) if callable(weights) else weights
        shares = {source: target_weights.get(source, 0) for source in sizes}
    quotas = to_integer_weights(shares)
    period = sum(quotas.values())
    if volume is None or not quotas:
        num_slots = min(
            (sizes[source] * period // quota for source, quota in quotas.items()),
            default=0,
        )
    else:
        num_slots = (
            sum(shares.values())
            if weights is None
            else math.ceil(volume * sum(sizes.values()))
        )

    sources = [
        (source, rank, quota / period)
        for rank, (source, quota) in enumerate(quotas.items())
    ]
    sources = runtime.create_small_dataframe(
        docs.sparkSession, sources, "name string, rank long, weight double"
    )
    schedule_df = _build_schedule(
        docs.sparkSession,
        list(quotas.values()),
        [sizes[source] for source in quotas],
        num_slots,
    )

    block_range_sql = f"sequence(start DIV {block_words}, (start + greatest(size, 1) - 1) DIV {block_words})"
    segments_df = (
        offsets_df.join(
            F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")), "left"
        )
        .withColumn("block", F.explode(F.expr(block_range_sql)))
        .join(
            schedule_df,
            F.expr("rank = filler AND block = filling AND size > 0"),
            "left",
        )
    )
    segment_start = F.greatest("start", F.col("block") * block_words)
    return expressions.unpack_row(
        segments_df,
        first_word=segment_start - F.col("start"),
        n_words=F.least(
            F.col("start") + F.col("size"), (F.col("block") + 1) * block_words
        )
        - segment_start,
        block=F.col("block"),
        offset=segment_start % block_words,
        epoch=F.zeroifnull("epoch"),
        weight=F.zeroifnull("weight"),
        release=F.col("release"),
        deadline=F.col("deadline"),
        slot=F.col("slot"),
    )


def even_shares(sizes: Mapping[Source, int], volume: float = 0.8) -> dict[Source, int]:
    """Return each source's block count, capped at the lowest common limit that covers ``volume`` of the corpus."""

    def count_capped_blocks(limit: int) -> int:
        return sum(min(size, limit) for size in sizes.values())

    limit = bisect_left(
        range(max(sizes.values(), default=0)),
        volume * sum(sizes.values()),
        key=count_capped_blocks,
    )
    return {source: min(size, limit) for source, size in sizes.items()}


def to_integer_weights(weights: Weights) -> dict[Source, int]:
    """Convert positive weights to integer quotas (slots per period), ordered by source name."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    names = sorted(
        (name for name in weights if weights[name]),
        key=lambda name: (name is not None, name),
    )
    exact_weights = [Fraction(str(weights[name])) for name in names]
    total = sum(exact_weights)
    shares = [weight / total for weight in exact_weights]
    period = math.lcm(*(share.denominator for share in shares))
    return {name: int(share * period) for name, share in zip(names, shares)}


def earliest_deadline_first(
    quotas: list[int], slots: range | None = None, pending: Iterable[int] = ()
) -> Iterator[tuple[int, int]]:
    """Yield the scheduled source and its job index for each slot in ``slots`` (one period by default).

    ``pending`` lists the sources with a job that was released before these slots but not yet scheduled.
    """
    period, pending = sum(quotas), set(pending)
    slots = range(period) if slots is None else slots

    def make_job(source: int, job_index: int) -> tuple[int, int, int, int]:
        return *_scheduling_window(job_index, quotas[source], period), source, job_index

    first_jobs = (
        _count_released(slots.start, quota, period) - (source in pending)
        for source, quota in enumerate(quotas)
    )
    release_queue = sorted(
        make_job(source, job_index) for source, job_index in enumerate(first_jobs)
    )
    ready_queue = []
    for slot in slots:
        while release_queue and release_queue[0][0] <= slot:
            heapq.heappush(ready_queue, heapq.heappop(release_queue)[1:])
        _, source, job_index = heapq.heappop(ready_queue)
        yield source, job_index
        heapq.heappush(release_queue, make_job(source, job_index + 1))


def _scheduling_window(job_index: int, quota: int, period: int) -> tuple[int, int]:
    """Return a job's release slot and deadline for a source with ``quota`` slots per period."""
    return job_index * period // quota, -(-(job_index + 1) * period // quota)


def _count_released(slot: int, quota: int, period: int) -> int:
    """Count the jobs released before ``slot`` by a source with ``quota`` slots per period."""
    return -(-slot * quota // period)


def _compute_carryover(
    quotas: list[int], slots: range
) -> tuple[int, list[tuple[int, int]]]:
    """Compute the limits that determine which jobs carry over from a range, independent of its initial pending jobs.

    The backlog (number of pending jobs) after each slot depends only on release times. Returns the minimum
    backlog in the range and, for each job released in the range but due after it, its source and the
    minimum backlog from its release onward. Jobs are listed in release order.
    """
    period = sum(quotas)
    backlog_deltas = [-1] * len(slots)
    due_later = []
    backlog_deltas[0] += (
        sum(_count_released(slots.start, quota, period) for quota in quotas)
        - slots.start
    )
    for source, quota in enumerate(quotas):
        for job_index in range(
            _count_released(slots.start, quota, period),
            _count_released(slots.stop, quota, period),
        ):
            release, deadline = _scheduling_window(job_index, quota, period)
            backlog_deltas[release - slots.start] += 1
            if deadline > slots.stop:
                due_later.append((release - slots.start, source))
    min_backlogs = list(accumulate(reversed(list(accumulate(backlog_deltas))), min))[
        ::-1
    ]
    return min_backlogs[0], [
        (source, min_backlogs[offset]) for offset, source in sorted(due_later)
    ]


def _get_pending_sources(
    quotas: list[int],
    end: int,
    pending: list[int],
    capacity: int,
    due_later: list[tuple[int, int]],
) -> list[int]:
    """Return the sources pending at a range's ``end``, given those ``pending`` at its start.

    ``capacity`` and ``due_later`` come from ``_compute_carryover``. A job due after the range is scheduled
    only if no job due within it is pending, i.e. when the backlog has no capacity left for it.
    """
    period = sum(quotas)

    def get_latest_job(source: int) -> tuple[int, int]:
        return (
            _scheduling_window(
                _count_released(end, quotas[source], period) - 1, quotas[source], period
            )[1],
            source,
        )

    carried_jobs = map(
        get_latest_job, set(pending) - {source for source, _ in due_later}
    )
    queue = sorted(job for job in carried_jobs if job[0] > end)
    queue = queue[max(len(queue) - capacity, 0) :]
    for source, min_backlog in due_later:
        heapq.heappush(queue, get_latest_job(source))
        while len(queue) > min_backlog:
            heapq.heappop(queue)
    return [source for _, source in queue]


def _build_schedule(
    spark: SparkSession, quotas: list[int], block_counts: list[int], num_slots: int
) -> DataFrame:
    """Build one row per ``slot`` with its source (``filler``), block (``filling``), epoch, release and deadline."""
    runtime.ship_package(spark)
    period = sum(quotas)
    range_size = max(RANGE_SLOTS.of(spark), _RANGE_SLOTS_PER_SOURCE * len(quotas))
    ranges = [
        range(first, min(first + range_size, num_slots))
        for first in range(0, num_slots, range_size)
    ]
    num_partitions = max(min(len(ranges), runtime.shuffle_partition_count(spark)), 1)
    carryovers = (
        spark.sparkContext.parallelize(ranges, num_partitions)
        .map(lambda slots: _compute_carryover(quotas, slots))
        .collect()
    )
    initial_states, pending = [], []
    for slots, carryover in zip(ranges, carryovers):
        initial_states.append((slots.start, slots.stop, pending))
        pending = _get_pending_sources(quotas, slots.stop, pending, *carryover)
    columns = ["slot", "filler", "epoch", "filling", "release", "deadline"]

    def schedule_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for state in (row for batch in batches for row in batch.to_pylist()):
            slots = range(state["first"], state["stop"])
            rows = [
                (
                    slot,
                    source,
                    *divmod(job_index, block_counts[source]),
                    *_scheduling_window(job_index, quotas[source], period),
                )
                for slot, (source, job_index) in zip(
                    slots, earliest_deadline_first(quotas, slots, state["waiting"])
                )
            ]
            yield pa.record_batch(
                [pa.array(column, pa.int64()) for column in zip(*rows)], columns
            )

    initial_states = runtime.create_small_dataframe(
        spark, initial_states, "first long, stop long, waiting array<int>"
    ).repartition(num_partitions)
    return stored(
        initial_states.mapInArrow(
            schedule_ranges, ", ".join(f"{column} long" for column in columns)
        ),
        "schedule",
    )


def _assign_offsets(
    docs: DataFrame, keep: Sequence[str], block_words: int, seed: int
) -> tuple[DataFrame, dict[Source, int]]:
    """Return each ``row`` with its word count (``size``) and offset in its source (``start``), plus blocks per source.

    Documents are ordered by hash, with cumulative sums computed per hash range so a large source spans many tasks.
    """
    range_bits = (4 * runtime.shuffle_partition_count(docs.sparkSession)).bit_length()
    hashed_df = docs.select(
        F.struct(*keep).alias("row"),
        F.col("source").cast("string").alias("source"),
        F.regexp_count(expressions.text(), F.lit(expressions.WORD))
        .cast("long")
        .alias("size"),
        F.xxhash64(F.lit(seed), expressions.document_key()).alias("draw"),
        expressions.doc_id().alias("doc_id"),
    ).withColumn("range", F.shiftright("draw", 64 - range_bits))
    range_totals_df = stored(
        hashed_df.groupBy("source", "range").agg(F.sum("size").alias("size")), "ranges"
    )
    word_counts = (
        range_totals_df.groupBy("source")
        .agg(F.sum("size").alias("size"))
        .filter("size > 0")
        .collect()
    )

    def sum_preceding_sizes(window: Window):
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    range_offsets_df = range_totals_df.select(
        "source",
        "range",
        sum_preceding_sizes(Window.partitionBy("source").orderBy("range")).alias(
            "base"
        ),
    )
    join_key = F.struct("source", "range").alias("cell")
    joined_df = hashed_df.select("*", join_key).join(
        range_offsets_df.select(join_key, "base"), "cell"
    )
    start = F.col("base") + sum_preceding_sizes(
        Window.partitionBy("cell").orderBy("draw", "doc_id")
    )
    sizes = {source: -(-size // block_words) for source, size in word_counts}
    return joined_df.select("row", "source", "size", start.alias("start")), sizes
