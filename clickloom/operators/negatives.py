"""Negative sampling for click histories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clickloom.functions import sequences, sql
from clickloom.operators.histories import Timeline, with_history
from clickloom.operators.lookup import Lookup, measure_size_bytes
from clickloom.operators.ordering import number_rows


def with_negative_history(
    events: DataFrame,
    timeline: Timeline,
    catalog: DataFrame,
    features: Sequence[str],
    length: int,
    seed: int,
) -> DataFrame:
    """Add the item history and ``neg_hist_<feature>``, with one uniformly sampled negative per non-padding slot.

    ``features`` are id columns of ``catalog``; the first is the item id, which must also be in ``events``.
    The catalog is indexed, and each slot samples from all indices except its own item's, so no
    rejection sampling is needed. A slot is 0 if there is no other item to sample.
    """
    item_col = sql.name(features[0])
    catalog_ids = catalog.selectExpr(
        *(f"bigint(coalesce({name}, 0)) AS {name}" for name in map(sql.name, features))
    )
    numbered = number_rows(
        catalog_ids.filter(f"{item_col} != 0"), features[:1], "place"
    )
    candidates = numbered.rows
    size_bytes = measure_size_bytes(numbered.rows)

    # ``_after`` is the item's catalog index plus 1, or 0 for an unknown item, which excludes no candidate.
    item_lookup = Lookup(candidates, features[0], size_bytes=size_bytes)
    indexed_events = item_lookup.join(
        events, [item_col], {"_after": "place + 1"}, timeline.key
    )
    histories = with_history(indexed_events, timeline, [features[0], "_after"], length)
    candidate_count = f"nullif({numbered.count}L - int(after > 0), 0)"
    sampled_index = f"(after + pmod(xxhash64({seed}L, {sql.name(timeline.key)}, slot), {candidate_count})) % {max(numbered.count, 1)}L"
    sampled = histories.selectExpr(
        "* EXCEPT (_after, hist__after)",
        f"transform(slice(hist__after, 1, seq_length), (after, slot) -> {sampled_index}) AS _drawn",
    )

    index_lookup = Lookup(candidates, "place", size_bytes=size_bytes)
    joined = index_lookup.join_each(
        sampled,
        timeline.key,
        "_drawn",
        ["item"],
        f"struct({sql.names(features)})",
        "NULL",
    )

    def build_negative_array(feature: str) -> str:
        ids = f"transform(_drawn, found -> coalesce(found.{sql.name(feature)}, 0))"
        return f"{sequences.padded(ids, length)} AS {sql.name('neg_hist_' + feature)}"

    return joined.selectExpr("* EXCEPT (_drawn)", *map(build_negative_array, features))
