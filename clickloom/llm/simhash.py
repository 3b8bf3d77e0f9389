"""Near-duplicate detection using SimHash and bit-sliced Hamming distance.

Identical fingerprints are deduplicated first. When the bits are split into r + 2 bands, fingerprints
within Hamming distance r match on at least two, so only those in the same two-band bucket are compared.
Oversized buckets are split on their remaining bits by the same principle, so no matching pair is lost.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.llm import batches, components, expressions
from clickloom.llm.scratch import stored

_HASH_SEED = 42
_LANES = 64
_ALL_LANES = ~np.uint64(0)


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, bucket_rows: int = 2048
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (64-bit long) and ``component_id``, the smallest id in the component.

    Fingerprints are connected if their Hamming distance is at most ``radius``. A fingerprint bit is set
    if it is set in more than half of the XXH64 hashes of the text's shingles, with A-Z lowercased; ties
    give 0. A text with too few words forms a single shingle. ``bucket_rows`` limits the comparisons
    per task and does not affect the result.

    Returns one row per input row. Null and empty texts have fingerprint zero and are matched like any
    other. Texts are never truncated. Rows with a null id can connect other rows, but a component with
    only null ids has a null ``component_id``. Empty input produces empty output.
    """
    members_df = _assign_duplicate_groups(docs, shingle_words, radius, bucket_rows)
    return members_df.select(
        "doc.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, bucket_rows: int = 2048
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicates`` group, preserving all columns.

    Null ids sort last, ties are broken by a hash of the text, and one copy of identical rows is kept.
    """
    # A single top-level join key lets the join and the window below share one shuffle of the texts.
    join_key = F.concat_ws(":", "doc.doc_id", "doc.digest").alias("key")
    canonical_df = (
        _assign_duplicate_groups(docs, shingle_words, radius, bucket_rows)
        .filter("doc = keeper")
        .select(join_key)
    )
    packed_df = docs.select(
        expressions.pack_row(docs).alias("row"), expressions.document_key().alias("doc")
    )
    matched_df = packed_df.select("row", join_key).join(
        stored(canonical_df, "keepers"), "key", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.xxhash64(F.col("row").cast("string")))
    )
    return expressions.unpack_row(
        matched_df.withColumn("place", row_number).filter("place = 1")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find all index pairs ``i < j < ends[i]`` whose fingerprints are within Hamming distance ``radius``.

    Fingerprints are stored as 64 bit planes, so each machine word holds one bit from each of a block of
    64 fingerprints. Distances to a probe are tracked in bit-sliced counters, which a carry-save adder
    updates two planes at a time. The counters are initialised to overflow when the distance exceeds
    the radius, and a block is pruned as soon as all of its counters have overflowed.
    """
    bits = np.unpackbits(fingerprints.view(np.uint8)).reshape(-1, 64).T
    padded = np.pad(bits, ((0, 0), (0, -len(fingerprints) % _LANES)))
    planes = np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        "<u8"
    )

    probes = np.flatnonzero(np.arange(len(fingerprints)) + 1 < ends)
    first_block = (probes + 1) // _LANES
    n_blocks = (ends[probes] - 1) // _LANES - first_block + 1
    probe, block = np.repeat(probes, n_blocks), batches.ranges(first_block, n_blocks)
    lane_mask = _ALL_LANES << np.maximum(probe + 1 - block * _LANES, 0).astype(
        np.uint64
    )
    lane_mask &= _ALL_LANES >> np.maximum((block + 1) * _LANES - ends[probe], 0).astype(
        np.uint64
    )

    counter_bits = max(radius.bit_length(), 1)
    initial_count = (1 << counter_bits) - 1 - radius
    counter = [
        np.full(len(probe), _ALL_LANES * np.uint64(initial_count >> bit & 1))
        for bit in range(counter_bits)
    ]
    for plane in range(0, 64, 2):
        diff_a, diff_b = (
            planes[idx, block] ^ _ALL_LANES * bits[idx, probe]
            for idx in (plane, plane + 1)
        )
        carry = (diff_a & diff_b) | (counter[0] & (diff_a ^ diff_b))
        counter[0] ^= diff_a ^ diff_b
        for bit in range(1, counter_bits):
            counter[bit], carry = counter[bit] ^ carry, counter[bit] & carry
        lane_mask &= ~carry
        active = np.flatnonzero(lane_mask)
        probe, block, lane_mask, *counter = (
            values[active] for values in (probe, block, lane_mask, *counter)
        )
        if not len(active):
            break
    pair, lane = np.nonzero(
        np.unpackbits(
            lane_mask.astype("<u8").view(np.uint8), bitorder="little"
        ).reshape(-1, _LANES)
    )
    return probe[pair], block[pair] * _LANES + lane


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int, bucket_rows: int
) -> DataFrame:
    """Return each row's ``doc`` and ``fingerprint``, with its group's canonical document as ``keeper``."""
    if shingle_words < 1 or not 0 <= radius <= 16:
        raise ValueError(
            "shingles need a word, and the radius must be between 0 and 16"
        )
    fingerprints_df = batches.map_batches(
        expressions.texts(docs, expressions.document_key().alias("doc")),
        partial(_compute_fingerprints, shingle_words),
        "doc struct<doc_id: long, digest: long>, fingerprint long",
    )
    fingerprints_df = stored(fingerprints_df, "fingerprints")
    sort_key = F.struct(F.isnull("doc.doc_id").alias("unnamed"), "doc")
    distinct_df = stored(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct",
    )
    buckets_df = _assign_buckets(distinct_df.select("fingerprint"), radius, bucket_rows)
    sorted_df = buckets_df.repartition("mask", "key").sortWithinPartitions(
        "mask", "key"
    )
    roots_df = components.find_connected_components(
        batches.map_batches(
            sorted_df, partial(_find_bucket_edges, radius), "a long, b long"
        )
    )
    members_df = distinct_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members_df = stored(
        members_df.withColumn("root", F.coalesce("root", "fingerprint")), "rooted"
    )
    canonical_df = stored(
        members_df.groupBy("root").agg(F.min("first")["doc"].alias("keeper")), "groups"
    )
    return fingerprints_df.join(
        members_df.join(canonical_df, "root").select("fingerprint", "keeper"),
        "fingerprint",
    )


def _refine_mask(mask: int, radius: int, matching_bands: int) -> list[int]:
    """Return extensions of ``mask`` such that any pair within ``radius`` matching on it matches on at least one."""
    free_bits = [
        -(1 << 63) if bit == 63 else 1 << bit
        for bit in range(64)
        if not mask >> bit & 1
    ]
    bands = [
        sum(free_bits[band :: radius + matching_bands])
        for band in range(radius + matching_bands)
    ]
    return [mask + sum(selected) for selected in combinations(bands, matching_bands)]


def _assign_buckets(
    fingerprints_df: DataFrame, radius: int, bucket_rows: int
) -> DataFrame:
    """Assign distinct fingerprints to size-limited (``mask``, ``key``) buckets so every close pair shares one."""

    def explode_buckets(df: DataFrame, masks: Column) -> DataFrame:
        exploded_df = df.select("fingerprint", F.explode(masks).alias("mask"))
        return exploded_df.selectExpr(
            "fingerprint", "mask", "fingerprint & mask AS key"
        )

    def to_sql_array(masks: list[int]) -> str:
        return f"array({', '.join(f'{mask}L' for mask in masks)})"

    # A bucket above this size has more unmasked bits than the radius, so it can always be split.
    max_rows = max(bucket_rows, 1 << radius)
    masks = _refine_mask(0, radius, 2)
    buckets_df = explode_buckets(fingerprints_df, F.expr(to_sql_array(masks)))
    finished_dfs = []
    while True:
        oversized_df = stored(
            buckets_df.groupBy("mask", "key").count().filter(F.col("count") > max_rows),
            "crowded",
        )
        masks = [row.mask for row in oversized_df.select("mask").distinct().collect()]
        if not masks:
            return reduce(DataFrame.unionByName, finished_dfs, buckets_df)
        flagged_df = stored(
            buckets_df.join(oversized_df, ["mask", "key"], "left"), "buckets"
        )
        finished_dfs.append(flagged_df.filter("count IS NULL").drop("count"))
        refined_masks_sql = ", ".join(
            f"{mask}L, {to_sql_array(_refine_mask(mask, radius, 1))}" for mask in masks
        )
        buckets_df = explode_buckets(
            flagged_df.filter("count IS NOT NULL"),
            F.expr(f"map({refined_masks_sql})[mask]"),
        )


def _compute_fingerprints(shingle_words: int, rows):
    for batch in batches.split_batches(rows):
        yield [
            batch["doc"],
            [
                fingerprint(text, shingle_words)
                for text in batches.encode_utf8(batch["text"])
            ],
        ]


def _find_bucket_edges(radius: int, rows):
    """Yield edges within sorted buckets, buffering each batch's last bucket as it may continue in the next."""
    buffered = np.empty((0, 3), np.int64)
    for batch in rows:
        columns = [batch[name].to_numpy() for name in ("fingerprint", "mask", "key")]
        table = np.vstack([buffered, np.stack(columns, axis=1)])
        bounds = np.append(
            0, np.flatnonzero((table[1:, 1:] != table[:-1, 1:]).any(axis=1)) + 1
        )
        buffered = table[bounds[-1] :]
        yield _find_spanning_edges(
            table[: bounds[-1], 0].copy(),
            np.repeat(bounds[1:], np.diff(bounds)),
            radius,
        )
    yield _find_spanning_edges(
        buffered[:, 0].copy(), np.full(len(buffered), len(buffered)), radius
    )


def _find_spanning_edges(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> list[np.ndarray]:
    """Reduce the close pairs to at most one edge per fingerprint, preserving connected components."""
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    left, right = (
        node_indices[side] for side in find_close_pairs(fingerprints, ends, radius)
    )
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    has_parent = root != np.arange(len(nodes))
    return [nodes[has_parent], nodes[root[has_parent]]]
