"""Deduplicate passages across documents using seed-and-extend matching, keeping the earliest document's copy.

1. *Winnow.* For each window of ``min_words`` words, select the n-gram with the minimum hash as its
   anchor. Identical windows select the same anchor at the same offset, so every duplicate has a seed.
2. *Seed.* Join each occurrence of an anchor to its earliest occurrence only. This keeps the join
   linear: a passage in a million documents produces a million pairs.
3. *Extend.* Compare the words to the left and right of both occurrences until they differ, and
   keep matches of at least ``min_words`` words.
4. *Resolve.* A window that contains a shared anchor but differs from the earliest occurrence can only
   match another such window. Match these few remaining windows to each other by a 128-bit digest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm import batches, expressions
from clickloom.llm.scratch import stored, materialize_with_cleanup

# Seeds with the same document pair and alignment are extended together, in segments of this many words.
_SEGMENT_WORDS = 1024
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def remove_duplicate_spans(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 24
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also appears in a document with a smaller id.

    Returns ``doc_id``, ``text`` (the remaining text, whitespace preserved), ``n_words`` (before removal),
    ``n_removed`` and ``removed`` (the merged, end-exclusive ranges of removed word positions).
    ``anchor_words`` only affects performance: a smaller value gives fewer anchors but more chance matches.

    Returns one row per input row. Rows with the same id are not deduplicated against each other, and
    duplicates within a document are kept. Rows with a null id are excluded from matching. Null and
    empty texts are returned as empty strings, texts are never truncated, and empty input produces
    empty output.
    """
    spans = find_duplicate_spans(docs, min_words, anchor_words).groupBy("doc")
    spans = spans.agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
    annotated = expressions.texts(docs, expressions.document_key().alias("doc")).join(
        spans, "doc", "left"
    )
    schema = f"doc_id long, text string, n_words long, n_removed long, removed {_SPANS_SCHEMA}"
    return batches.map_batches(annotated.drop("doc"), _remove_spans_in_batches, schema)


def find_duplicate_spans(
    docs: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Find word ranges ``[start, end)`` of ``doc`` also in the earlier document ``source_id``; ranges may overlap."""
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must be between 1 and min_words")
    keyed_docs = expressions.texts(
        docs, expressions.document_key().alias("doc")
    ).filter("doc_id IS NOT NULL")
    build_seeds = partial(
        _find_seeds, keyed_docs.select("doc", "text"), min_words, anchor_words
    )
    segments = materialize_with_cleanup(docs.sparkSession, build_seeds, "seeds")
    matches = batches.map_batches(
        _with_excerpts(segments, keyed_docs),
        partial(_extend_seed_batches, min_words),
        "doc struct<doc_id: long, digest: long>, start int, end int, source_id long, window binary",
    )
    matches = stored(matches, "matches")
    unresolved = matches.filter("window IS NOT NULL").drop("source_id")
    earliest = unresolved.groupBy("window").agg(
        F.min("doc.doc_id").alias("source_id"), F.count("*").alias("n")
    )
    resolved = unresolved.join(
        stored(earliest.filter("n > 1").drop("n"), "windows"), "window"
    )
    return (
        matches.filter("window IS NULL")
        .unionByName(resolved)
        .filter("source_id < doc.doc_id")
        .drop("window")
    )


def _find_seeds(rows: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    """Find seeds and group them into segments, with the excerpt range needed from each document to extend them."""
    anchors = batches.map_batches(
        rows,
        partial(_winnow, min_words, anchor_words),
        "anchor long, doc_id long, digest long, at int, first int, last int, low int, high int",
    )
    anchors = stored(anchors, "anchors")
    shared = (
        anchors.groupBy("anchor")
        .agg((F.min("doc_id") < F.max("doc_id")).alias("shared"))
        .filter("shared")
    )
    seeds = stored(
        anchors.join(stored(shared.select("anchor"), "shared"), "anchor", "left_semi"),
        "occurrences",
    )
    earliest = seeds.groupBy("anchor").agg(
        F.min(F.struct("doc_id", "digest", "at", "low", "high")).alias("origin")
    )

    def build_excerpt_range(prefix: str):
        start = F.greatest(F.min(f"{prefix}at") - (min_words - anchor_words), F.lit(0))
        return F.struct(
            start.alias("start"),
            F.min(f"{prefix}low").alias("low"),
            F.max(f"{prefix}high").alias("high"),
        )

    return (
        seeds.join(stored(earliest, "earliest"), "anchor")
        .filter("(doc_id, digest, at) != (origin.doc_id, origin.digest, origin.at)")
        .groupBy(
            F.struct("doc_id", "digest").alias("doc"),
            F.struct("origin.doc_id", "origin.digest").alias("source"),
            (F.col("at") - F.col("origin.at")).alias("shift"),
            F.floor(F.col("at") / _SEGMENT_WORDS).alias("stretch"),
        )
        .agg(
            F.sort_array(F.collect_set(F.array("at", "first", "last"))).alias("seeds"),
            build_excerpt_range("").alias("own"),
            build_excerpt_range("origin.").alias("other"),
        )
    )


def _with_excerpts(segments: DataFrame, rows: DataFrame) -> DataFrame:
    """Add the document and source excerpts to each segment using a single join against the texts."""
    segment_keys = ["doc", "source", "shift", "stretch"]
    ranges = segments.selectExpr(
        *segment_keys,
        "stack(2, true, doc, own, false, source, other) AS (is_own, holder, range)",
    )
    contents = rows.select(
        F.col("doc").alias("holder"), F.col("text").cast("binary").alias("content")
    )
    excerpts = (
        ranges.join(contents, "holder")
        .selectExpr(
            *segment_keys,
            "is_own",
            "substring(content, range.low + 1, range.high - range.low) AS excerpt",
        )
        .groupBy(*segment_keys)
        .agg(
            F.expr("first(excerpt) FILTER (WHERE is_own) AS own_text"),
            F.expr("first(excerpt) FILTER (WHERE NOT is_own) AS other_text"),
        )
    )
    return segments.join(excerpts, segment_keys).selectExpr(
        "doc",
        "source.doc_id",
        "seeds",
        "own_text",
        "own.start",
        "other_text",
        "other.start + shift AS aligned",
    )


def _word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word."""
    content = np.frombuffer(b" " + text + b" ", np.uint8)
    is_whitespace = (content == 32) | (content - np.uint8(9) < 5)
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    return boundaries[::2], boundaries[1::2]


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from 1 to ``width`` items by repeatedly merging it with a shifted copy."""
    covered = 1
    while covered < width:
        yield min(covered, width - covered)
        covered *= 2


def _winnow(min_words: int, anchor_words: int, rows):
    """Yield anchors with their position, the first and last windows that select them, and those windows' byte bounds."""
    max_offset = min_words - anchor_words
    for batch in batches.split_batches(rows):
        texts = batches.encode_utf8(batch["text"])
        joined = b" ".join(texts)
        starts, ends = _word_bounds(joined)
        if len(starts) < min_words:
            continue
        byte_offsets = batches.sizes_to_offsets([len(text) + 1 for text in texts])
        word_offsets = np.searchsorted(starts, byte_offsets)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, joined.split()), np.uint64, len(starts)
        )
        for shift in _doubling_shifts(anchor_words):
            hashes = (hashes[:-shift] ^ hashes[:-shift] >> 29) * np.uint64(
                _HASH_MULTIPLIER
            ) + hashes[shift:]
        argmins = np.arange(len(hashes))
        for shift in _doubling_shifts(max_offset + 1):
            min_hashes = hashes[argmins]
            argmins = np.where(
                min_hashes[shift:] < min_hashes[:-shift],
                argmins[shift:],
                argmins[:-shift],
            )
        windows = batches.ranges(
            word_offsets[:-1], np.maximum(np.diff(word_offsets) - min_words + 1, 0)
        )
        anchor_pos, first_idx, counts = np.unique(
            argmins[windows], return_index=True, return_counts=True
        )
        doc_idx = np.searchsorted(word_offsets, anchor_pos, side="right") - 1
        yield [
            hashes[anchor_pos].view(np.int64),
            *batch["doc"].take(doc_idx).flatten(),
            anchor_pos - word_offsets[doc_idx],
            windows[first_idx] - anchor_pos,
            windows[first_idx] + counts - 1 - anchor_pos,
            starts[np.maximum(anchor_pos - max_offset, word_offsets[doc_idx])]
            - byte_offsets[doc_idx],
            ends[np.minimum(anchor_pos + min_words, word_offsets[doc_idx + 1]) - 1]
            - byte_offsets[doc_idx],
        ]


def _extend_seed_batches(min_words: int, rows):
    for batch in rows:
        for offset in range(0, len(batch), 256):
            segments = zip(
                *(column.to_pylist() for column in batch[offset : offset + 256].columns)
            )
            matches = [
                (doc, start, end, source_id, digest)
                for doc, source_id, *segment in segments
                for start, end, digest in _extend_seeds(min_words, *segment)
            ]
            if matches:
                yield [list(column) for column in zip(*matches)]


def _extend_seeds(
    min_words: int,
    seeds: list,
    doc_text: bytes,
    doc_offset: int,
    source_text: bytes,
    source_offset: int,
):
    """Extend seeds and yield matches of at least ``min_words`` words, plus each unmatched window with its digest."""
    doc_words = doc_text.split()
    source_words = source_text.split()
    shift = doc_offset - source_offset
    low = max(0, -shift)
    high = min(len(doc_words), len(source_words) - shift)
    start = end = 0
    for anchor_pos, first_offset, last_offset in seeds:
        anchor_pos -= doc_offset
        if anchor_pos >= end:
            start = end = anchor_pos
            while (
                start > low and doc_words[start - 1] == source_words[start - 1 + shift]
            ):
                start -= 1
            while end < high and doc_words[end] == source_words[end + shift]:
                end += 1
            if end - start >= min_words:
                yield doc_offset + start, doc_offset + end, None
        if (
            anchor_pos + first_offset < start
            or anchor_pos + last_offset + min_words > end
        ):
            for window_start in range(
                anchor_pos + first_offset, anchor_pos + last_offset + 1
            ):
                if window_start < start or window_start + min_words > end:
                    digest = xxhash.xxh3_128_digest(
                        b" ".join(doc_words[window_start : window_start + min_words])
                    )
                    yield doc_offset + window_start, doc_offset + window_start + min_words, digest


def _remove_spans_in_batches(rows):
    for batch in batches.split_batches(rows):
        results = map(
            _remove_spans,
            batches.encode_utf8(batch["text"]),
            batch["spans"].to_pylist(),
        )
        yield [batch["doc_id"], *map(list, zip(*results))]


def _remove_spans(
    text: bytes, spans: list[dict] | None
) -> tuple[bytes, int, int, list[dict]]:
    starts = np.append(_word_bounds(text)[0], len(text))
    merged: list[dict] = []
    for span in spans or ():
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    boundaries = [
        0,
        *(starts[span[field]] for span in merged for field in ("start", "end")),
        len(text),
    ]
    remaining_text = b"".join(
        text[low:high] for low, high in zip(boundaries[::2], boundaries[1::2])
    )
    return (
        remaining_text,
        len(starts) - 1,
        sum(span["end"] - span["start"] for span in merged),
        merged,
    )
