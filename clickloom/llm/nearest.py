"""Exact top-k inner product search using vector-approximation files (VA-files; Weber et al., 1998).

Vectors are hash-partitioned into blocks. Each block's VA-file quantises every component to a four-bit
cell, whose edges give lower and upper bounds on a vector's score. A query scans these bounds, then reads
exact vectors by descending upper bound (ascending lower bound on distance) until no remaining vector can
enter the top k. Each query block is joined with each vector block once, and the results are merged.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom import runtime
from clickloom.llm import batches

_CELLS_PER_DIM = 16
# Number of score bounds a task holds in memory at a time.
_MAX_BOUNDS = 1 << 21
_VA_FILE_SCHEMA = (
    "block int, ids binary, low binary, high binary, cells binary, vectors binary"
)


def quantise(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if it is null, non-finite or overflows a long."""

    def quantise_component(component: Column) -> Column:
        value = component.cast("double") * scale
        return F.when(F.abs(value) < 2.0**63, F.floor(value))

    return F.transform(vector, quantise_component)


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int, block_rows: int = 8192
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product, excluding its own ID and breaking ties by lowest ID.

    Both inputs have ``vec_id`` and ``vector`` (an integer array). Returns ``query_id``, ``rank``
    (one-based), ``vec_id`` and ``score``. Each task holds about ``block_rows`` vectors and as many queries.

    Rows are dropped if the ID, the vector or any component is null, or if the squared norm overflows a
    long. Shorter vectors, including empty ones, are zero-padded. Rows are deduplicated by ID, keeping
    the lexicographically smallest vector. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    candidates_df, num_vector_blocks = _assign_blocks(vectors, block_rows)
    valid_queries_df, num_query_blocks = _assign_blocks(queries, block_rows)
    va_files_df = candidates_df.groupBy("block").applyInArrow(
        _build_va_file, _VA_FILE_SCHEMA
    )
    query_list = F.collect_list(F.struct("vec_id", "vector")).alias("asked")
    query_blocks_df = valid_queries_df.groupBy(F.col("block").alias("group")).agg(
        query_list
    )

    def replicate(df: DataFrame, col_name: str, num_copies: int) -> DataFrame:
        replicated_df = df.withColumn(
            col_name, F.explode(F.sequence(F.lit(0), F.lit(num_copies - 1)))
        )
        return replicated_df.repartition(
            runtime.shuffle_partition_count(spark), "block", "group"
        )

    block_pairs_df = replicate(va_files_df, "group", num_query_blocks).join(
        replicate(query_blocks_df, "block", num_vector_blocks).hint("merge"),
        ["block", "group"],
    )
    matches_df = batches.map_batches(
        block_pairs_df,
        partial(_search_blocks, k),
        "query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _assign_blocks(rows: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_df = (
        rows.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
        .filter(F.col("vec_id").isNotNull() & (squared_norm < 2.0**63 * (1 - 1e-12)))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    num_blocks = max(1, math.ceil(rows.count() / block_rows))
    return (
        valid_df.withColumn(
            "block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")
        ),
        num_blocks,
    )


def _to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert lists to matrix rows, truncated or zero-padded to ``width``."""
    sizes = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), max(width, sizes.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return matrix[:, :width]


def _build_va_file(block: pa.Table) -> pa.Table:
    """Build one block's VA-file, with equal-frequency cells per dimension and each cell's minimum and maximum."""
    block = block.sort_by("vec_id")
    lists = block["vector"].combine_chunks()
    width = max(2, 2 * math.ceil(lists.value_lengths().to_numpy().max() / 2))
    vectors = _to_matrix(lists, width)
    quantiles = np.sort(vectors, axis=0)[
        np.arange(1, _CELLS_PER_DIM) * len(vectors) // _CELLS_PER_DIM
    ]
    cells = sum((vectors >= quantile).astype(np.uint8) for quantile in quantiles)
    low = np.full((_CELLS_PER_DIM, width), vectors.max())
    high = np.full((_CELLS_PER_DIM, width), vectors.min())
    np.minimum.at(low, (cells, np.arange(width)), vectors)
    np.maximum.at(high, (cells, np.arange(width)), vectors)
    arrays = {"ids": block["vec_id"].to_numpy(), "low": low, "high": high}
    arrays |= {"cells": cells[:, ::2] << 4 | cells[:, 1::2], "vectors": vectors}
    return pa.table(
        {
            "block": block["block"][:1],
            **{name: [array.tobytes()] for name, array in arrays.items()},
        }
    )


def _search_blocks(k: int, rows):
    for batch in rows:
        for row in range(len(batch)):
            buffers = (
                batch[name][row].as_buffer()
                for name in ("ids", "low", "high", "cells", "vectors")
            )
            matches = _search_va_file(
                k, *batch["asked"][row].values.flatten(), *buffers
            )
            yield list(np.array(list(matches), np.int64).reshape(-1, 3).T)


def _search_va_file(
    k: int, query_ids: pa.Array, queries: pa.Array, ids, low, high, cells, vectors
):
    """Yield ``(query_id, vec_id, score)`` for each query's top ``k`` vectors in one block."""
    ids = np.frombuffer(ids, np.int64)
    vectors = np.frombuffer(vectors, np.int64).reshape(len(ids), -1)
    packed_cells = np.frombuffer(cells, np.uint8)
    cells = np.stack([packed_cells >> 4, packed_cells & 15], axis=1).reshape(
        vectors.shape
    )
    edges = (
        np.frombuffer(buffer, np.int64).reshape(_CELLS_PER_DIM, -1)
        for buffer in (low, high)
    )
    cell_bounds = np.hstack([np.take_along_axis(edge, cells, axis=0) for edge in edges])
    queries = _to_matrix(queries, vectors.shape[1])
    for query_id, query, score_bounds in zip(
        query_ids.to_pylist(), queries, compute_score_bounds(queries, cell_bounds)
    ):
        top_indices, scores, _ = refine_top_k(
            query, vectors, *score_bounds, np.flatnonzero(ids == query_id), k
        )
        yield from (
            (query_id, vec_id, score) for vec_id, score in zip(ids[top_indices], scores)
        )


def compute_score_bounds(queries: np.ndarray, cell_bounds: np.ndarray):
    """Yield each vector's lower and upper score bounds per query; ``cell_bounds`` holds its low, then high edges."""
    # Floating-point products are much faster, and exact while every sum stays below 2**53.
    exact_as_floats = (
        np.abs(queries).sum(axis=1).max() * float(np.abs(cell_bounds).max()) < 2.0**53
    )
    cell_bounds = cell_bounds.T.astype(float if exact_as_floats else object)
    batch_size = max(1, _MAX_BOUNDS // cell_bounds.shape[1])
    for start in range(0, len(queries), batch_size):
        query_batch = queries[start : start + batch_size].astype(cell_bounds.dtype)
        positive = np.maximum(query_batch, 0)
        negative = np.minimum(query_batch, 0)
        yield from zip(
            np.hstack([positive, negative]) @ cell_bounds,
            np.hstack([negative, positive]) @ cell_bounds,
        )


def refine_top_k(
    query: np.ndarray,
    vectors: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
    excluded: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the indices and scores of the top ``k`` vectors not in ``excluded``, and the number of vectors read."""
    lower[excluded] = upper[excluded] = -np.inf
    threshold = np.partition(lower, -k)[-k] if len(lower) >= k else -np.inf
    candidates = np.flatnonzero((upper >= threshold) & (upper > -np.inf))
    candidates = candidates[np.argsort(-upper[candidates], kind="stable")]
    top_indices = np.empty(0, np.int64)
    scores = np.empty(0, np.int64)
    num_read = 0
    while num_read < len(candidates):
        if len(top_indices) == k and (int(scores[-1]), -top_indices[-1]) > (
            int(upper[candidates[num_read]]),
            -candidates[num_read],
        ):
            break
        batch_indices = candidates[num_read : num_read + max(k, num_read // 2)]
        num_read += len(batch_indices)
        top_indices = np.append(top_indices, batch_indices)
        scores = np.append(scores, vectors[batch_indices] @ query)
        order = np.lexsort((top_indices, -scores))[:k]
        top_indices = top_indices[order]
        scores = scores[order]
    return top_indices, scores, num_read
