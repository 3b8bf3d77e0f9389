"""Test top-k search against brute-force scoring of all pairs."""

from itertools import zip_longest

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickloom import runtime
from clickloom.llm import nearest


def run_top_k(spark, rows, k, **options):
    vectors = runtime.create_small_dataframe(
        spark, rows, "vec_id long, vector array<long>"
    )
    vectors = vectors.selectExpr("*", "'other' AS block", "0 AS score", "NULL AS rank")
    return sorted(
        map(
            tuple,
            nearest.top_k(
                vectors, vectors.filter("vec_id % 10 = 0"), k, **options
            ).collect(),
        )
    )


def brute_force_top_k(vectors, k):
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % 10 == 0):
        scored = sorted(
            (
                -sum(
                    a * b
                    for a, b in zip_longest(vectors[query_id], vector, fillvalue=0)
                ),
                vec_id,
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        )


@pytest.mark.parametrize("spread", [2, 1000, 10**9])
def test_top_k_across_blocks_handles_ties_duplicates_and_edge_cases(spark, spread):
    random_vectors = (
        np.random.default_rng(spread).integers(-spread, spread, (300, 7)).tolist()
    )
    vectors = {
        i - 20: random_vectors[0] if i % 3 == 0 else vector
        for i, vector in enumerate(random_vectors)
    }
    vectors |= {400: [], 410: [0] * 7, 420: [spread], 430: [1] * 12}
    invalid_rows = [
        (None, [1] * 7),
        (440, None),
        (450, [1, None]),
        (460, [2**62, 2**62]),
    ]
    rows = [*vectors.items(), (10, vectors[10]), (420, [spread + 1]), *invalid_rows]
    assert run_top_k(spark, rows, 5, block_rows=25) == list(
        brute_force_top_k(vectors, 5)
    )


def test_handles_fewer_than_k_or_no_candidates(spark):
    assert run_top_k(spark, [(0, [1, 2]), (1, [-3, 1])], 10) == [(0, 1, 1, -1)]
    assert run_top_k(spark, [(0, [1, 2])], 10) == run_top_k(spark, [], 10) == []


def test_score_bounds_prune_most_exact_vector_reads():
    vectors = np.random.default_rng(0).integers(-512, 512, (5000, 16))
    cell_bounds = np.hstack([vectors // 64 * 64, vectors // 64 * 64 + 63])
    (lower, upper), exact_scores = (
        next(nearest.compute_score_bounds(vectors[:1], cell_bounds)),
        vectors @ vectors[0],
    )
    assert (lower <= exact_scores).all() and (exact_scores <= upper).all()
    top_indices, _, n_read = nearest.refine_top_k(
        vectors[0], vectors, lower, upper, np.array([0]), 10
    )
    assert (
        list(top_indices) == [i for i in np.argsort(-exact_scores) if i][:10]
        and n_read < 150
    )


def test_quantise_floors_valid_components_and_nulls_invalid_ones(spark):
    vector = F.expr("array(0.5F, -0.0001F, float('nan'), float('-inf'), NULL, 3e38F)")
    assert spark.range(1).select(nearest.quantise(vector, 1024)).first()[0] == [
        512,
        -1,
        None,
        None,
        None,
        None,
    ]
