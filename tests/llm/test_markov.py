"""Test the hidden Markov model against brute-force sums over all state paths and reference token counts."""

import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickloom.llm import markov
from clickloom.llm.markov import HmmParameters
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    random_text,
    table,
    split_words,
)

SEQUENCES = [[3, 3, 0], [1, 2, 3, 1, 0], [0], [2, 1, 0], [2, 2, 1, 3, 3, 0]]
CHAIN = HmmParameters.estimated(np.random.default_rng(0).random((1 + 3 + 4, 3)), 0)


def pack_sequences(sequences):
    return pa.array([np.array(sequence, "<u2").tobytes() for sequence in sequences])


def path_probabilities(hmm, sequence):
    return {
        path: hmm.start[path[0]]
        * hmm.moves[path[:-1], path[1:]].prod()
        * hmm.emissions[sequence, path].prod()
        for path in product(range(3), repeat=len(sequence))
    }


def brute_force_counts(hmm):
    counts = HmmParameters(np.zeros(3), np.zeros((3, 3)), np.zeros((4, 3)))
    for sequence in SEQUENCES:
        paths = path_probabilities(hmm, sequence)
        for path, probability in paths.items():
            posterior = probability / sum(paths.values())
            counts.start[path[0]] += posterior
            np.add.at(counts.emissions, (sequence, path), posterior)
            for transition in pairwise(path):
                counts.moves[transition] += posterior
    return counts.stacked()


@pytest.mark.parametrize(
    ("stretch_tokens", "cells"),
    [(4096, 1 << 22), (1, 1 << 22), (2, 12), (3, 1), (4, 30)],
)
def test_likelihoods_and_counts_match_brute_force_for_any_chunk_size(
    monkeypatch, stretch_tokens, cells
):
    monkeypatch.setattr(markov, "_STRETCH_TOKENS", stretch_tokens)
    monkeypatch.setattr(markov, "_TRELLIS_CELLS", cells)
    expected = [
        math.log10(sum(path_probabilities(CHAIN, sequence).values()))
        for sequence in SEQUENCES
    ]
    assert np.allclose(
        markov.log10_likelihoods(pack_sequences(SEQUENCES), CHAIN), expected, rtol=1e-12
    )
    assert np.allclose(
        markov.expected_counts(pack_sequences(SEQUENCES), CHAIN),
        brute_force_counts(CHAIN),
        rtol=1e-12,
    )


def test_long_sequence_does_not_underflow():
    uniform_hmm = HmmParameters.estimated(np.ones((1 + 3 + 4, 3)), 0)
    sequence = pack_sequences([[1] * 1_000_000])
    assert markov.log10_likelihoods(sequence, uniform_hmm)[0] == pytest.approx(
        1_000_000 * math.log10(0.25)
    )
    start, transitions, emissions = np.split(
        markov.expected_counts(sequence, uniform_hmm), [1, 4]
    )
    assert [start.sum(), transitions.sum(), emissions[1].sum()] == pytest.approx(
        [1, 999_999, 1_000_000], abs=1e-3
    )


def test_baum_welch_step_aggregates_counts_across_partitions(spark):
    sequences = pack_sequences(SEQUENCES)
    updated = markov.baum_welch_step(
        spark.createDataFrame(pa.table({"symbols": sequences})).repartition(3), CHAIN, 0
    )
    assert np.allclose(
        updated.stacked(),
        HmmParameters.estimated(brute_force_counts(CHAIN), 0).stacked(),
    )
    assert (
        markov.log10_likelihoods(sequences, updated).sum()
        > markov.log10_likelihoods(sequences, CHAIN).sum()
    )


ROWS = [(i, random_text(i, 80, 400, "ab"[i % 2])) for i in range(120)]
ALTERNATING = " ".join(
    word for pair in zip(*(split_words(ROWS[i][1]) for i in (0, 1))) for word in pair
)
ROWS += [
    (200, f"{ROWS[0][1]} {ROWS[1][1]}"),
    (205, ALTERNATING),
    (206, random_text(1, 8000, 400, "a")),
    *EDGE_CASE_ROWS,
]
ROWS += [(doc_id, "Z" * 5000) for doc_id in (207, 210)]


@pytest.fixture(scope="module")
def scored(spark):
    docs = table(spark, ROWS)
    return markov.score_documents(
        docs, F.col("doc_id") % 5 != 0, states=4, frequent_words=50, local_words=80
    ).collect()


def test_token_counts_are_exact_for_every_row(scored):
    tokenized = [
        (doc_id, [*split_words(ascii_lower(text)), None]) for doc_id, text in ROWS
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized
        if doc_id and doc_id % 5
        for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1

    def unigram_score(tokens):
        return round(
            sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens), 5
        )

    expected = Counter(
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            unigram_score(tokens),
        )
        for doc_id, tokens in tokenized
    )
    assert (
        Counter(
            (row.doc_id, row.n_tokens, row.n_known, round(row.unigram_score, 5))
            for row in scored
        )
        == expected
    )
    assert {row.train_tokens for row in scored} == {counts.total()}
    assert all(-math.inf < row.score < 0 for row in scored)


def test_hmm_outperforms_unigram_model_and_captures_word_order(scored):
    held_out = [row for row in scored if not row.training and row.doc_id in range(120)]
    gain = sum(row.score - row.unigram_score for row in held_out) / sum(
        row.n_tokens for row in held_out
    )
    assert gain > 0.2
    grouped, alternating = (
        next(row for row in scored if row.doc_id == doc_id) for doc_id in (200, 205)
    )
    assert grouped.unigram_score == pytest.approx(alternating.unigram_score)
    assert grouped.score > alternating.score + 20


def test_handles_empty_input_and_empty_training_set(spark):
    assert markov.score_documents(table(spark, []), F.lit(True), iterations=1).isEmpty()
    row = markov.score_documents(
        table(spark, [(1, "a b")]), F.lit(False), iterations=1
    ).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.unigram_score) == (
        3,
        0,
        0,
        0,
    )
    assert row.score == pytest.approx(-3 * math.log10(1 + markov.SHAPE_BUCKETS))
