"""Count tokens with a Viterbi pass that tracks counts without materialising the tokens."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from clickloom.llm import batches, expressions
from clickloom.llm.lattice import Lattice, broadcast_model, vocabulary_of


def count_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``score`` for each text's best segmentation under a unigram vocabulary.

    Follows the unigram tokenizer's rules: ties go to the path with the longer last piece. With byte
    fallback, an out-of-vocabulary character counts as one token per UTF-8 byte; otherwise, a run of
    such characters counts as one token. Scores are summed in double precision.

    Returns one row per input row, regardless of its id, without a shuffle. Null and empty texts have
    zero tokens, texts are never truncated, and empty input produces empty output.
    """
    count_fn = partial(
        _count_batch_tokens, broadcast_model(docs.sparkSession, model_path)
    )
    return batches.map_batches(
        expressions.texts(docs), count_fn, "doc_id long, n_tokens long, score double"
    )


def _count_batch_tokens(model, rows):
    for batch in batches.split_batches(rows, 2 * batches.SLICE_BYTES):
        yield [
            batch["doc_id"],
            *_score_best_paths(Lattice(vocabulary_of(model.value), batch["text"])),
        ]


def _score_best_paths(lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count and score of each text's Viterbi path."""
    vocabulary = lattice.vocabulary
    score = np.zeros(lattice.nodes)
    count = np.zeros(lattice.nodes, np.int64)
    starts_unknown, ends_unknown = np.zeros((2, lattice.nodes), bool)
    for nodes, edges, offsets in lattice.levels():
        edge_scores = (
            score[lattice.source[edges]] + vocabulary.scores[lattice.piece[edges]]
        )
        score[nodes] = best_scores = np.maximum.reduceat(edge_scores, offsets[:-1])
        best_indices = np.flatnonzero(
            edge_scores == np.repeat(best_scores, np.diff(offsets))
        )
        best_edges = edges[best_indices[np.searchsorted(best_indices, offsets[:-1])]]
        sources = lattice.source[best_edges]
        is_unknown = lattice.piece[best_edges] == vocabulary.unknown
        if vocabulary.byte_ids is not None:
            count[nodes] = count[sources] + np.where(
                is_unknown, lattice.widths[nodes], 1
            )
        else:
            count[nodes] = count[sources] + ~(is_unknown & ends_unknown[sources])
            starts_unknown[nodes], ends_unknown[nodes] = (
                np.where(sources, starts_unknown[sources], is_unknown),
                is_unknown,
            )

    ends = lattice.chunk_ends
    offsets = lattice.chunk_offsets
    continues_unknown = np.append(
        starts_unknown[ends] & np.roll(ends_unknown[ends], 1), False
    )
    continues_unknown[offsets] = False
    counts = batches.segment_sums(count[ends] - continues_unknown[:-1], offsets)
    return counts, batches.segment_sums(score[ends], offsets)
