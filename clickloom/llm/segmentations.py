"""Sample distinct SentencePiece segmentations of each text without replacement, and decode token ids.

Adding Gumbel noise to the log probability of every segmentation and keeping the top k samples k
segmentations without replacement. An A* search finds them without enumerating the rest. It extends
paths backward from the end of the text, using the lattice's forward scores as an exact heuristic.
A partial path's priority is the maximum perturbed score of its completions. One child always
inherits its parent's priority, so a path popped from the priority queue can be completed in one
pass. Branches not taken are enqueued with noise truncated at that priority (Kool et al., 2019).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm import batches, expressions
from clickloom.llm.lattice import Lattice, Vocabulary, broadcast_model, vocabulary_of


def sample_segmentations(
    docs: DataFrame,
    samples: int,
    alpha: float,
    seed: int = 0,
    model_path: str | None = None,
) -> DataFrame:
    """Sample up to ``samples`` distinct segmentations per text, in proportion to ``exp(alpha * score)``.

    Returns ``doc_id``, ``sample`` (1-based sampling order), ``ids``, ``log_probability``,
    ``log_inclusion`` and ``round_trip``. ``round_trip`` is true if ``ids`` decode to the original text,
    which is not the case if the tokenizer normalises it. ``log_inclusion`` is the log inclusion
    probability, conditioned on the highest perturbed score that was not sampled. Weighting by
    ``exp(log_probability - log_inclusion)`` gives unbiased estimates. The noise also breaks ties and
    depends only on ``seed`` and ``doc_id``, so results are unaffected by partitioning and retries.

    A text with fewer segmentations returns all of them with inclusion probability 1. A null or empty
    text has one segmentation with no ids. Texts are never truncated. Duplicate rows produce duplicate
    samples, null ids share a seed, and empty input produces empty output. No shuffle is required.
    """
    if samples < 1:
        raise ValueError("samples must be at least 1")
    return batches.map_batches(
        expressions.texts(
            docs, F.xxhash64(F.lit(seed), expressions.doc_id()).alias("key")
        ),
        partial(
            _sample_batches,
            broadcast_model(docs.sparkSession, model_path),
            samples,
            alpha,
        ),
        "doc_id long, sample int, ids array<int>, log_probability double, log_inclusion double, round_trip boolean",
    )


def decode(spark: SparkSession, ids: Column, model_path: str | None = None) -> Column:
    """Decode token id arrays as the tokenizer does. A null array or a null or out-of-range id returns null."""
    batches.prepare_workers(spark)
    model = broadcast_model(spark, model_path)

    @F.arrow_udf("string")
    def decoded(id_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in id_batches:
            yield _decode(vocabulary_of(model.value), id_lists)

    return decoded(ids.cast("array<int>"))


class _BackwardTransitions:
    """Transition probabilities for backward sampling: the probability of each edge given its target node."""

    def __init__(self, lattice: Lattice, alpha: float):
        self.lattice = lattice
        weights = alpha * lattice.vocabulary.scores
        forward = np.zeros(lattice.nodes)
        self.log_p = np.empty(len(lattice.piece))
        # The log probability of taking any other edge into the same node.
        self.log_rivals = np.empty(len(lattice.piece))
        for nodes, edges, offsets in lattice.levels():
            fan_in = np.diff(offsets)
            edge_scores = forward[lattice.source[edges]] + weights[lattice.piece[edges]]
            forward[nodes] = log_total = _segment_logsumexp(
                edge_scores, offsets[:-1], fan_in
            )
            self.log_p[edges] = log_p = edge_scores - np.repeat(log_total, fan_in)
            log_complement = np.log1p(-np.exp(log_p))
            # Computing 1 - p loses precision when p is close to 1, so sum the other edges directly.
            dominant = np.flatnonzero(log_p > np.log(0.75))
            log_p[dominant] = -np.inf
            log_complement[dominant] = np.repeat(
                _segment_logsumexp(log_p, offsets[:-1], fan_in), fan_in
            )[dominant]
            self.log_rivals[edges] = log_complement
        self.p = np.exp(self.log_p)

    def walk(
        self, nodes: np.ndarray, positions: np.ndarray, uniforms: np.ndarray
    ) -> np.ndarray:
        """Sample paths from ``nodes`` back to their chunk starts. Return the edge ending at each character, or -1."""
        lattice = self.lattice
        sampled_edges = np.full(len(uniforms), -1, np.int32)
        while len(nodes):
            edges = lattice.first[nodes]
            last_edges = lattice.first[nodes + 1] - 1
            residual = uniforms[positions] - self.p[edges]
            pending = np.flatnonzero((residual >= 0) & (edges < last_edges))
            residual = residual[pending]
            while len(pending):
                edges[pending] = next_edges = edges[pending] + 1
                residual -= self.p[next_edges]
                still_pending = (residual >= 0) & (next_edges < last_edges[pending])
                pending = pending[still_pending]
                residual = residual[still_pending]
            sampled_edges[positions] = edges
            nodes = lattice.source[edges]
            active = np.flatnonzero(nodes)
            nodes = nodes[active]
            positions = positions[active] - lattice.length[edges[active]]
        return sampled_edges


class _SearchState:
    """A* search state for one text. Paths list their edges in reverse, starting at the end of the text."""

    def __init__(self, steps: _BackwardTransitions, key: int):
        self.steps = steps
        self.random = np.random.default_rng(key % (1 << 64))
        self.priority = self.random.gumbel()
        self.path = np.empty(0, np.int32)
        self._agenda: list[tuple] = []
        self._arrival = count()

    def complete(
        self, suffix: np.ndarray, max_branches: int
    ) -> tuple[np.ndarray, float]:
        """Complete the current path and enqueue its top ``max_branches`` alternatives; the rest are never needed."""
        prefix_len = len(self.path)
        path = np.concatenate([self.path, suffix])
        cum_log_p = np.concatenate([[0.0], self.steps.log_p[path].cumsum()])
        perturbed = (
            cum_log_p[prefix_len:-1]
            + self.steps.log_rivals[suffix]
            - np.log(self.random.standard_exponential(len(suffix)))
        )
        first_edge = self.steps.lattice.first
        target = self.steps.lattice.target
        for _ in range(min(max_branches, len(suffix))):
            idx = perturbed.argmax()
            alternatives = [
                edge
                for edge in range(*first_edge[target[suffix[idx]] :][:2])
                if edge != suffix[idx]
            ]
            self._offer(perturbed[idx], path[: prefix_len + idx], alternatives)
            perturbed[idx] = -np.inf
        return path, cum_log_p[-1]

    def advance(self) -> bool:
        """Pop the highest-priority partial path and make it current. Return False if the queue is empty."""
        if not self._agenda:
            self.priority = -np.inf
            return False
        neg_priority, _, prefix, edges = heapq.heappop(self._agenda)
        self.priority = -neg_priority
        log_p = self.steps.log_p
        sampled_edge = edges.pop(
            (log_p[edges] + self.random.gumbel(size=len(edges))).argmax()
        )
        if edges:
            self._offer(
                log_p[prefix].sum()
                + np.logaddexp.reduce(log_p[edges])
                + self.random.gumbel(),
                prefix,
                edges,
            )
        self.path = np.append(prefix, np.int32(sampled_edge))
        return True

    def _offer(self, perturbed: float, prefix: np.ndarray, edges: list[int]) -> None:
        """Enqueue the paths that extend ``prefix`` by one of ``edges``, truncating noise at the current priority."""
        if perturbed > -np.inf:
            heapq.heappush(
                self._agenda,
                (
                    np.logaddexp(-self.priority, -perturbed),
                    next(self._arrival),
                    prefix,
                    edges,
                ),
            )


def _segment_logsumexp(
    values: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    segment_max = np.maximum(np.maximum.reduceat(values, starts), np.finfo(float).min)
    return segment_max + np.log(
        np.add.reduceat(np.exp(values - np.repeat(segment_max, sizes)), starts)
    )


def _sample_batches(model, samples: int, alpha: float, rows):
    for batch in batches.split_batches(rows):
        lattice = Lattice(vocabulary_of(model.value), batch["text"])
        with np.errstate(divide="ignore", over="ignore", under="ignore"):
            steps = _BackwardTransitions(lattice, alpha)
            searches = [_SearchState(steps, key) for key in batch["key"].to_pylist()]
            row_indices, sample_numbers, pieces, log_p = zip(
                *sorted(_draw(steps, searches, samples), key=lambda x: x[:2])
            )
            margin = np.array(log_p) - [searches[idx].priority for idx in row_indices]
            log_inclusion = np.where(
                margin < -30, margin, np.log(-np.expm1(-np.exp(margin)))
            )
        ids = _to_token_ids(
            lattice.vocabulary, pieces, [lattice.texts[idx] for idx in row_indices]
        )
        source_rows = batch.take(list(row_indices))
        round_trip = pc.equal(_decode(lattice.vocabulary, ids), source_rows["text"])
        yield [
            source_rows["doc_id"],
            list(sample_numbers),
            ids,
            list(log_p),
            log_inclusion,
            round_trip,
        ]


def _draw(steps: _BackwardTransitions, searches: list[_SearchState], samples: int):
    """Run all searches in lockstep, yielding (row index, sample number, pieces, log probability)."""
    lattice = steps.lattice
    chunk_bounds = batches.sizes_to_offsets(lattice.chunk_sizes)
    text_bounds = chunk_bounds[lattice.chunk_offsets].tolist()
    active_rows = range(len(searches))
    for sample_number in range(1, samples + 1):
        # Each limit is the end offset of the text prefix that is not yet segmented.
        limits = text_bounds[:-1]
        uniforms = np.empty(text_bounds[-1])
        for row in active_rows:
            limits[row] = text_bounds[row + 1] - int(
                lattice.length[searches[row].path].sum()
            )
            searches[row].random.random(out=uniforms[text_bounds[row] : limits[row]])
        stops = np.minimum(
            chunk_bounds[1:], np.repeat(limits, np.diff(lattice.chunk_offsets))
        )
        pending = stops > chunk_bounds[:-1]
        sampled_edges = steps.walk(
            (lattice.chunk_ends + stops - chunk_bounds[1:])[pending],
            stops[pending] - 1,
            uniforms,
        )
        for row in active_rows:
            row_edges = sampled_edges[text_bounds[row] : limits[row]]
            path, log_p = searches[row].complete(
                row_edges.compress(row_edges >= 0)[::-1], samples + 1 - sample_number
            )
            yield row, sample_number, lattice.piece[path[::-1]], log_p
        active_rows = [row for row in active_rows if searches[row].advance()]


def _to_token_ids(
    vocabulary: Vocabulary, pieces: tuple[np.ndarray, ...], texts: list[bytes]
) -> pa.Array:
    """Convert paths to token id lists. Unknown characters use byte fallback, or else one unknown id per run."""
    ids = np.concatenate(pieces)
    offsets = batches.sizes_to_offsets([len(path) for path in pieces])
    unknown_idx = np.flatnonzero(ids == vocabulary.unknown)
    if vocabulary.byte_ids is None:
        repeats = unknown_idx[
            (np.diff(unknown_idx, prepend=-2) == 1) & ~np.isin(unknown_idx, offsets)
        ]
        return pa.ListArray.from_arrays(
            offsets - np.searchsorted(repeats, offsets), np.delete(ids, repeats)
        )
    code_points = np.frombuffer(b"".join(texts).decode().encode("utf-32-le"), "<u4")
    unknown_code_points = code_points[vocabulary.lengths[ids].cumsum()[unknown_idx] - 1]
    utf8_bytes = np.frombuffer(
        unknown_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
    )
    is_lead_byte = utf8_bytes & 0xC0 != 0x80
    ids[unknown_idx] = vocabulary.byte_ids[utf8_bytes[is_lead_byte]]
    insert_after = unknown_idx[is_lead_byte.cumsum()[~is_lead_byte] - 1]
    ids = np.insert(
        ids, insert_after + 1, vocabulary.byte_ids[utf8_bytes[~is_lead_byte]]
    )
    return pa.ListArray.from_arrays(
        offsets + np.searchsorted(insert_after, offsets), ids
    )


@lru_cache(maxsize=2)
def _token_bytes(vocabulary: Vocabulary) -> pa.Array:
    """Return the bytes that each piece or byte id decodes to mid-text, with null for special ids."""
    bytes_by_id = {
        token_id: piece.encode() for token_id, piece in vocabulary.pieces.items()
    }
    if vocabulary.byte_ids is not None:
        bytes_by_id |= {
            int(token_id): bytes([value])
            for value, token_id in enumerate(vocabulary.byte_ids)
        }
    return pa.array(
        [bytes_by_id.get(token_id) for token_id in range(len(vocabulary.scores))],
        pa.large_binary(),
    )


def _decode(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    bytes_by_id = _token_bytes(vocabulary)
    offsets = batches.sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    is_invalid = (ids < 0) | (ids >= len(bytes_by_id))
    token_bytes = bytes_by_id.take(pa.array(ids, mask=is_invalid))
    buffer, byte_offsets = batches.flatten_bytes(token_bytes)
    invalid_counts = batches.segment_sums(
        is_invalid, offsets
    ) + id_lists.is_null().to_numpy(False)
    special_counts = batches.segment_sums(
        token_bytes.is_null().to_numpy(False), offsets
    )

    def decode_row(row: int) -> str | None:
        start, end = offsets[row : row + 2]
        if invalid_counts[row]:
            return None
        # Defer to the tokenizer for special ids, invalid UTF-8 and leading spaces.
        head = (
            vocabulary.processor.decode([int(ids[start])])
            if start < end and ids[start] in vocabulary.pieces
            else ""
        )
        tail = (
            buffer[byte_offsets[start + 1] : byte_offsets[end]]
            .tobytes()
            .decode(errors="replace")
            if head
            else ""
        )
        if special_counts[row] or not head or "�" in tail:
            return (
                vocabulary.processor.decode(ids[start:end].tolist())
                if start < end
                else ""
            )
        return head + tail

    return pa.array([decode_row(row) for row in range(len(id_lists))], pa.string())
