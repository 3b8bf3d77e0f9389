"""Hidden Markov model (HMM) language model, trained on a full corpus with Baum-Welch.

Each text is tokenized into ASCII-lowercased words followed by an end token. A state emits a token in
two steps. It first emits a *symbol*: the end token, one of the most frequent words, or the shape of
any other word (a hash of its first and last two bytes). A shape then emits one of its words in
proportion to the word's corpus count plus one; unseen words map to one unknown word per shape. Tying
emissions this way gives every word its own probability while only the fixed-size state-by-symbol
matrices need to be broadcast. The vocabulary stays in a DataFrame, and because frequent words bypass
the vocabulary join, that join has no hot keys.

Long texts are split into *chunks* that are processed in parallel. The state probabilities at each
chunk's boundaries are derived from the other chunks' transfer matrices, so results remain exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm import batches, expressions
from clickloom.llm.scratch import stored

# Symbol ID order: end token, shape buckets, frequent words.
END = 0
SHAPE_BUCKETS = 4096
# Maximum byte length of a word in the in-memory lookup, which bounds the broadcast size.
_LOCAL_WORD_BYTES = 64
# Number of state probabilities a task holds in memory at a time.
_TRELLIS_CELLS = 1 << 22
# Maximum number of tokens per chunk; tokens within a chunk are processed sequentially.
_STRETCH_TOKENS = 4096


@dataclass(frozen=True)
class HmmParameters:
    """Initial state, transition ``[from, to]`` and emission ``[symbol, state]`` probabilities or expected counts."""

    start: np.ndarray
    moves: np.ndarray
    emissions: np.ndarray

    def stacked(self) -> np.ndarray:
        """Stack all parameters into a single matrix with one column per state."""
        return np.vstack([self.start, self.moves, self.emissions])

    @staticmethod
    def estimated(counts: np.ndarray, smoothing: float) -> HmmParameters:
        """Return maximum likelihood estimates from stacked counts, after adding ``smoothing`` to each count."""
        start, transitions, emissions = np.split(
            counts + smoothing, [1, 1 + counts.shape[1]]
        )
        return HmmParameters(
            start[0] / start.sum(),
            transitions / transitions.sum(1, keepdims=True),
            emissions / emissions.sum(0),
        )


@dataclass(frozen=True)
class BoundaryProbabilities:
    """Boundary conditions for each chunk in a batch.

    Attributes:
        before: Distribution of the chunk's first state, given all preceding tokens.
        after: Unnormalised probability of all subsequent tokens, given each state that can follow the chunk.
        opens: Whether the chunk is the first in its text.
        continues: Whether another chunk follows it.
    """

    before: np.ndarray
    after: np.ndarray
    opens: np.ndarray
    continues: np.ndarray


class Trellis:
    """Chunks sorted by descending length and packed in time-major order, so one matrix product advances them all."""

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        batch_sizes = np.searchsorted(-lengths, -np.arange(lengths[0]))
        offsets = batches.sizes_to_offsets(batch_sizes)
        self.steps = list(pairwise(offsets.tolist()))
        self.lasts = offsets[lengths - 1] + np.arange(len(lengths))
        self.stretch = batches.ranges(np.zeros_like(batch_sizes), batch_sizes)
        self.symbols = symbols[
            starts[self.stretch] + np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        ].astype(np.intp)

    def transfers(self, chain: HmmParameters) -> np.ndarray:
        """Return each chunk's unnormalised transfer matrix, indexed by its first state and the state after it."""
        states = len(chain.start)
        products = np.tile(np.eye(states)[..., None], len(self.lasts))
        for low, high in self.steps:
            step = products[..., : high - low]
            step *= chain.emissions.take(self.symbols[low:high], axis=0).T / step.sum(
                (0, 1)
            )
            step[:] = chain.moves.T @ step
        return products.transpose(2, 0, 1)

    def _forward(
        self, chain: HmmParameters, predicted: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass, returning each token's filtered state distribution and conditional probability."""
        filtered = chain.emissions.take(self.symbols, axis=0)
        scales = np.empty((len(filtered), 1))
        ones = np.ones((len(chain.start), 1))
        for low, high in self.steps:
            step = filtered[low:high]
            step *= predicted[: high - low]
            step /= np.dot(step, ones, out=scales[low:high])
            predicted = step.dot(chain.moves)
        return filtered, scales

    def log10_likelihoods(
        self, chain: HmmParameters, boundaries: BoundaryProbabilities
    ) -> np.ndarray:
        """Return each chunk's log10 likelihood given the preceding tokens, marginalised over all state paths."""
        return np.bincount(
            self.stretch, np.log10(self._forward(chain, boundaries.before)[1][:, 0])
        )

    def expected_counts(
        self, chain: HmmParameters, boundaries: BoundaryProbabilities
    ) -> HmmParameters:
        """Compute expected initial state, transition and emission counts, including transitions out of each chunk."""
        posteriors, scales = self._forward(chain, boundaries.before)
        evidence = chain.emissions.take(self.symbols, axis=0)
        evidence /= scales
        final_probs = posteriors[self.lasts]
        boundary_evidence = boundaries.after / (
            final_probs.dot(chain.moves) * boundaries.after
        ).sum(1, keepdims=True)
        transitions = final_probs[boundaries.continues].T.dot(
            boundary_evidence[boundaries.continues]
        )

        def backward_step(
            next_evidence: np.ndarray, prev_positions: slice | np.ndarray
        ) -> None:
            backward = next_evidence.dot(chain.moves.T)
            posteriors[prev_positions] *= backward
            evidence[prev_positions] *= backward

        backward_step(boundary_evidence, self.lasts)
        for (low, high), (prev_low, _) in pairwise(reversed(self.steps)):
            prev_positions, next_evidence = (
                slice(prev_low, prev_low + high - low),
                evidence[low:high],
            )
            transitions += posteriors[prev_positions].T.dot(next_evidence)
            backward_step(next_evidence, prev_positions)
        emissions = [
            np.bincount(self.symbols, state_probs, len(chain.emissions))
            for state_probs in posteriors.T
        ]
        start = posteriors[: len(self.lasts)][boundaries.opens].sum(0)
        return HmmParameters(
            start, transitions * chain.moves, np.stack(emissions, axis=1)
        )


def score_documents(
    docs: DataFrame,
    training: Column,
    states: int = 8,
    iterations: int = 5,
    frequent_words: int = 4096,
    local_words: int = 1 << 17,
    smoothing: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Train on all rows where ``training`` is true, and score every row.

    Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``score`` (the text's log10 probability) and ``unigram_score`` (a unigram
    baseline with add-one smoothing). The top ``frequent_words`` words each get their own symbol.
    The top ``local_words`` words use a broadcast lookup; all others are resolved with a join.

    Each input row produces one output row and counts towards training, including duplicates and rows
    with null IDs. Null or empty text consists of just the end token, and long text is never truncated.
    A null ``training`` is treated as false. With no training rows, all symbols are equally likely.
    Empty input produces empty output. Frequency ties between words are broken by byte order.
    """
    if not 0 <= frequent_words < (1 << 16) - SHAPE_BUCKETS:
        raise ValueError("symbols must fit in 16 bits")
    rows = expressions.texts(docs, F.coalesce(training, F.lit(False)).alias("training"))
    word_counts_df = batches.map_batches(
        rows.filter("training").select("text"),
        _count_words,
        "word binary, shape int, n long",
    )
    vocabulary = stored(
        word_counts_df.groupBy("word", "shape").agg(F.sum("n").alias("n")), "vocabulary"
    )
    alphabet = _Alphabet.of(
        vocabulary, frequent_words, max(local_words, frequent_words)
    )
    encoded_df = batches.map_batches(
        rows,
        partial(_encode_symbols, docs.sparkSession.sparkContext.broadcast(alphabet)),
        "doc_id long, training boolean, symbols binary, n_tokens long, n_known long, log_counts double, "
        "log_masses double, rare array<binary>",
    )
    encoded_df = stored(
        encoded_df.withColumn("row", F.monotonically_increasing_id()), "symbols"
    )

    chain = _initialise_parameters(alphabet.counts, states, smoothing, seed)
    for _ in range(iterations):
        chain = baum_welch_step(encoded_df.filter("training"), chain, smoothing)

    scored_df = batches.map_batches(
        encoded_df.drop("rare"),
        partial(_compute_log_likelihoods, chain),
        f"{encoded_df.drop('rare', 'symbols').schema.toDDL()}, log_symbols double",
    )
    rare_stats_df = (
        encoded_df.select("row", F.explode("rare").alias("word"))
        .join(vocabulary, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("n") + 1)).alias("log_rare"),
        )
    )
    log_counts = F.col("log_counts") + F.zeroifnull("log_rare")
    train_tokens = int(alphabet.counts.sum())
    return scored_df.join(rare_stats_df, "row", "left").select(
        "doc_id",
        "training",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("n_rare")).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (
            log_counts
            - F.col("n_tokens") * F.log10(F.lit(train_tokens + alphabet.distinct + 1))
        ).alias("unigram_score"),
        (F.col("log_symbols") + log_counts - F.col("log_masses")).alias("score"),
    )


def baum_welch_step(
    sequences_df: DataFrame, chain: HmmParameters, smoothing: float
) -> HmmParameters:
    """Run one Baum-Welch iteration over ``symbols`` (packed uint16), summing per-task expected counts in Spark."""
    state_cols = [f"state{state}" for state in range(len(chain.start))]
    schema = ", ".join(["line long", *(f"{name} double" for name in state_cols)])
    partial_counts_df = batches.map_batches(
        sequences_df.select("symbols"), partial(_compute_expected_counts, chain), schema
    )
    totals = (
        partial_counts_df.groupBy("line")
        .agg(*(F.sum(name).alias(name) for name in state_cols))
        .toArrow()
    )
    counts = np.zeros_like(chain.stacked())
    counts[totals["line"].to_numpy()] = np.stack(
        [totals[name].to_numpy() for name in state_cols], axis=1
    )
    return HmmParameters.estimated(counts, smoothing)


def _initialise_parameters(
    symbol_counts: np.ndarray, states: int, smoothing: float, seed: int
) -> HmmParameters:
    """Initialise with strong self-transitions and random emissions so states quickly specialise by topic."""
    noise = np.random.default_rng(seed).gamma(2.0, size=(len(symbol_counts), states))
    emissions = symbol_counts[:, None] * noise / noise.sum(1, keepdims=True)
    return HmmParameters.estimated(
        HmmParameters(
            np.ones(states), 1 + 20 * states * np.eye(states), emissions
        ).stacked(),
        smoothing,
    )


@dataclass(frozen=True)
class _Alphabet:
    """The most frequent words and their counts, plus each symbol's count and total smoothed word count."""

    words: pa.Array
    word_counts: np.ndarray
    frequent: int
    counts: np.ndarray
    masses: np.ndarray
    distinct: int

    @staticmethod
    def of(vocabulary: DataFrame, frequent_words: int, local_words: int) -> _Alphabet:
        top_words = _most_frequent_words(
            vocabulary.filter(F.length("word").between(1, _LOCAL_WORD_BYTES)),
            local_words,
        )
        shapes = (
            vocabulary.groupBy("shape")
            .agg(F.sum("n").alias("n"), F.count("*").alias("words"))
            .toArrow()
        )
        frequent = top_words[:frequent_words]
        shape_stats = np.zeros((1 + SHAPE_BUCKETS, 2), np.int64)
        shape_stats[shapes["shape"].to_numpy()] = np.stack(
            [shapes["n"].to_numpy(), shapes["words"].to_numpy()], axis=1
        )
        frequent_stats = np.stack(
            [frequent["n"].to_numpy(), np.ones(len(frequent), np.int64)], axis=1
        )
        np.subtract.at(shape_stats, frequent["shape"].to_numpy(), frequent_stats)
        counts, distinct_counts = np.vstack([shape_stats, frequent_stats]).T
        masses = counts + 1
        masses[1 : 1 + SHAPE_BUCKETS] += distinct_counts[1 : 1 + SHAPE_BUCKETS]
        return _Alphabet(
            top_words["word"].combine_chunks(),
            top_words["n"].to_numpy(),
            len(frequent),
            counts,
            masses,
            int(distinct_counts.sum()),
        )


def _most_frequent_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return the top ``limit`` words, filtering by count first so no task collects every partition's top rows."""
    histogram = vocabulary.groupBy("n").count().orderBy(F.desc("n")).take(limit)
    cumulative_words = accumulate(num_words for _, num_words in histogram)
    min_count = next(
        (
            n
            for (n, _), num_words in zip(histogram, cumulative_words)
            if num_words >= limit
        ),
        0,
    )
    return (
        vocabulary.filter(F.col("n") >= min_count)
        .orderBy(F.desc("n"), "word")
        .limit(limit)
        .toArrow()
    )


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on whitespace and return the flattened, lowercased words with per-text offsets."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten().cast(pa.binary())
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    return (
        tokens.filter(is_nonempty).dictionary_encode(),
        batches.sizes_to_offsets(is_nonempty)[token_lists.offsets.to_numpy()],
    )


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    content, offsets = batches.flatten_bytes(words)
    first, last = offsets[:-1], offsets[1:] - 1
    affix_bytes = content[
        np.stack(
            [first, np.minimum(first + 1, last), np.maximum(last - 1, first), last],
            axis=1,
        )
    ]
    return 1 + (
        (affix_bytes.view("<u4")[:, 0] * np.uint32(2654435761)).astype(np.int64)
        * SHAPE_BUCKETS
        >> 32
    )


def _count_words(rows):
    for batch in batches.split_batches(rows, 4 * batches.SLICE_BYTES):
        words, _ = _tokenize(batch["text"])
        yield [
            words.dictionary,
            _hash_word_shapes(words.dictionary),
            np.bincount(words.indices.to_numpy()),
        ]
        yield [[b""], [END], [len(batch)]]


def _encode_symbols(shared, rows):
    alphabet: _Alphabet = shared.value
    end_count = alphabet.counts[END]
    for batch in batches.split_batches(rows, 2 * batches.SLICE_BYTES):
        words, offsets = _tokenize(batch["text"])
        word_indices = words.indices.to_numpy()
        rank = (
            pc.index_in(words.dictionary, alphabet.words)
            .fill_null(len(alphabet.words))
            .to_numpy()
        )
        counts = np.append(alphabet.word_counts, 0)[rank]
        symbols = np.where(
            rank < alphabet.frequent,
            1 + SHAPE_BUCKETS + rank,
            _hash_word_shapes(words.dictionary),
        ).astype("<u2")
        sequences = np.insert(symbols[word_indices], offsets[1:], END)
        sequence_offsets = offsets + np.arange(len(offsets))
        is_rare = (counts == 0)[word_indices]
        yield [
            batch["doc_id"],
            batch["training"],
            batches.unflatten_bytes(sequences, 2 * sequence_offsets),
            np.diff(sequence_offsets),
            batches.segment_sums(~is_rare, offsets) + (end_count > 0),
            batches.segment_sums(np.log10(counts + 1)[word_indices], offsets)
            + np.log10(end_count + 1),
            batches.segment_sums(
                np.log10(alphabet.masses)[sequences], sequence_offsets
            ),
            pa.ListArray.from_arrays(
                batches.sizes_to_offsets(is_rare)[offsets],
                words.dictionary.take(word_indices[is_rare]),
            ),
        ]


def _build_trellises(
    sequences: pa.Array, chain: HmmParameters
) -> Iterator[tuple[np.ndarray, Trellis, BoundaryProbabilities]]:
    """Chunk the sequences and yield size-bounded trellises with each chunk's sequence index and boundary conditions."""
    content, offsets = batches.flatten_bytes(sequences)
    offsets = offsets // 2
    chunk_counts = -(-np.diff(offsets) // _STRETCH_TOKENS)
    sequence_ids = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    chunk_positions = batches.ranges(np.zeros_like(chunk_counts), chunk_counts)
    starts = offsets[sequence_ids] + chunk_positions * _STRETCH_TOKENS
    lengths = np.minimum(offsets[sequence_ids + 1] - starts, _STRETCH_TOKENS)

    def pack_chunks(selected_ids: np.ndarray) -> Iterator[tuple[np.ndarray, Trellis]]:
        order = selected_ids[np.argsort(-lengths[selected_ids], kind="stable")]
        for group in batches.split_by_size(
            lengths[order], _TRELLIS_CELLS // len(chain.start)
        ):
            yield order[group], Trellis(
                content.view("<u2"), starts[order[group]], lengths[order[group]]
            )

    transfers = {}
    for chunk_ids, trellis in pack_chunks(
        np.flatnonzero(chunk_counts[sequence_ids] > 1)
    ):
        transfers.update(zip(chunk_ids, trellis.transfers(chain)))
    forward = np.tile(chain.start, (len(sequence_ids), 1))
    backward = np.ones_like(forward)
    has_next = chunk_positions < chunk_counts[sequence_ids] - 1
    for i in np.flatnonzero(has_next):
        forward[i + 1] = _normalise(forward[i] @ transfers[i])
    for i in np.flatnonzero(has_next)[::-1]:
        backward[i] = _normalise(transfers[i + 1] @ backward[i + 1])
    for chunk_ids, trellis in pack_chunks(np.arange(len(sequence_ids))):
        yield sequence_ids[chunk_ids], trellis, BoundaryProbabilities(
            forward[chunk_ids],
            backward[chunk_ids],
            chunk_positions[chunk_ids] == 0,
            has_next[chunk_ids],
        )


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum()


def expected_counts(sequences: pa.Array, chain: HmmParameters) -> np.ndarray:
    """Return the stacked expected counts for the symbol sequences under ``chain``."""
    partial_counts = (
        trellis.expected_counts(chain, boundaries).stacked()
        for _, trellis, boundaries in _build_trellises(sequences, chain)
    )
    return sum(partial_counts, np.zeros_like(chain.stacked()))


def log10_likelihoods(sequences: pa.Array, chain: HmmParameters) -> np.ndarray:
    """Return the log10 likelihood of each symbol sequence."""
    scores = np.zeros(len(sequences))
    for sequence_ids, trellis, boundaries in _build_trellises(sequences, chain):
        np.add.at(scores, sequence_ids, trellis.log10_likelihoods(chain, boundaries))
    return scores


def _compute_expected_counts(chain: HmmParameters, rows):
    counts = sum(
        (expected_counts(batch["symbols"], chain) for batch in rows),
        np.zeros_like(chain.stacked()),
    )
    nonzero_rows = np.flatnonzero(counts.any(axis=1))
    yield [nonzero_rows, *counts[nonzero_rows].T]


def _compute_log_likelihoods(chain: HmmParameters, rows):
    for batch in rows:
        yield [
            *batch.drop_columns("symbols").columns,
            log10_likelihoods(batch["symbols"], chain),
        ]
