"""A quality classifier that asks whether zstandard dictionaries of good or of bad text compress a text better.

Texts are compressed in short pieces, as a dictionary only helps until the compressor has seen enough
of the text itself. The difference of the sizes per byte of text is the *margin*, which a fitted
logistic curve turns into a probability. A few words prove nothing, so every text counts as lengthened
by some bytes of typical margin.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom import runtime
from clickloom.llm import batches, expressions
from clickloom.llm.scratch import stored

_CHUNK_BYTES = 256
_PRIOR_BYTES = 64
_COMPRESSION_LEVEL = 3
# A dictionary is made of text segments this long; short ones let it cover many kinds of text.
_SEGMENT_BYTES = 16


@dataclass(frozen=True)
class CompressionClassifier:
    """Each class's dictionaries, the margin of a typical text, and the curve from margins to probabilities."""

    good: tuple[bytes, ...]
    bad: tuple[bytes, ...]
    typical: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0

    def score(self, docs: DataFrame) -> DataFrame:
        """The rows with ``margin`` and ``score``, the probability of good quality; these replace namesakes.

        Every row is scored on its own whole text, whatever its length or id. A null or empty text
        has the typical margin, and an empty table gives an empty one.
        """
        batches.prepare_workers(docs.sparkSession)
        text = expressions.text()
        measured = docs.withColumn(
            "margin", _margin(self.saving(text), F.octet_length(text), self.typical)
        )
        return measured.withColumn(
            "score", 1 / (1 + F.exp(-self.slope * F.col("margin") - self.intercept))
        )

    def saving(self, text: Column) -> Column:
        """By how many bytes the good dictionaries compress a text better than the bad ones, on average."""

        @F.arrow_udf("double")
        def savings(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            good = list(map(_build_compressor, self.good))
            bad = list(map(_build_compressor, self.bad))
            for column in columns:
                texts = (
                    _split_into_chunks(value.as_py())
                    for value in column.cast(pa.large_binary())
                )
                yield pa.array(
                    [
                        _mean_compressed_size(bad, pieces)
                        - _mean_compressed_size(good, pieces)
                        for pieces in texts
                    ],
                    pa.float64(),
                )

        # Keeps a filter on the score from compressing every text a second time.
        return savings.asNondeterministic()(text)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4000,
    sample_pieces: int = 8000,
    pieces_per_text: int = 8,
    dictionary_bytes: int = 16 << 10,
) -> CompressionClassifier:
    """Learn from ``labels`` (``doc_id`` and ``quality``: 1 good, 0 bad) of documents in ``docs``.

    At most ``sample_rows`` labelled documents of each class are used, chosen by a hash of their id.
    They give at most ``sample_pieces`` pieces; so that no long text dominates, each gives at most
    ``pieces_per_text``, spread over its length. Each half of a class's sample makes one dictionary. The
    curve is fitted to the margins that each half has under the dictionaries of the other, weighted back
    to the true shares of the classes.

    Labels that are null, contradict each other or have no document are ignored, and repeated ones
    count once. Of rows that share an id, the least text is learned from. With too few labels the score
    is the smoothed share of good ones, and 0.5 with none.
    """
    quality = F.col("quality").cast("int")
    agreed = (
        labels.filter(quality.isin(0, 1))
        .groupBy(expressions.doc_id().alias("doc_id"))
        .agg(F.min(quality).alias("quality"), F.max(quality).alias("highest"))
        .filter("quality = highest")
    )
    rows = expressions.texts(docs)
    known = stored(
        agreed.join(rows.select("doc_id"), "doc_id", "left_semi").drop("highest"),
        "labels",
    )
    totals = dict(known.groupBy("quality").count().collect())
    chosen = [
        (row.doc_id, label, place % 2)
        for label in (0, 1)
        for place, row in enumerate(
            known.filter(quality == label)
            .orderBy(F.xxhash64("doc_id"))
            .take(sample_rows)
        )
    ]
    chosen = runtime.create_small_dataframe(
        docs.sparkSession, chosen, "doc_id long, quality int, half int"
    )
    sample = (
        rows.join(F.broadcast(chosen), "doc_id")
        .groupBy(*chosen.columns)
        .agg(F.min("text").alias("text"))
    )
    sample = stored(sample, "labelled")

    def dictionaries(label: int) -> tuple[bytes, ...]:
        split = partial(_sample_chunks, pieces_per_text)
        pieces = batches.map_batches(
            sample.filter(quality == label), split, "piece binary, half int"
        )
        pieces = (
            pieces.distinct().orderBy(F.xxhash64("piece"), "half").take(sample_pieces)
        )
        halves = (
            [bytes(row.piece) for row in pieces if row.half == half] for half in (0, 1)
        )
        return tuple(_train_dictionary(own, dictionary_bytes) for own in halves)

    good, bad = dictionaries(1), dictionaries(0)

    def measured(half: int) -> DataFrame:
        saving = CompressionClassifier((good[1 - half],), (bad[1 - half],)).saving(
            F.col("text")
        )
        return sample.filter(F.col("half") == half).select(
            saving, F.octet_length("text"), "quality", "doc_id"
        )

    held_out = measured(0).union(measured(1)).toArrow().sort_by("doc_id")
    saving, size, label, _ = (column.to_numpy() for column in held_out.columns)
    typical = float(saving[label == 1].sum() / max(size[label == 1].sum(), 1))
    class_sizes = np.array([totals.get(0, 0), totals.get(1, 0)])
    slope, intercept = _calibrate(_margin(saving, size, typical), label, class_sizes)
    return CompressionClassifier(good, bad, typical, slope, intercept)


def _margin(saving, size, typical: float):
    """Bytes saved per byte of text, for columns or arrays."""
    return (saving + typical * _PRIOR_BYTES) / (size + _PRIOR_BYTES)


def _split_into_chunks(text: bytes) -> list[bytes]:
    """A whole text in pieces of even size."""
    count = -(-len(text) // _CHUNK_BYTES)
    return [
        text[len(text) * at // count : len(text) * (at + 1) // count]
        for at in range(count)
    ]


def _sample_chunks(per_text: int, rows):
    for batch in batches.split_batches(rows):
        spread = [
            own[:: -(-len(own) // per_text) or 1]
            for own in map(_split_into_chunks, batches.encode_utf8(batch["text"]))
        ]
        pieces = pa.array(spread, pa.list_(pa.binary()))
        yield [pieces.flatten(), batch["half"].take(pieces.value_parent_indices())]


def _train_dictionary(pieces: list[bytes], size: int) -> bytes:
    """A trained dictionary or, where there is too little text to train one, the text itself."""
    try:
        return zstandard.train_dictionary(
            size, pieces, k=_SEGMENT_BYTES, d=6, level=_COMPRESSION_LEVEL, dict_id=1
        ).as_bytes()
    except zstandard.ZstdError:
        return b" ".join([b"", *pieces])[:size]


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    loaded = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, loaded, write_content_size=False, write_dict_id=False
    )


def _mean_compressed_size(
    compressors: list[zstandard.ZstdCompressor], pieces: list[bytes]
) -> float:
    return sum(sum(map(len, map(each.compress, pieces))) for each in compressors) / len(
        compressors
    )


def _calibrate(
    margins: np.ndarray, labels: np.ndarray, class_sizes: np.ndarray
) -> tuple[float, float]:
    """Platt scaling by damped Newton steps; its softened targets keep the curve finite on separable classes."""
    sampled = np.bincount(labels, minlength=2)
    curve = np.array([0.0, np.log((class_sizes[1] + 1) / (class_sizes[0] + 1))])
    if sampled.all() and np.ptp(margins) > 0:
        inputs = np.stack([margins, np.ones(len(margins))], axis=1)
        weights = (class_sizes / sampled / class_sizes.sum())[labels]
        targets = np.array([1 / (class_sizes[0] + 2), 1 - 1 / (class_sizes[1] + 2)])[
            labels
        ]

        def loss(point: np.ndarray) -> float:
            return weights @ (
                np.logaddexp(0, inputs @ point) - targets * (inputs @ point)
            )

        for _ in range(100):
            fitted = (1 + np.tanh(inputs @ curve / 2)) / 2
            curvature = (
                inputs.T * (weights * fitted * (1 - fitted))
            ) @ inputs + 1e-15 * np.eye(2)
            step = np.linalg.solve(curvature, inputs.T @ (weights * (fitted - targets)))
            best = min((curve - step / 2**halvings for halvings in range(12)), key=loss)
            if loss(best) > loss(curve) - 1e-14:
                break
            curve = best
    return float(curve[0]), float(curve[1])
