"""Test token counts against two unigram tokenizers, and sampled segmentations against exhaustive enumeration."""

import math
import os
import random
import struct
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from clickloom import runtime
from clickloom.llm import segmentations, token_counts
from tests.llm.corpus import EDGE_CASE_ROWS, table

# This vocabulary yields many segmentations with equal scores but different token counts.
PIECES = {
    "▁": -1,
    "a": -1,
    "b": -2,
    "ab": -3,
    "ba": -3,
    "aba": -4,
    "▁a": -2,
    "bb": -3,
    "abab": -6,
    "▁▁": -2,
    "aé": -1,
}
PIECES |= {"b▁a": -4}


def build_model_proto(pieces, byte_fallback):
    """Serialize a unigram model as a protocol buffer by hand to avoid training a tokenizer."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = [
        ("<unk>", 0, 2),
        ("<s>", 0, 3),
        *((piece, score, 1) for piece, score in pieces.items()),
    ]
    entries += [(f"<0x{value:02X}>", 0, 6) for value in range(256 * byte_fallback)]
    encoded_entries = (
        encode_field(1, text.encode()) + struct.pack("<BfBB", 0x15, score, 0x18, kind)
        for text, score, kind in entries
    )
    settings = encode_field(
        2, b"\x18\x01\x98\x02" + bytes([byte_fallback])
    ) + encode_field(3, b"\x20\x00")
    return b"".join(encode_field(1, entry) for entry in encoded_entries) + settings


@pytest.fixture(params=[True, False], ids=["bytes", "unknown"])
def small_model(request, tmp_path):
    (tmp_path / "small.model").write_bytes(build_model_proto(PIECES, request.param))
    return str(tmp_path / "small.model")


@pytest.fixture(scope="module")
def public():
    return SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    )


@pytest.fixture(scope="module")
def documents(spark, tiny_dir):
    rows = list(
        map(
            tuple,
            spark.read.parquet(f"{tiny_dir}/documents.parquet")
            .select("doc_id", "text")
            .collect(),
        )
    )
    return [
        *rows,
        (5000, "\n".join(text for _, text in rows)),
        (5001, "a" * 3000),
        *EDGE_CASE_ROWS,
    ]


def random_rows(count, length_limit):
    rng = random.Random(count)
    return [
        (
            doc_id,
            "".join(rng.choices("aaabbb  é\U0001f600?", k=rng.randrange(length_limit))),
        )
        for doc_id in range(count)
    ]


def all_segmentations(text):
    if not text:
        yield ()
    for piece in PIECES:
        if text.startswith(piece):
            yield from (
                (piece, *rest) for rest in all_segmentations(text[len(piece) :])
            )


def test_counts_match_tokenizer_for_ties_and_unknown_characters(spark, small_model):
    rows = random_rows(3000, 25) + EDGE_CASE_ROWS
    tokenizer = SentencePieceProcessor(small_model)
    counts_df = token_counts.count_tokens(table(spark, rows), small_model).select(
        "doc_id", "n_tokens"
    )
    expected = Counter(
        (doc_id, len(tokenizer.encode(text or ""))) for doc_id, text in rows
    )
    assert Counter(map(tuple, counts_df.collect())) == expected


def test_document_token_counts_match_reference_with_public_vocabulary(
    spark, public, documents
):
    min_score = min(map(public.get_score, range(len(public))))
    vocab = [
        (public.id_to_piece(i), public.get_score(i) if i > 258 else min_score)
        for i in range(len(public))
    ]
    unigram = Unigram(vocab, public.unk_id(), byte_fallback=True)
    expected = Counter(
        (doc_id, len(unigram.tokenize(public.normalize(text or ""))))
        for doc_id, text in documents
    )
    assert (
        Counter(
            map(
                tuple,
                token_counts.count_tokens(table(spark, documents))
                .drop("score")
                .collect(),
            )
        )
        == expected
    )


def test_sample_distribution_matches_sampling_without_replacement(spark, tmp_path):
    (tmp_path / "model").write_bytes(build_model_proto(PIECES, True))
    tokenizer = SentencePieceProcessor(str(tmp_path / "model"))
    n_trials = 6000
    weights = {
        tuple(map(tokenizer.piece_to_id, path)): math.exp(
            0.7 * sum(map(PIECES.get, path))
        )
        for path in all_segmentations("▁abba▁bb")
    }
    probs = {ids: weight / sum(weights.values()) for ids, weight in weights.items()}
    docs = spark.range(n_trials).selectExpr("id AS doc_id", "'abba bb' AS text")
    rows = segmentations.sample_segmentations(
        docs, 3, 0.7, model_path=str(tmp_path / "model")
    ).collect()

    def iter_rank_probs(selected=(), prefix_prob=1.0):
        for ids in probs.keys() - selected:
            prob = prefix_prob * probs[ids] / (1 - sum(map(probs.get, selected)))
            yield (len(selected) + 1, ids), prob
            if len(selected) < 2:
                yield from iter_rank_probs((*selected, ids), prob)

    expected = defaultdict(float)
    estimates = defaultdict(float)
    for key, prob in iter_rank_probs():
        expected[key] += prob
    for row in rows:
        assert (
            math.isclose(row.log_probability, math.log(probs[tuple(row.ids)]))
            and row.round_trip
        )
        estimates[tuple(row.ids)] += (
            math.exp(row.log_probability - row.log_inclusion) / n_trials
        )
    observed = Counter((row["sample"], tuple(row.ids)) for row in rows)
    assert len({(row.doc_id, *row.ids) for row in rows}) == 3 * n_trials
    assert all(
        abs(observed[key] / n_trials - prob) < 4 * math.sqrt(prob / n_trials)
        for key, prob in expected.items()
    )
    assert estimates == pytest.approx(probs, rel=0.12)


def test_oversized_sample_returns_every_segmentation_once(spark, small_model):
    rows = random_rows(200, 7)
    tokenizer = SentencePieceProcessor(small_model)
    samples = defaultdict(list)
    for row in segmentations.sample_segmentations(
        table(spark, rows), 200, 40.0, model_path=small_model
    ).collect():
        samples[row.doc_id].append(row)
    for doc_id, text in rows:
        best_ids = tokenizer.encode(text)
        assert best_ids in [row.ids for row in samples[doc_id]] and {
            row.log_inclusion for row in samples[doc_id]
        } == {0}
        assert np.logaddexp.reduce(
            [row.log_probability for row in samples[doc_id]]
        ) == pytest.approx(0, abs=1e-9)
        assert all(
            row.round_trip == (tokenizer.decode(row.ids) == text or not text)
            for row in samples[doc_id]
        )
        if set(text) <= set("ab "):
            actual = sorted(
                tuple(map(tokenizer.id_to_piece, row.ids)) for row in samples[doc_id]
            )
            assert actual == sorted(all_segmentations(tokenizer.normalize(text)))


def test_document_samples_round_trip_and_are_independent_of_partitioning(
    spark, public, documents
):
    def collect_samples(n_partitions, seed):
        samples_df = segmentations.sample_segmentations(
            table(spark, documents, n_partitions), 2, 0.001, seed
        )
        return Counter(
            (
                row["doc_id"],
                tuple(row["ids"]),
                row["round_trip"],
                row["sample"],
                row["log_inclusion"],
            )
            for row in samples_df.toArrow().to_pylist()
        )

    baseline = collect_samples(1, 0)
    decoded = Counter(
        (doc_id, public.decode(list(ids)) if ids else "", round_trip)
        for doc_id, ids, round_trip, *_ in baseline.elements()
    )
    assert decoded == Counter(
        (doc_id, text or "", True)
        for doc_id, text in documents
        for _ in range(2 if text else 1)
    )
    assert len({row[:2] for row in baseline}) == len(baseline)
    assert baseline == collect_samples(5, 0) != collect_samples(2, 1)


def test_decoding_matches_tokenizer(spark, public):
    rng = random.Random(0)
    id_lists = [
        rng.choices(
            [0, 1, 2, 35, 198, 172, 259, 28705, 261, 262, 20000, 31999], k=i % 6
        )
        for i in range(1500)
    ]
    invalid_id_lists = [None, [261, None], [-1], [32000]]
    ids_df = runtime.create_small_dataframe(
        spark, list(enumerate(id_lists + invalid_id_lists)), "at int, ids array<int>"
    )
    texts = [
        row[0]
        for row in ids_df.orderBy("at")
        .select(segmentations.decode(spark, F.col("ids")))
        .collect()
    ]
    assert texts == [public.decode(ids) if ids else "" for ids in id_lists] + [None] * 4


def test_handles_empty_input_and_null_text(spark):
    assert token_counts.count_tokens(table(spark, [])).isEmpty()
    assert segmentations.sample_segmentations(table(spark, []), 2, 1.0).isEmpty()
    assert token_counts.count_tokens(table(spark, [(1, None)])).collect() == [(1, 0, 0)]
    assert segmentations.sample_segmentations(
        table(spark, [(1, None)]), 2, 1.0
    ).collect() == [(1, 1, [], 0, 0, True)]
