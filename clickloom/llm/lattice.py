"""A SentencePiece vocabulary interpreted as a unigram model, and the segmentation lattice of a batch of texts.

A piece's score in the model file is its log weight. For a unigram model this matches the tokenizer
exactly. A BPE model is interpreted the same way, with its ranks as weights: the ids are valid and
decode to the text, but the best path may differ from the segmentation that BPE merges produce.
"""

from __future__ import annotations

import os
from functools import cached_property, lru_cache
from itertools import chain
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from clickloom.llm import batches

_DEFAULT_MODEL = "piece_bpe_32k.model"
_SPACE_MARKER = "▁"
# The tokenizer scores an out-of-vocabulary character this far below the lowest piece score.
_UNKNOWN_PENALTY = 10.0


def broadcast_model(spark: SparkSession, model_path: str | None) -> Broadcast:
    """Broadcast a driver-local model file, by default the one in ``TOKENIZER_DIR``, to the executors."""
    path = (
        Path(model_path)
        if model_path
        else Path(os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL)
    )
    return spark.sparkContext.broadcast(path.read_bytes())


class Vocabulary:
    """A model's pieces and scores by id, with the space marker replaced by a space."""

    def __init__(self, model: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        ids = range(len(processor))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        self.pieces = {
            piece_id: processor.id_to_piece(piece_id).replace(_SPACE_MARKER, " ")
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        }
        self.unknown = processor.unk_id()
        self.lengths = np.array(
            [len(self.pieces.get(piece_id, "?")) for piece_id in ids], np.int32
        )
        self.scores = np.array([processor.get_score(piece_id) for piece_id in ids])
        self.scores[self.unknown] = (
            self.scores[list(self.pieces)].min() - _UNKNOWN_PENALTY
        )
        byte_ids = [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        self.byte_ids = (
            np.array(byte_ids, np.int32) if processor.is_byte(byte_ids[0]) else None
        )

    def normalize(self, text: bytes) -> bytes:
        """Apply the tokenizer's normalization, replacing space markers with spaces."""
        return (
            self.processor.normalize(text).replace(_SPACE_MARKER.encode(), b" ")
            if text
            else b""
        )

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Aho-Corasick automaton that yields the ids of all matching pieces, by end position and longest first."""
        automaton = ahocorasick.Automaton()
        for piece_id, piece in self.pieces.items():
            automaton.add_word(piece, piece_id)
        automaton.make_automaton()
        return automaton

    @cached_property
    def breaks(self) -> np.ndarray:
        """Mask of character boundaries that no piece spans, indexed by byte pair as ``second << 8 | first``."""
        breaks = np.ones((256, 256), bool)
        breaks[0x80:0xC0] = False
        for piece in map(str.encode, self.pieces.values()):
            for first, second in zip(piece, piece[1:]):
                breaks[second, first] = False
        return breaks.ravel()


@lru_cache(maxsize=2)
def vocabulary_of(model: bytes) -> Vocabulary:
    """Return the vocabulary of a serialized model, cached per process."""
    return Vocabulary(model)


class Lattice:
    """All possible segmentations of a batch of texts into pieces.

    Texts are split into *chunks*, roughly words, at boundaries that no piece can span. Each distinct
    chunk is matched once. Node 0 is the start of every chunk, and node n is the position after the nth
    character of the concatenated distinct chunks. The edges into node n are ``first[n]`` up to
    ``first[n + 1]``, longest first, matching the tokenizer's tie-breaking order; a character that is
    not itself in the vocabulary has the unknown piece as its last edge.
    """

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array):
        self.vocabulary = vocabulary
        self.texts = [vocabulary.normalize(text) for text in batches.encode_utf8(texts)]
        data = np.frombuffer(b"".join(self.texts), np.uint8)
        text_offsets = batches.sizes_to_offsets([len(text) for text in self.texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = vocabulary.breaks[
            data[1:].astype(np.uint16) << 8 | data[:-1]
        ]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = batches.unflatten_bytes(data, boundaries).dictionary_encode()

        distinct_data, offsets = batches.flatten_bytes(chunks.dictionary)
        character_starts = np.append(
            np.flatnonzero(distinct_data & 0xC0 != 0x80), len(distinct_data)
        )
        # Byte width of the character before each node.
        self.widths = np.diff(character_starts, prepend=0).astype(np.int8)
        offsets = np.searchsorted(character_starts, offsets).astype(np.int32)
        self._starts = offsets[:-1]
        self._sizes = np.diff(offsets)
        # The chunks of text t are chunk_offsets[t] up to chunk_offsets[t + 1].
        self.chunk_offsets = np.searchsorted(boundaries, text_offsets)
        self.chunk_ends = offsets[1:][chunks.indices.to_numpy()]
        self.chunk_sizes = self._sizes[chunks.indices.to_numpy()]
        self.nodes = int(offsets[-1]) + 1
        self._match(distinct_data.tobytes().decode())

    def _match(self, text: str) -> None:
        vocabulary = self.vocabulary
        matches = np.fromiter(
            chain.from_iterable(vocabulary.automaton.iter(text)), np.int32
        )
        end_nodes = matches[::2] + 1
        piece_ids = matches[1::2]
        depth = np.append(
            0, np.arange(1, self.nodes) - np.repeat(self._starts, self._sizes)
        ).astype(np.int32)
        within_chunk = vocabulary.lengths[piece_ids] <= depth[end_nodes]
        end_nodes = end_nodes[within_chunk]
        piece_ids = piece_ids[within_chunk]
        is_known_char = np.zeros(self.nodes, bool)
        is_known_char[end_nodes[vocabulary.lengths[piece_ids] == 1]] = True
        unknown_nodes = np.flatnonzero(~is_known_char)[1:].astype(np.int32)
        insert_indices = np.searchsorted(end_nodes, unknown_nodes, side="right")
        end_nodes, self.piece = np.insert(
            end_nodes, insert_indices, unknown_nodes
        ), np.insert(piece_ids, insert_indices, vocabulary.unknown)
        self.length = vocabulary.lengths[self.piece]
        self.source = np.where(
            self.length == depth[end_nodes], 0, end_nodes - self.length
        )
        self.target = end_nodes
        self.first = batches.sizes_to_offsets(
            np.bincount(end_nodes, minlength=self.nodes)
        )

    def levels(self):
        """Yield the nodes, their incoming edges and per-node edge offsets at each depth from the chunk start."""
        nodes, remaining = self._starts + 1, self._sizes
        while len(nodes):
            in_degree = self.first[nodes + 1] - self.first[nodes]
            yield nodes, batches.ranges(
                self.first[nodes], in_degree
            ), batches.sizes_to_offsets(in_degree)
            has_next = remaining > 1
            nodes = nodes[has_next] + 1
            remaining = remaining[has_next] - 1
