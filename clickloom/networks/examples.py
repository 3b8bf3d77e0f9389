"""Convert Arrow batches of examples and embeddings to model input arrays, and arrays back to Arrow."""

from __future__ import annotations

import copy
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from clickloom.features import (
    Category,
    CategoryList,
    Dense,
    Feature,
    input_name,
    filter_by_type,
    get_table_dims,
    weights_column_name,
)
from clickloom.networks.inputs import Inputs, PaddedSequence

# Score examples in chunks to keep intermediate arrays small.
_CHUNK_EXAMPLES = 256
_CHUNK_SLOTS = 8192


def row_width(features: Sequence[Feature]) -> int:
    """Return the maximum stored row width: one linear weight plus the largest embedding dimension."""
    return 1 + max(get_table_dims(features).values(), default=0)


def to_arrow_lists(values: np.ndarray, mask: np.ndarray | None = None) -> pa.Array:
    """Convert an array to an Arrow column with one list level per extra axis. ``mask`` filters the second axis."""
    if values.ndim == 1:
        return pa.array(values)
    sizes = np.full(len(values), values.shape[1]) if mask is None else mask.sum(1)
    entries = (
        values.reshape(sizes.sum(), *values.shape[2:]) if mask is None else values[mask]
    )
    return pa.ListArray.from_arrays(
        np.append(0, sizes.cumsum()).astype(np.int32), to_arrow_lists(entries)
    )


def _pad_rows(values: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
    """Split flat ``values`` into rows of the given ``sizes``, pad them to ``width`` and prepend a zero row."""
    matrix = np.zeros((1 + len(sizes), width))
    matrix[1:][np.arange(width) < sizes[:, None]] = values
    return matrix


class LocalEmbeddings:
    """Embedding rows local to one task. Position -1 marks a missing token.

    Tokens remain Arrow strings and only the queried ones are put in a hash table, so a broadcast copy
    needs no index in each Python worker. Pass that copy as ``beside`` to extend it with other tables.
    """

    def __init__(self, table: pa.Table, beside: LocalEmbeddings | None = None):
        self._own, self._beside = table, beside
        if beside is not None:
            table = pa.concat_tables(
                [
                    beside.table,
                    table.select(beside.table.column_names).cast(beside.table.schema),
                ]
            )
        self.table = table

    @cached_property
    def _tables(self) -> dict[str, tuple[pa.ChunkedArray, np.ndarray]]:
        names = self._own["table_name"].combine_chunks().dictionary_encode()
        codes = names.indices.to_numpy()
        rows_by_table = {
            name: np.flatnonzero(codes == code)
            for code, name in enumerate(names.dictionary.to_pylist())
        }
        row_offset = len(self.table) - len(self._own)
        own_tables = {
            name: (self._own["token"].take(rows), row_offset + rows)
            for name, rows in rows_by_table.items()
        }
        return own_tables if self._beside is None else self._beside._tables | own_tables

    def find(self, table_name: str, tokens: pa.Array) -> np.ndarray:
        """Return each token's row position, or -1 if it is missing."""
        if table_name not in self._tables:
            return np.full(len(tokens), -1)
        table_tokens, positions = self._tables[table_name]
        encoded_tokens = tokens.dictionary_encode(null_encoding="encode")
        query_indices = pc.index_in(table_tokens, encoded_tokens.dictionary)
        token_positions = np.full(len(encoded_tokens.dictionary), -1)
        token_positions[query_indices.drop_null().to_numpy()] = positions[
            query_indices.is_valid().to_numpy()
        ]
        return token_positions[encoded_tokens.indices.to_numpy()]

    def matrix(self, width: int, positions: np.ndarray) -> np.ndarray:
        """Return a zero row followed by the ``weights`` at ``positions``, all padded to ``width``."""
        weights = self.table["weights"].take(positions)
        return _pad_rows(
            pc.list_flatten(weights).to_numpy(),
            pc.list_value_length(weights).to_numpy(),
            width,
        )


class EncodedExamples:
    """Examples encoded as arrays, with token ids assigned from 1 in the order of the ``used`` embedding rows.

    Id 0 is reserved for padding and missing tokens. ``ids`` holds a leading 0, the category ids in row-major
    order, then the entries of each list feature. ``stored`` holds the embedding row for each id. If ``vectors``
    contains only keys, ``with_weights`` supplies ``stored`` later, so every training step can reuse the ids.
    """

    def __init__(
        self, rows: pa.Table, features: Sequence[Feature], vectors: LocalEmbeddings
    ):
        self.features, self.size = features, rows.num_rows
        columns = {
            feature.name: rows[input_name(feature)].combine_chunks()
            for feature in features
        }
        category_positions = [
            vectors.find(feature.table, columns[feature.name])
            for feature in filter_by_type(features, Category)
        ]
        self._fields = len(category_positions)
        token_positions = [[-1], np.array(category_positions, np.int64).T.ravel()]

        self._lists = {}
        self.longest = np.ones(self.size, np.int64)
        for feature in filter_by_type(features, CategoryList):
            sizes = columns[feature.name].value_lengths().to_numpy()
            weights = (
                np.append(pc.list_flatten(rows[weights_column_name(feature)]), 0.0)
                if feature.weights
                else None
            )
            self._lists[feature.name] = (
                sum(map(len, token_positions)),
                sizes.cumsum() - sizes,
                sizes,
                weights,
            )
            token_positions.append(
                vectors.find(feature.table, columns[feature.name].flatten())
            )
            self.longest = np.maximum(self.longest, sizes)
        ids, unique_positions = pd.factorize(np.concatenate(token_positions))
        self.ids = ids.astype(np.min_scalar_type(len(unique_positions)))
        self.used = unique_positions[1:]
        has_weights = "weights" in vectors.table.column_names
        self.stored = (
            vectors.matrix(row_width(features), self.used) if has_weights else None
        )

        dense_values = [
            np.reshape(
                (
                    columns[feature.name].flatten()
                    if feature.width > 1
                    else columns[feature.name]
                ),
                (self.size, -1),
            )
            for feature in filter_by_type(features, Dense)
        ]
        self.numbers = np.hstack([np.empty((self.size, 0)), *dense_values])

    def with_weights(self, values: np.ndarray, sizes: np.ndarray) -> EncodedExamples:
        """Return a shallow copy with embedding rows built from flat ``values`` and per-row ``sizes``."""
        examples = copy.copy(self)
        examples.stored = _pad_rows(values, sizes, row_width(self.features)).take(
            np.append(0, self.used + 1), 0
        )
        return examples

    def inputs(self, indices: np.ndarray) -> tuple[Inputs, list[np.ndarray]]:
        """Return model inputs for the examples at ``indices``, plus their category ids and each list feature's ids."""
        ids = [self.ids[1 + indices[:, None] * self._fields + np.arange(self._fields)]]
        positions = np.arange(self.longest[indices].max())
        sequences = {}
        for name, (base_offset, starts, sizes, weights) in self._lists.items():
            mask = positions < sizes[indices, None]
            flat_indices = starts[indices, None] + positions
            ids.append(self.ids[(base_offset + flat_indices) * mask])
            sequence_weights = None if weights is None else weights[flat_indices * mask]
            sequences[name] = PaddedSequence(
                self.stored.take(ids[-1], 0), mask, sequence_weights
            )
        return (
            Inputs(
                self.features,
                self.stored.take(ids[0], 0),
                sequences,
                self.numbers.take(indices, 0),
            ),
            ids,
        )


def chunks(
    examples: EncodedExamples, max_slots: int = _CHUNK_SLOTS
) -> Iterator[np.ndarray]:
    """Yield example indices in chunks of up to ``max_slots`` padded entries, grouped by length to reduce padding."""
    order = np.argsort(examples.longest, kind="stable")
    while len(order):
        lengths = examples.longest[order[:_CHUNK_EXAMPLES]]
        chunk_size = max(
            int((lengths * np.arange(1, len(lengths) + 1) <= max_slots).sum()), 1
        )
        yield order[:chunk_size]
        order = order[chunk_size:]
