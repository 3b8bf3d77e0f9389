"""Model inputs for one batch, after embedding lookup."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from clickloom.features import (
    EMPTY_MAX_VALUE,
    MEAN_EPSILON,
    CategoryList,
    Dense,
    Feature,
    get_field_features,
    filter_by_type,
)
from clickloom.networks.arrays import Array, concat, softmax, span


@dataclass
class PaddedSequence:
    """A padded list feature with one ``[linear weight, *embedding]`` row per position."""

    rows: Array
    mask: Array
    weights: Array | None

    def shares(self, feature: CategoryList) -> Array:
        """Return the pooling weights, broadcastable to the shape of ``rows``."""
        mask = self.mask[..., None]
        pooling_weights = mask.astype(float)
        if self.weights is not None:
            pooling_weights *= (
                softmax(self.weights, self.mask) if feature.normalize else self.weights
            )[..., None]
        if feature.combiner == "max":
            max_indices = np.where(mask, self.rows * pooling_weights, -np.inf).argmax(
                1, keepdims=True
            )
            return pooling_weights * (np.arange(mask.shape[1])[:, None] == max_indices)
        return (
            pooling_weights / (mask.sum(1, keepdims=True) + MEAN_EPSILON)
            if feature.combiner == "mean"
            else pooling_weights
        )

    def pooled(self, feature: CategoryList) -> Array:
        """Pool each sequence into a single row, returning shape (batch_size, 1, width)."""
        pooled = (self.rows * self.shares(feature)).sum(1, keepdims=True)
        if feature.combiner == "max":
            pooled[~self.mask.any(1)] = EMPTY_MAX_VALUE
        return pooled


class Inputs:
    """The *fields* (categorical features, then pooled lists), unpooled lists and dense values of a batch.

    ``rows`` holds each field's ``[linear weight, *embedding]``. ``deep`` holds the indices of the fields
    used by interaction layers and deep networks.
    """

    def __init__(
        self,
        features: Sequence[Feature],
        categorical_rows: Array,
        sequences: dict[str, PaddedSequence],
        numbers: Array,
    ):
        self.declared = get_field_features(features)
        pooled = [
            sequences[field.name].pooled(field)
            for field in self.declared
            if field.name in sequences
        ]
        self.rows = concat([categorical_rows, *pooled], 1)
        self.deep = np.flatnonzero([field.deep for field in self.declared])
        self.is_linear = np.array([field.linear for field in self.declared], bool)
        self.lists = sequences
        self.numbers = numbers
        self.size = len(numbers)
        self.dims = {
            feature.name: feature.dim
            for feature in features
            if not isinstance(feature, Dense)
        }
        self._columns = [
            feature
            for feature in filter_by_type(features, Dense)
            for _ in range(feature.width)
        ]

    def linear_sum(self, factors: Array | None = None) -> Array:
        """Sum the weights of the linear fields. If given, ``factors`` scales those that are also deep fields."""
        weights = self.rows[:, :, 0] * self.is_linear
        if factors is not None:
            weights[:, self.deep] *= factors
        return weights.sum(1)

    @cached_property
    def linear_numbers(self) -> Array:
        """Dense feature values used by the linear term."""
        return self.numbers[
            :, [index for index, feature in enumerate(self._columns) if feature.linear]
        ]

    @cached_property
    def dense(self) -> Array:
        """Dense feature values used by the deep component."""
        return self.numbers[
            :, [index for index, feature in enumerate(self._columns) if feature.deep]
        ]

    @cached_property
    def fields(self) -> Array:
        """Deep field embeddings, with shape (batch_size, num_fields, dim)."""
        dims = {self.declared[index].dim for index in self.deep}
        if len(dims) != 1:
            raise ValueError(
                "this model needs categorical features, all with embeddings of one length"
            )
        return self.flat.reshape(self.size, len(self.deep), dims.pop())

    def places(self, names: Sequence[str] | None = None) -> Sequence[int]:
        """Return the indices of the named fields (default: deep fields) in an example's ``rows``."""
        field_names = [field.name for field in self.declared]
        return self.deep if names is None else list(map(field_names.index, names))

    def cells(self, names: Sequence[str] | None = None) -> Array:
        """Return the embedding indices of the named fields (default: deep fields) in an example's flattened ``rows``."""
        field_indices = np.array(self.places(names), int)
        offsets = np.arange(1, self.rows.shape[2])
        dims = np.array([self.declared[index].dim for index in field_indices])
        return (field_indices[:, None] * self.rows.shape[2] + offsets)[
            offsets <= dims[:, None]
        ]

    def vector(self, names: Sequence[str] | None = None) -> Array:
        """Concatenate the embeddings of the named fields. Their dimensions may differ."""
        return self.rows.reshape(self.size, -1).take(self.cells(names), 1)

    @cached_property
    def flat(self) -> Array:
        """Concatenated embeddings of the deep fields."""
        return self.vector()

    @cached_property
    def joined(self) -> Array:
        """The standard DNN input: deep field embeddings followed by dense values."""
        if not self.flat.shape[1] + self.dense.shape[1]:
            raise ValueError("the deep part of the model has no features")
        return concat([self.flat, self.dense])

    def members(self, groups: Sequence[str] | None = None) -> list[list[int]]:
        """Return each group's indices into ``fields``, in order of first appearance, optionally filtered to ``groups``."""
        indices_by_group: dict[str, list[int]] = {}
        for index, row_index in enumerate(self.deep):
            indices_by_group.setdefault(self.declared[row_index].group, []).append(
                index
            )
        return [
            indices
            for group, indices in indices_by_group.items()
            if groups is None or group in groups
        ]

    def groups(self, names: Sequence[str] | None = None) -> list[Array]:
        """Split ``fields`` into the groups returned by ``members``."""
        return [
            self.fields[:, span(field_indices)] for field_indices in self.members(names)
        ]

    def sequence(self, names: Sequence[str]) -> tuple[Array, Array]:
        """Return the embeddings of aligned sequences, concatenated per position, and the first sequence's mask."""
        embeddings = [
            self.lists[name].rows[:, :, 1 : 1 + self.dims[name]] for name in names
        ]
        return concat(embeddings), self.lists[names[0]].mask

    def column(self, name: str) -> Array:
        """Return the values of one dense feature, with shape (batch_size, width)."""
        return self.numbers[:, [feature.name == name for feature in self._columns]]
