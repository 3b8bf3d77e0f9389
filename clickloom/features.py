"""Feature declarations: which columns a model reads, and how each is encoded as a model input."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import KW_ONLY, asdict, dataclass
from typing import Any

from clickloom.functions import scalars, sequences, sql, vectors

COMBINERS = ("sum", "mean", "max", None)
# Keeps the mean of an empty list at 0 instead of null.
MEAN_EPSILON = 1e-8
# Sentinel returned by max pooling over an empty list.
EMPTY_MAX_VALUE = -1e9


@dataclass(frozen=True)
class Embedded:
    """Base class for single- and multi-valued categorical features.

    Attributes:
        name: The input column.
        dim: The embedding dimension; ``"auto"`` derives it from ``size``.
        table: The embedding table, by default ``name``. Features with the same table share embeddings.
        size: The number of ids or hash buckets. If unset, each distinct value is its own category.
        hashed: Whether values are hashed into ``size`` buckets.
        missing: The token that replaces null; with ``None``, null maps to a zero vector.
        group: The field group, for models that cross features by group.
        trainable: Whether the embedding is updated during training.
        linear: Whether the feature is used in the linear term.
        deep: Whether the feature is used in interactions and networks.
    """

    name: str
    dim: int | str = 4
    _: KW_ONLY
    table: str = ""
    size: int | None = None
    hashed: bool = False
    missing: str | None = scalars.MISSING_TOKEN
    group: str = "default"
    trainable: bool = True
    linear: bool = True
    deep: bool = True

    def __post_init__(self):
        if self.size is None and (self.hashed or self.dim == "auto"):
            raise ValueError(f"feature {self.name} needs a size")
        if self.dim == "auto":
            object.__setattr__(self, "dim", 6 * math.isqrt(math.isqrt(self.size)))
        object.__setattr__(self, "table", self.table or self.name)

    def _token(self, value: str, keep_padding: bool) -> str:
        token = scalars.token(value, self.missing)
        if not self.hashed:
            return token
        return f"if({token} IS NULL, NULL, string({scalars.hash_bucket(token, self.size, keep_padding)}))"


@dataclass(frozen=True)
class Category(Embedded):
    """A categorical feature with one value per row."""


@dataclass(frozen=True, kw_only=True)
class CategoryList(Embedded):
    """A categorical feature with a list of values per row.

    Attributes:
        combiner: How the embeddings are pooled into one field; ``None`` leaves pooling to the model.
        maxlen: The padded length that validation expects. Models accept lists of any length.
        length: A column with the number of valid positions. If unset, positions are masked by id.
        padding: The value that marks a padded position when ``length`` is unset.
        masked_by: Parallel list columns whose padding also masks this feature.
        weights: A column with one weight per position.
        normalize: Whether the weights are softmax-normalized over the valid positions.
    """

    combiner: str | None = "mean"
    maxlen: int | None = None
    length: str | None = None
    padding: str | None = scalars.PADDING_TOKEN
    masked_by: tuple[str, ...] = ()
    weights: str | None = None
    normalize: bool = True

    def __post_init__(self):
        super().__post_init__()
        if self.combiner not in COMBINERS:
            raise ValueError(f"the combiner of {self.name} must be one of {COMBINERS}")
        object.__setattr__(self, "masked_by", tuple(self.masked_by))

    def _tokens(self, values: str) -> str:
        if self.hashed or self.missing is not None:
            return f"transform({values}, _id -> {self._token('_id', True)})"
        return f"cast({values} AS array<string>)"

    def _used(self, values: str) -> str:
        """Filter ``values``, an array aligned with this feature, to the unmasked positions."""
        if self.length:
            return sequences.valid_slots(values, sql.name(self.length))
        if self.padding is None:
            return f"coalesce({values}, array())"
        is_valid = " AND ".join(
            f"string(get({sql.name(column)}, _slot)) != {sql.text(self.padding)}"
            for column in dict.fromkeys((self.name, *self.masked_by))
        )
        return f"coalesce(filter({values}, (_entry, _slot) -> {is_valid}), array())"


@dataclass(frozen=True)
class Dense:
    """A numeric feature: a scalar or, when ``width`` is above 1, a vector of exactly that length.

    A missing scalar is filled with 0, and an incomplete vector is replaced with zeros.

    Attributes:
        range: The minimum and maximum that are scaled to 0 and 1.
        transform: A SQL expression applied last, with ``{x}`` as the placeholder for each value.
    """

    name: str
    width: int = 1
    _: KW_ONLY
    range: tuple[float, float] | None = None
    transform: str | None = None
    linear: bool = True
    deep: bool = True

    def __post_init__(self):
        if self.range is not None:
            object.__setattr__(self, "range", tuple(self.range))

    def _number(self, value: str) -> str:
        expr = scalars.finite_or(value)
        if self.range:
            expr = scalars.min_max_scale(expr, *self.range)
        return f"double({self.transform.format(x=expr)})" if self.transform else expr


Feature = Category | CategoryList | Dense
_FEATURE_TYPES = {
    feature_type.__name__: feature_type
    for feature_type in (Category, CategoryList, Dense)
}


def declare(features: Iterable[Feature]) -> tuple[Feature, ...]:
    """Deduplicate features, preserving order; raise on unknown types or conflicting declarations."""
    by_name: dict[str, Feature] = {}
    table_specs: dict[str, tuple] = {}
    for feature in features:
        if not isinstance(feature, Feature):
            raise TypeError(f"unknown kind of feature: {type(feature).__name__}")
        if by_name.setdefault(feature.name, feature) != feature:
            raise ValueError(f"feature {feature.name} is declared in two ways")
        if isinstance(feature, Embedded):
            spec = (feature.size, feature.dim, feature.hashed, feature.trainable)
            if table_specs.setdefault(feature.table, spec) != spec:
                raise ValueError(
                    f"features that share the embedding {feature.table} declare it with conflicting sizes"
                )
    return tuple(by_name.values())


def filter_by_type(features: Sequence[Feature], kind: type) -> list:
    """Return the features of the given type, preserving order."""
    return [feature for feature in features if isinstance(feature, kind)]


def get_field_features(features: Sequence[Feature]) -> list[Embedded]:
    """Return the features that produce one embedding per row: categories, then pooled lists."""
    return [
        *filter_by_type(features, Category),
        *(
            feature
            for feature in filter_by_type(features, CategoryList)
            if feature.combiner
        ),
    ]


def get_table_dims(features: Sequence[Feature]) -> dict[str, int]:
    """Return the embedding dimension of every table that the features use."""
    return {
        feature.table: feature.dim for feature in filter_by_type(features, Embedded)
    }


def input_name(feature: Feature) -> str:
    """Return the name of the encoded column that holds a feature's tokens or numeric values."""
    return f"input_{feature.name}"


def weights_column_name(feature: CategoryList) -> str:
    """Return the name of the encoded column that holds the weights of a list's valid positions."""
    return f"weights_{feature.name}"


def build_input_expressions(features: Sequence[Feature]) -> dict[str, str]:
    """Build named row-level expressions that impute, hash, mask and scale the feature columns."""
    # A table used by a list feature reserves bucket 0 for padding, for every feature that shares it.
    padded_tables = {
        feature.table for feature in filter_by_type(features, CategoryList)
    }
    inputs = {}
    for feature in features:
        column = sql.name(feature.name)
        if isinstance(feature, Category):
            inputs[input_name(feature)] = feature._token(
                column, feature.table in padded_tables
            )
        elif isinstance(feature, CategoryList):
            inputs[input_name(feature)] = feature._tokens(feature._used(column))
            if feature.weights:
                weight = scalars.finite_or(f"get({sql.name(feature.weights)}, _slot)")
                inputs[weights_column_name(feature)] = feature._used(
                    f"transform({column}, (_id, _slot) -> {weight})"
                )
        elif feature.width == 1:
            inputs[input_name(feature)] = feature._number(column)
        else:
            vector = vectors.coalesce_zeros(
                f"if({vectors.is_valid_vector(column, feature.width)}, {column}, NULL)",
                feature.width,
            )
            inputs[input_name(feature)] = (
                f"transform({vector}, _x -> {feature._number('_x')})"
            )
    return inputs


def to_json(feature: Feature) -> dict[str, Any]:
    """Serialize a feature to a JSON-compatible dict, to be saved with a model."""
    return {"kind": type(feature).__name__, **asdict(feature)}


def from_json(data: dict[str, Any]) -> Feature:
    """Deserialize a feature from the output of ``to_json``."""
    fields = dict(data)
    return _FEATURE_TYPES[fields.pop("kind")](**fields)
