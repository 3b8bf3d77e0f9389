"""Validate encoded samples against their feature declarations."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from clickloom.features import Category, CategoryList, Dense, Embedded, Feature, declare
from clickloom.functions import scalars, sql, vectors


def _is_valid_id(value: str, feature: Embedded) -> str:
    if feature.hashed:
        return f"{value} IS NOT NULL"
    upper_bound_clause = (
        "" if feature.size is None else f" AND {value} < {feature.size}"
    )
    return f"coalesce({value} >= 0{upper_bound_clause}, false)"


def _column_rules(feature: Feature) -> Iterator[tuple[str, str, str]]:
    """Yield the name, data type and validation condition of each column that a feature reads."""
    column = sql.name(feature.name)
    if isinstance(feature, Dense):
        if feature.width == 1:
            yield feature.name, "double", scalars.is_finite(column)
        else:
            yield feature.name, "array<double>", vectors.is_valid_vector(
                column, feature.width
            )
        return
    id_type = "string" if feature.hashed else "bigint"
    if isinstance(feature, Category):
        yield feature.name, id_type, _is_valid_id(column, feature)
    elif isinstance(feature, CategoryList):
        if feature.maxlen is None:
            raise ValueError(f"list {feature.name} needs a maxlen to be validated")
        is_valid = f"array_size({column}) = {feature.maxlen} AND forall({column}, _id -> {_is_valid_id('_id', feature)})"
        yield feature.name, f"array<{id_type}>", is_valid
        if feature.weights:
            yield feature.weights, "array<float>", vectors.is_valid_vector(
                sql.name(feature.weights), feature.maxlen
            )
        if feature.length:
            yield feature.length, "int", f"{sql.name(feature.length)} BETWEEN 0 AND {feature.maxlen}"


def validate(samples: DataFrame, key: str, features: Sequence[Feature]) -> DataFrame:
    """Return the key, the declared columns cast and in order, and ``failed``, the names of invalid columns."""
    rules: dict[str, tuple[str, str]] = {}
    for feature in declare(features):
        for column, data_type, condition in _column_rules(feature):
            rules.setdefault(column, (data_type, condition))
    # Move length columns to the end, since several list features may share one.
    for feature in features:
        if isinstance(feature, CategoryList) and feature.length:
            rules[feature.length] = rules.pop(feature.length)

    typed_df = samples.selectExpr(
        sql.name(key),
        *(
            f"try_cast({sql.name(column)} AS {dtype}) AS {sql.name(column)}"
            for column, (dtype, _) in rules.items()
        ),
    )
    failures = sql.array(
        f"if({condition}, NULL, {sql.text(column)})"
        for column, (_, condition) in rules.items()
    )
    return typed_df.selectExpr("*", f"array_compact({failures}) AS failed")
