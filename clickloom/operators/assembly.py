"""Assemble a DataFrame's declared features into vector columns or a flat model input vector."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from clickloom import features as declarations
from clickloom import runtime
from clickloom.features import (
    EMPTY_MAX_VALUE,
    MEAN_EPSILON,
    Category,
    CategoryList,
    Dense,
    Feature,
    input_name,
    filter_by_type,
)
from clickloom.functions import sql
from clickloom.operators import scoring
from clickloom.operators.lookup import NamedTables


def with_fields(
    df: DataFrame,
    keep: Sequence[str],
    features: Sequence[Feature],
    embedding_tables: NamedTables,
) -> DataFrame:
    """Return the ``keep`` columns and an ``input_<feature>`` column per categorical, pooled list and dense feature.

    The first ``keep`` column is the row key. A category maps to its vector in ``embedding_tables``
    (the linear weight followed by the embedding), or to zeros if there is no match. The vectors of a
    list are pooled element-wise.
    """
    features = declarations.declare(features)
    fields = declarations.get_field_features(features)
    dense_features = filter_by_type(features, Dense)
    if not fields and not dense_features:
        raise ValueError("the declaration has no features that give a vector")

    def build_lookups(feature_type: type) -> dict[str, tuple[str, str]]:
        return {
            f"_found_{field.name}": (field.table, sql.name(input_name(field)))
            for field in filter_by_type(fields, feature_type)
        }

    # Lists are aggregated by row key. Repartition by it first to shuffle ids instead of one vector per element.
    if filter_by_type(fields, CategoryList):
        df = df.repartition(
            min(runtime.scan_partition_count(df), runtime.partition_count_for(df)),
            sql.name(keep[0]),
        )
    joined_df = embedding_tables.find(
        scoring.encode(df, features, keep),
        keep[0],
        build_lookups(Category),
        build_lookups(CategoryList),
    )
    return joined_df.selectExpr(
        *map(sql.name, keep),
        *(
            f"{_field_vector(field)} AS {sql.name(input_name(field))}"
            for field in fields
        ),
        *(sql.name(input_name(feature)) for feature in dense_features),
    )


def assemble_features(
    df: DataFrame,
    keep: Sequence[str],
    features: Sequence[Feature],
    embedding_tables: NamedTables,
) -> DataFrame:
    """Return the ``keep`` columns and a ``features`` vector: category embeddings, pooled lists, then dense values."""
    features = declarations.declare(features)
    vector_exprs = [
        embedding_of(field) for field in declarations.get_field_features(features)
    ]
    for feature in filter_by_type(features, Dense):
        dense_column = sql.name(input_name(feature))
        vector_exprs.append(
            dense_column if feature.width > 1 else f"array({dense_column})"
        )
    fields_df = with_fields(df, keep, features, embedding_tables)
    return fields_df.selectExpr(
        *map(sql.name, keep), f"concat({', '.join(vector_exprs)}) AS features"
    )


def embedding_of(field: Category | CategoryList) -> str:
    """Return a SQL expression for a field's embedding in the output of ``with_fields``."""
    return f"slice({sql.name(input_name(field))}, 2, {field.dim})"


def linear_term(fields: Sequence[Category | CategoryList]) -> str:
    """Return a SQL expression that sums the linear weights of ``fields`` in the output of ``with_fields``."""
    return sql.total(f"{sql.name(input_name(field))}[0]" for field in fields)


def pairwise_term(fields: Sequence[Category | CategoryList]) -> str:
    """Return a SQL expression that sums the pairwise dot products of ``fields`` in the output of ``with_fields``.

    Pairs are summed explicitly so that the sentinel for an empty max-pooled list does not cause
    catastrophic cancellation of the other terms.
    """
    columns = [sql.name(input_name(field)) for field in fields]
    components = range(1, fields[0].dim + 1)
    return sql.total(
        sql.total(f"{a}[{k}] * {b}[{k}]" for k in components)
        for a, b in combinations(columns, 2)
    )


def _field_vector(field: Category | CategoryList) -> str:
    lookup_column = sql.name(f"_found_{field.name}")
    zeros = f"array_repeat(0D, {1 + field.dim})"
    if isinstance(field, Category):
        return f"coalesce(cast({lookup_column} AS array<double>), {zeros})"

    weights = f"array_repeat(1D, size({lookup_column}))"
    divisor = "1D"
    if field.weights:
        weights = sql.name(declarations.weights_column_name(field))
        if field.normalize:
            max_weight = f"array_repeat(array_max({weights}), size({weights}))"
            weights = (
                f"zip_with({weights}, {max_weight}, (_w, _peak) -> exp(_w - _peak))"
            )
            divisor = f"greatest(aggregate({weights}, 0D, (_sum, _w) -> _sum + _w), 1D)"
    if field.combiner == "mean":
        divisor = f"{divisor} * (size({lookup_column}) + {sql.number(MEAN_EPSILON)})"
    empty_value, combine_expr = (
        (EMPTY_MAX_VALUE, "greatest(_a, _b)")
        if field.combiner == "max"
        else (0, "coalesce(_a, 0D) + _b")
    )
    weighted_vectors = f"zip_with({lookup_column}, {weights}, (_row, _w) -> transform(coalesce(_row, {zeros}), _x -> _x * _w))"
    merge_expr = f"(_all, _row) -> zip_with(_all, _row, (_a, _b) -> {combine_expr})"
    pooled = (
        f"aggregate({weighted_vectors}, cast(array() AS array<double>), {merge_expr})"
    )
    divisors = f"array_repeat({divisor}, {1 + field.dim})"
    return f"zip_with({pooled}, {divisors}, (_x, _divisor) -> coalesce(_x / _divisor, {sql.number(empty_value)}))"
