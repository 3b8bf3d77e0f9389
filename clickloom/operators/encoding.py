"""Dictionary encoding of categorical values as consecutive ids.

All features share one long-format table ``(feature, token, token_id)``. Regardless of the number of
features, fitting takes one aggregation and one range sort, and encoding shuffles the rows at most once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType

from clickloom import runtime
from clickloom.functions import sql
from clickloom.operators.fields import columns_of_type, stack, token_expression
from clickloom.operators.lookup import NamedTables
from clickloom.operators.ordering import number_rows


def count_distinct_tokens(
    tokens_df: DataFrame, features: Sequence[str], relative_error: float | None = None
) -> DataFrame:
    """Count the distinct tokens per feature in ``(feature, token)`` rows, returning ``(feature, size)``.

    If ``relative_error`` is set, the count is approximate with that standard error and shuffles one
    fixed-size sketch per task and feature instead of the values.
    """
    if relative_error is None:
        tokens_df = tokens_df.distinct()
        count_expr = F.count("token")
    else:
        count_expr = F.approx_count_distinct("token", relative_error)
    placeholder_df = tokens_df.sparkSession.sql(
        f"SELECT explode({sql.array(map(sql.text, features))}), NULL"
    )
    return (
        tokens_df.union(placeholder_df).groupBy("feature").agg(count_expr.alias("size"))
    )


@dataclass(frozen=True)
class TokenDictionary:
    """A token-to-id mapping with one ``(feature, token, token_id)`` row per feature and token."""

    entries: DataFrame

    @cached_property
    def _tables(self) -> NamedTables:
        return NamedTables(self.entries.select("feature", "token", "token_id"))

    def encode_columns(
        self,
        df: DataFrame,
        row_key: str,
        output_columns: Mapping[str, str],
        default: int = 0,
    ) -> DataFrame:
        """Add an id column for each ``feature column: output name`` entry in ``output_columns``."""
        lookups = {
            output: (column, token_expression(df, column))
            for column, output in output_columns.items()
        }
        return self._tables.find(df, row_key, lookups, {}).fillna(
            default, list(lookups)
        )

    def encode(
        self,
        df: DataFrame,
        row_key: str,
        columns: Sequence[str],
        list_column: str | None = None,
        default: int = 0,
    ) -> DataFrame:
        """Replace ``columns`` with a ``sparse_ids`` array, and the tokens in ``list_column`` with their ids.

        Out-of-vocabulary tokens map to ``default``.
        """
        scalar_lookups = {
            f"_id{index}": (column, token_expression(df, column))
            for index, column in enumerate(columns)
        }
        joined_df = self._tables.find(
            df,
            row_key,
            scalar_lookups,
            {"_ids": (list_column, sql.name(list_column))} if list_column else {},
        )
        return joined_df.selectExpr(
            *(
                sql.name(column)
                for column in df.columns
                if column not in (*columns, list_column)
            ),
            f"{sql.array(f'coalesce({name}, {default})' for name in scalar_lookups)} AS sparse_ids",
            *(
                [
                    f"transform(_ids, _id -> coalesce(_id, {default})) AS {sql.name(list_column)}"
                ]
                if list_column
                else []
            ),
        )


@dataclass(frozen=True)
class Encoders:
    """Preprocessing that builds a model's feature columns from raw rows. Saved with the model.

    Attributes:
        derived: Columns to add or replace, as SQL expressions over the raw columns.
        coded: Maps each column encoded with ``vocabulary`` to the name of its id column.
        vocabulary: The entries of a ``TokenDictionary``.
    """

    derived: Mapping[str, str] = field(default_factory=dict)
    coded: Mapping[str, str] = field(default_factory=dict)
    vocabulary: DataFrame | None = None

    def apply(self, df: DataFrame, row_key: str) -> DataFrame:
        """Add the derived and dictionary-encoded columns to ``df``."""
        if self.derived:
            df = df.withColumns(
                {name: F.expr(expr) for name, expr in self.derived.items()}
            )
        return (
            TokenDictionary(self.vocabulary).encode_columns(df, row_key, self.coded)
            if self.coded
            else df
        )


def fit_sorted(
    tokens_df: DataFrame, source_df: DataFrame
) -> tuple[TokenDictionary, dict[str, int]]:
    """Assign ids from 0 to each feature's distinct tokens, and return the dictionary and vocabulary sizes.

    ``tokens_df`` holds ``(feature, token)`` rows. Features that are numeric columns of ``source_df``
    are sorted numerically, and all others by code point.
    """
    numeric_sort_exprs = (
        f"if({sql.is_in('feature', columns_of_type(source_df, data_type))}, try_cast(token AS {sql_type}), NULL) AS _{sql_type}"
        for data_type, sql_type in (
            (IntegralType, "bigint"),
            (FractionalType, "double"),
        )
    )
    distinct_df = tokens_df.distinct().selectExpr(
        "feature", "token", *numeric_sort_exprs
    )
    numbered = number_rows(
        distinct_df, ["_bigint", "_double", "token"], "token_id", per="feature"
    )
    return (
        TokenDictionary(numbered.rows.select("feature", "token", "token_id")),
        numbered.sizes,
    )


def fit_first_seen(
    occurrences_df: DataFrame, max_ids: Mapping[str, int] | None = None
) -> TokenDictionary:
    """Assign token ids in order of first occurrence, reserving id 0 for padding.

    ``occurrences_df`` holds ``(feature, token, seen)`` rows. Ties are broken by token, and tokens whose
    ``seen`` is always null sort last. Each feature's ids start after its entry in ``max_ids``.
    """
    first_seen_df = occurrences_df.groupBy("feature", "token").agg(
        F.expr("min(seen) IS NULL AS undated"), F.expr("min(seen) AS seen")
    )
    numbered = number_rows(
        first_seen_df, ["undated", "seen", "token"], "place", per="feature"
    )
    max_id_expr = f"coalesce({sql.nested_literal(dict(max_ids or {}), 'map<string, bigint>')}[feature], 0)"
    return TokenDictionary(
        numbered.rows.selectExpr(
            "feature", "token", f"{max_id_expr} + 1 + place AS token_id"
        )
    )


def fit_list(df: DataFrame, list_column: str, order_column: str) -> TokenDictionary:
    """Assign ids from 1 to the tokens in ``list_column``, ordered by ``order_column`` and then list position."""
    exploded_df = df.selectExpr(
        sql.name(order_column), f"posexplode({sql.name(list_column)}) AS (slot, token)"
    )
    return fit_first_seen(
        exploded_df.selectExpr(
            f"{sql.text(list_column)} AS feature",
            "token",
            f"struct({sql.name(order_column)}, slot) AS seen",
        )
    )


def extend_dictionary(existing_df: DataFrame, occurrences_df: DataFrame) -> DataFrame:
    """Return the existing entries unchanged, plus entries for unseen tokens flagged with ``is_new``."""
    max_ids = dict(existing_df.groupBy("feature").max("token_id").collect())
    # Aggregate to one row per token first to avoid skew in the anti join.
    first_seen_df = occurrences_df.groupBy("feature", "token").agg(
        F.min("seen").alias("seen")
    )
    new_tokens = fit_first_seen(
        first_seen_df.join(existing_df, ["feature", "token"], "left_anti"), max_ids
    )
    return existing_df.selectExpr(
        "feature", "token", "token_id", "false AS is_new"
    ).union(new_tokens.entries.selectExpr("*", "true AS is_new"))


@dataclass(frozen=True)
class OneHotResult:
    """Encoded rows with sparse ``indices`` and ``amounts``, the token-to-index mapping, and the vector size."""

    rows: DataFrame
    positions: DataFrame
    size: int


def one_hot_encode(
    df: DataFrame, row_key: str, columns: Sequence[str], list_column: str | None = None
) -> OneHotResult:
    """One-hot encode ``columns`` into consecutive index ranges of a sparse vector for a linear model.

    ``list_column`` takes the last range, which holds each token's relative frequency in the row's list.
    """
    tokens_df = stack(df, columns)
    if list_column:
        tokens_df = tokens_df.union(
            df.selectExpr(sql.text(list_column), f"explode({sql.name(list_column)})")
        )
    dictionary, vocabulary_sizes = fit_sorted(tokens_df, df)

    offsets, vector_size = {}, 0
    for feature in [*columns, list_column] if list_column else columns:
        offsets[feature], vector_size = vector_size, vector_size + vocabulary_sizes.get(
            feature, 0
        )
    offset_expr = f"{sql.nested_literal(offsets, 'map<string, bigint>')}[feature]"
    positions_df = dictionary.entries.selectExpr(
        "feature", "token", f"token_id + {offset_expr} AS token_id"
    )

    encoded_df = TokenDictionary(positions_df).encode(
        runtime.spread(df, row_key), row_key, columns, list_column
    )
    indices = "sparse_ids"
    values = f"array_repeat(1D, {len(columns)})"
    if list_column:
        ids = sql.name(list_column)
        distinct_ids = f"sort_array(array_distinct({ids}))"
        indices = f"concat({indices}, {distinct_ids})"
        values = f"concat({values}, transform({distinct_ids}, _id -> size(filter({ids}, _x -> _x = _id)) / size({ids})))"
    columns_to_drop = sql.names(
        ["sparse_ids", list_column] if list_column else ["sparse_ids"]
    )
    sparse_df = encoded_df.selectExpr(
        f"* EXCEPT ({columns_to_drop})", f"{indices} AS indices", f"{values} AS amounts"
    )
    return OneHotResult(sparse_df, positions_df, vector_size)
