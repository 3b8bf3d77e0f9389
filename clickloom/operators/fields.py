"""Unpivot categorical fields to one row per field for counting, lookups and aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import FractionalType

from clickloom.functions import scalars, sql
from clickloom.operators.lookup import Lookup, partition_by_block, aggregate_slots


def columns_of_type(df: DataFrame, kind: type) -> list[str]:
    """Return the names of the columns whose data type is an instance of ``kind``."""
    return [field.name for field in df.schema if isinstance(field.dataType, kind)]


def token_expression(df: DataFrame, column: str) -> str:
    """Return a SQL expression that casts a column to a string token, replacing null with -1."""
    # Adding zero turns -0.0 into 0.0, so that equal numbers produce the same token.
    if column in columns_of_type(df, FractionalType):
        return f"string(coalesce({sql.name(column)}, -1) + 0D)"
    return scalars.token(sql.name(column))


def tokens(df: DataFrame, columns: Sequence[str]) -> str:
    """Return a SQL array expression containing the tokens of ``columns``."""
    return sql.array(token_expression(df, column) for column in columns)


def stack(df: DataFrame, columns: Sequence[str], *keep: str) -> DataFrame:
    """Unpivot ``columns`` into one ``(*keep, feature, token)`` row per input row and column."""
    passthrough_columns = [sql.name(column) for column in keep]
    exploded_df = df.selectExpr(
        *passthrough_columns, f"posexplode({tokens(df, columns)}) AS (slot, token)"
    )
    return exploded_df.selectExpr(
        *passthrough_columns, f"{sql.string_at(columns, 'slot')} AS feature", "token"
    )


def aggregate_fields(
    rows: DataFrame,
    keep: Sequence[str],
    fields: Sequence[str],
    prefix: str,
    lookup: Lookup,
    **aggregates: str,
) -> DataFrame:
    """Look up each row's fields and return the ``keep`` columns (row key first) with the named aggregates.

    Values of field ``F`` are looked up in the table ``<prefix>F``. Aggregates can reference the field's
    ``slot`` and the lookup columns, which are all null for unmatched values. Partial aggregation runs
    in the task that exploded the row, so the per-field rows are never shuffled.
    """
    explode_expr = f"posexplode({tokens(rows, fields)}) AS (slot, _token)"
    projected_df = rows.selectExpr(*map(sql.name, [*keep, *fields]))
    exploded_df = partition_by_block(projected_df, keep[0], lookup).selectExpr(
        f"* EXCEPT ({sql.names(fields)})", explode_expr
    )
    table_name_expr = sql.string_at([prefix + field for field in fields], "slot")
    value_columns = {
        column: column for column in lookup.table.columns if column not in lookup.keys
    }
    return aggregate_slots(
        lookup.join(exploded_df, [table_name_expr, "_token"], value_columns, keep[0]),
        keep,
        **aggregates,
    )
