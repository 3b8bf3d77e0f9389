"""Skew-resistant left joins to lookup and embedding tables of any size.

A table is broadcast if its measured size allows. Otherwise the input is hash-partitioned into
*blocks* by row key, each block's distinct join keys are looked up in the table, and the matches are
shuffled to the block and joined there. Input rows are never shuffled by join key, so even a hot key
covering a third of all rows is spread evenly and costs one lookup per block. The input is computed
and shuffled once, then reused for both the key lookup and the final join. Arrays are exploded and
collected again within their block, which needs no extra shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, FloatType, StringType, StructType

from clickloom import runtime
from clickloom.functions import sequences, sql

# Maps each output column name to (table name, lookup key expression).
LookupRequests = Mapping[str, tuple[str, str]]

BLOCK_COLUMN = "_block"
_OVERHEAD_BYTES = 16
# A block's matches are no larger than the table. Tables up to this multiple of the broadcast limit use
# an in-memory shuffle hash join; larger ones use a sort-merge join, which can spill.
_HASHED_BROADCASTS = 8
# Each join accounts for the memory of its entire broadcast, so only tables up to this size share one.
_SHARED_TABLE_BYTES = 1 << 20


def _value_size_expression(value: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return f"{_OVERHEAD_BYTES}L + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return sql.total(
            _value_size_expression(f"{value}.{sql.name(field.name)}", field.dataType)
            for field in data_type
        )
    if not isinstance(data_type, ArrayType):
        return "8L"
    if isinstance(data_type.elementType, (StringType, StructType, ArrayType)):
        elements_size = f"aggregate({value}, 0L, (_sum, _entry) -> _sum + {_value_size_expression('_entry', data_type.elementType)})"
        return f"{_OVERHEAD_BYTES}L + coalesce({elements_size}, 0)"
    element_bytes = 4 if isinstance(data_type.elementType, FloatType) else 8
    return f"{_OVERHEAD_BYTES}L + {element_bytes}L * {sequences.length(value)}"


def row_size_expression(df: DataFrame) -> str:
    """Build an expression for a row's uncompressed in-memory size in bytes."""
    return sql.total(
        _value_size_expression(sql.name(field.name), field.dataType)
        for field in df.schema
    )


def measure_size_bytes(df: DataFrame) -> int:
    """Return a DataFrame's in-memory size in bytes, computed from its rows rather than file sizes."""
    return df.selectExpr(f"coalesce(sum({row_size_expression(df)}), 0)").collect()[0][0]


def measure_table_sizes(df: DataFrame) -> dict[str, int]:
    """Like ``measure_size_bytes``, but per table name in the first column. Expects a small number of tables."""
    return dict(
        df.groupBy(df.columns[0])
        .agg(F.expr(f"sum({row_size_expression(df)})"))
        .collect()
    )


def get_tables_to_shuffle(spark: SparkSession, sizes: Mapping[str, int]) -> list[str]:
    """Return the tables that need a shuffle join after filling the total broadcast limit smallest first."""
    names = sorted(sizes, key=lambda name: (sizes[name], name))
    limit = runtime.BROADCAST_BYTES.of(spark)
    return [
        name
        for name, total in zip(names, accumulate(map(sizes.get, names)))
        if total > limit
    ]


class Lookup:
    """A lookup table with one row per key, for many-to-one joins from a much larger DataFrame."""

    def __init__(self, table: DataFrame, *keys: str, size_bytes: int | None = None):
        self.table, self.keys = table, keys
        size_bytes = measure_size_bytes(table) if size_bytes is None else size_bytes
        limit = runtime.BROADCAST_BYTES.of(table.sparkSession)
        self.is_small = size_bytes <= limit
        self._strategy = (
            "shuffle_hash" if size_bytes <= _HASHED_BROADCASTS * limit else "merge"
        )

    def join(
        self,
        df: DataFrame,
        keys: Sequence[str],
        values: Mapping[str, str],
        row_key: str,
    ) -> DataFrame:
        """Left join the table and add ``values``, named expressions over it. Unmatched rows get null.

        ``keys`` are join key expressions over ``df``, one per table key column. ``row_key`` uniquely identifies a row.
        """
        join_cols = [f"_key{index}" for index in range(len(self.keys))]
        keyed_df = partition_by_block(df, row_key, self).selectExpr(
            "*",
            *(f"{key} AS {alias}" for key, alias in zip(keys, join_cols, strict=True)),
        )
        lookup_df = self.table.selectExpr(
            *(
                f"{sql.name(key)} AS {alias}"
                for key, alias in zip(self.keys, join_cols)
            ),
            *(f"{value} AS {sql.name(name)}" for name, value in values.items()),
        )
        if self.is_small:
            joined = keyed_df.join(F.broadcast(lookup_df), join_cols, "left")
        else:
            matches = (
                keyed_df.select(BLOCK_COLUMN, *join_cols)
                .distinct()
                .join(lookup_df.hint("merge"), join_cols)
            )
            block_matches = matches.repartitionById(
                runtime.partition_count_for(df), BLOCK_COLUMN
            )
            joined = keyed_df.join(
                block_matches.hint(self._strategy), [BLOCK_COLUMN, *join_cols], "left"
            )
        return joined.selectExpr(*map(sql.name, [*df.columns, *values]))

    def join_each(
        self,
        df: DataFrame,
        row_key: str,
        array_col: str,
        keys: Sequence[str],
        value: str,
        default: str,
    ) -> DataFrame:
        """Replace each element of ``array_col`` with its lookup value.

        ``keys`` are expressions over ``slot`` and ``item``. Unmatched elements get ``default``.
        """
        joined = self.join(
            _explode_slots(partition_by_block(df, row_key, self), row_key, array_col),
            keys,
            {"_value": value},
            "_row",
        )
        return _collect_slots(joined, f"coalesce(_value, {default})", array_col)


class NamedTables:
    """Several lookup tables stored in one DataFrame of (table name, token, value) rows."""

    def __init__(self, entries: DataFrame, sizes: Mapping[str, int] | None = None):
        self.entries = entries.toDF("name", "token", "value")
        self.sizes = measure_table_sizes(self.entries) if sizes is None else sizes

    def find(
        self,
        df: DataFrame,
        row_key: str,
        scalar_requests: LookupRequests,
        array_requests: LookupRequests,
    ) -> DataFrame:
        """Add one column per request with the value of a scalar token or the values of a token array.

        Unknown tokens map to null. Scalar lookups in small tables use broadcast joins. All other
        lookups share one join, so the number of shuffles does not grow with the number of requests.
        """
        table_sizes = {
            table: self.sizes.get(table, 0)
            for table, _ in [*scalar_requests.values(), *array_requests.values()]
        }
        large_tables = get_tables_to_shuffle(df.sparkSession, table_sizes)
        stacked_requests = {
            column: request
            for column, request in scalar_requests.items()
            if request[0] in large_tables
        }
        if stacked_requests or array_requests:
            df = self._find_stacked(df, row_key, stacked_requests, array_requests)
        broadcast_requests = {
            column: request
            for column, request in scalar_requests.items()
            if column not in stacked_requests
        }
        shared_requests = {
            name: request
            for name, request in broadcast_requests.items()
            if table_sizes[request[0]] <= _SHARED_TABLE_BYTES
        }
        keys = [f"_entry{index}" for index in range(len(broadcast_requests))]
        for key, (column, (table, token)) in zip(keys, broadcast_requests.items()):
            entries = self._of(
                shared_requests
                if column in shared_requests
                else {column: broadcast_requests[column]}
            )
            lookup_df = F.broadcast(
                entries.selectExpr("concat(name, chr(0), token)", "value")
            )
            join_condition = F.expr(
                f"{key} = concat({sql.text(table)}, chr(0), {token})"
            )
            df = df.join(lookup_df.toDF(key, column), join_condition, "left")
        return df.drop(*keys)

    def _of(self, requests: LookupRequests) -> DataFrame:
        return self.entries.filter(
            sql.is_in("name", sorted({table for table, _ in requests.values()}))
        )

    def _find_stacked(
        self,
        df: DataFrame,
        row_key: str,
        scalar_requests: LookupRequests,
        array_requests: LookupRequests,
    ) -> DataFrame:
        def build_key(table: str, token: str) -> str:
            return f"struct({sql.text(table)} AS name, {token} AS token)"

        key_arrays = [
            f"array({build_key(*request)})" for request in scalar_requests.values()
        ]
        output_exprs = [
            f"_found[{index}] AS {sql.name(column)}"
            for index, column in enumerate(scalar_requests)
        ]
        start = str(len(scalar_requests) + 1)
        first_by_table = {}
        for column, (table, tokens) in array_requests.items():
            # An array pooled in several ways is requested once for each, so deduplicate its lookups.
            first_tokens, first_values = first_by_table.get(table, (None, None))
            new_tokens = (
                f"if({tokens} <=> {first_tokens}, NULL, {tokens})"
                if first_tokens
                else tokens
            )
            values = f"slice(_found, {start}, {sequences.length(new_tokens)})"
            values = (
                f"if({tokens} <=> {first_tokens}, {first_values}, {values})"
                if first_tokens
                else values
            )
            first_by_table.setdefault(table, (tokens, values))
            key_arrays.append(
                f"transform(coalesce({new_tokens}, array()), _token -> {build_key(table, '_token')})"
            )
            output_exprs.append(f"{values} AS {sql.name(column)}")
            start += f" + {sequences.length(new_tokens)}"
        requests = {**scalar_requests, **array_requests}
        size_bytes = sum(
            self.sizes.get(table, 0)
            for table in {table for table, _ in requests.values()}
        )
        lookup = Lookup(self._of(requests), "name", "token", size_bytes=size_bytes)
        keyed_df = df.selectExpr("*", f"concat({', '.join(key_arrays)}) AS _found")
        joined = lookup.join_each(
            keyed_df, row_key, "_found", ["item.name", "item.token"], "value", "NULL"
        )
        return joined.selectExpr("* EXCEPT (_found)", *output_exprs)


def partition_by_block(df: DataFrame, row_key: str, *lookups: Lookup) -> DataFrame:
    """Add ``BLOCK_COLUMN`` and repartition by it, unless it already exists or all ``lookups`` are broadcast.

    Call this before exploding arrays, to shuffle whole rows rather than elements. All columns are shuffled.
    """
    if all(lookup.is_small for lookup in lookups) or BLOCK_COLUMN in df.columns:
        return df
    num_blocks = runtime.partition_count_for(df)
    return runtime.force_shuffle_reuse(
        with_block_id(df, row_key, num_blocks).repartitionById(num_blocks, BLOCK_COLUMN)
    )


def with_block_id(df: DataFrame, row_key: str, num_blocks: int) -> DataFrame:
    """Add ``BLOCK_COLUMN`` by hashing ``row_key`` into ``num_blocks`` blocks of roughly equal size."""
    return df.selectExpr(
        "*", f"int(pmod(xxhash64({sql.name(row_key)}), {num_blocks})) AS {BLOCK_COLUMN}"
    )


def aggregate_slots(
    slots: DataFrame, keep: Sequence[str], **aggregates: str
) -> DataFrame:
    """Group the exploded ``slots`` by the ``keep`` columns and compute the named aggregates."""
    grouped = slots.groupBy(*keep, *({BLOCK_COLUMN} & set(slots.columns)))
    return grouped.agg(
        *(F.expr(f"{value} AS {sql.name(name)}") for name, value in aggregates.items())
    ).drop(BLOCK_COLUMN)


def _explode_slots(df: DataFrame, row_key: str, array_col: str) -> DataFrame:
    """Explode an array into ``slot`` and ``item``. A null or empty array yields one row with a null slot.

    The other columns are stored on the first slot only, so ``_collect_slots`` restores them without a second join.
    """
    other_cols = sql.names(
        column for column in df.columns if column not in (array_col, BLOCK_COLUMN)
    )
    key_exprs = [f"{sql.name(row_key)} AS _row", *({BLOCK_COLUMN} & set(df.columns))]
    slots = df.selectExpr(
        *key_exprs,
        f"struct({other_cols}) AS _rest",
        f"posexplode_outer({sql.name(array_col)}) AS (slot, item)",
    )
    return slots.withColumn("_rest", F.expr("if(slot > 0, NULL, _rest)"))


def _collect_slots(slots: DataFrame, value: str, output_col: str) -> DataFrame:
    """Reverse ``_explode_slots``, collecting ``value`` in slot order into one array per original row."""
    array_expr = f"sort_array(collect_list(if(slot IS NULL, NULL, struct(slot, {value} AS value)))).value"
    collected = aggregate_slots(
        slots, ["_row"], _rest="first(_rest, true)", _listed=array_expr
    )
    return collected.selectExpr("_rest.*", f"_listed AS {sql.name(output_col)}")
