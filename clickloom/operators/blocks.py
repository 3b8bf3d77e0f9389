"""Join blocks of examples with the embedding rows they reference.

Embeddings are a DataFrame keyed by ``(table_name, token)``. Tables whose measured size is small enough
are broadcast. If every table is broadcast, the examples are not shuffled. Otherwise the examples
are split into blocks of bounded size, each block's *distinct* tokens are joined to the large tables,
and the block, serialized into one columnar value, is cogrouped with the join result. Each token is
looked up only once per block, so frequent values cause no skew and no task ever loads an entire
large table.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from threading import Lock

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from clickloom import runtime
from clickloom.features import (
    Category,
    CategoryList,
    Embedded,
    Feature,
    input_name,
    build_input_expressions,
    filter_by_type,
    get_table_dims,
)
from clickloom.functions import sql
from clickloom.networks.examples import LocalEmbeddings
from clickloom.operators.lookup import BLOCK_COLUMN, get_tables_to_shuffle
from clickloom.operators.packing import rebatch, to_parquet_bytes, unpacked

EMBEDDING_KEY = ["table_name", "token"]
# Offset between the first block ids of consecutive partitions. Blocks with the same id are read as one.
_BLOCK_STRIDE = 4099


def count_token_uses(examples_df: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Count the occurrences of each ``(table_name, token)`` in the encoded examples, as the column ``uses``."""
    scalar_features = filter_by_type(features, Category)
    list_features = filter_by_type(features, CategoryList)
    token_arrays = [
        f"cast(array({sql.names(map(input_name, scalar_features))}) AS array<string>)"
    ]
    token_arrays += [sql.name(input_name(feature)) for feature in list_features]
    table_names = sql.nested_literal(
        [feature.table for feature in scalar_features + list_features], "array<string>"
    )
    return (
        examples_df.selectExpr(
            f"posexplode({sql.array(token_arrays)}) AS (_list, _tokens)"
        )
        .selectExpr("_list", "posexplode(_tokens) AS (_slot, token)")
        .filter("token IS NOT NULL")
        .selectExpr(
            f"{table_names}[if(_list = 0, _slot, _list + {len(scalar_features) - 1})] AS table_name",
            "token",
        )
        .groupBy(*EMBEDDING_KEY)
        .agg(F.count("*").alias("uses"))
    )


def distinct_tokens(rows: pa.Table, features: Sequence[Feature]) -> pa.Table:
    """Return the distinct ``(table_name, token)`` keys referenced by a block of encoded examples."""
    chunks_by_table = {table: [] for table in get_table_dims(features)}
    for feature in filter_by_type(features, Embedded):
        column = rows[input_name(feature)]
        chunks_by_table[feature.table] += (
            pc.list_flatten(column) if isinstance(feature, CategoryList) else column
        ).chunks
    tokens = [
        pa.chunked_array(chunks, pa.string()).unique().drop_null()
        for chunks in chunks_by_table.values()
    ]
    table_names = pa.chunked_array(
        map(pa.repeat, chunks_by_table, map(len, tokens)), pa.string()
    )
    return pa.table(
        [table_names, pa.chunked_array(tokens, pa.string())], EMBEDDING_KEY
    ).combine_chunks()


def _serialize_blocks(
    examples_df: DataFrame, row_key: str, features: Sequence[Feature]
) -> DataFrame:
    """Serialize each block of consecutive examples into one row holding its block id and Parquet bytes."""
    block_size = runtime.BLOCK_ROWS.of(examples_df.sparkSession)

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, rows in enumerate(
            rebatch(batches, block_size),
            TaskContext.get().partitionId() * _BLOCK_STRIDE,
        ):
            yield pa.record_batch(
                {
                    BLOCK_COLUMN: pa.array([block_id % 2**31], pa.int32()),
                    "_rows": [to_parquet_bytes(rows)],
                }
            )

    # A retried task must produce the same blocks, but row order after a shuffle is nondeterministic.
    if not runtime.is_scan(examples_df):
        examples_df = examples_df.sortWithinPartitions(
            *map(sql.name, [row_key, *build_input_expressions(features)])
        )
    return examples_df.mapInArrow(
        serialize_partition, f"{BLOCK_COLUMN} int, _rows binary"
    )


def _deserialize_block(block: pa.Table) -> pa.Table:
    return pa.concat_tables(map(unpacked, block["_rows"]))


def _requests(grouped_blocks: GroupedData, features: Sequence[Feature]) -> DataFrame:
    """Return each block's distinct tokens. Reading whole blocks lets Spark reuse the shuffle for the cogroup."""

    def get_block_tokens(rows: pa.Table) -> pa.Table:
        tokens = distinct_tokens(_deserialize_block(rows), features)
        return tokens.add_column(
            0, "_asker", pa.repeat(rows[BLOCK_COLUMN][0], len(tokens))
        )

    return grouped_blocks.applyInArrow(
        get_block_tokens, "_asker int, table_name string, token string"
    )


class EmbeddingTable:
    """Embedding rows ``(table_name, token, weights, ...)``, broadcast or joined based on each table's size in bytes."""

    def __init__(self, rows: DataFrame, sizes: Mapping[str, int]):
        self.rows, self.sizes = rows, sizes
        self._large = get_tables_to_shuffle(rows.sparkSession, sizes)
        # Rows matching this predicate use a shuffle join; all others are broadcast.
        self.is_large = F.expr(sql.is_in("table_name", self._large))
        self.is_small = not self._large
        self._small_rows: pa.Table | None = None
        self._shared: Broadcast | None = None
        self._sharing = Lock()

    def prepare(self) -> EmbeddingTable:
        """Broadcast the small tables eagerly instead of on first use, so this can overlap with other work."""
        with self._sharing:
            if self._small_rows is None:
                small_table_filter = sql.is_in(
                    "table_name", sorted(self.sizes.keys() - self._large)
                )
                self._small_rows = (
                    self.rows.filter(small_table_filter).toArrow().combine_chunks()
                )
            if self._shared is None:
                self._shared = self.rows.sparkSession.sparkContext.broadcast(
                    LocalEmbeddings(self._small_rows)
                )
        return self

    def release(self) -> None:
        """Destroy the broadcast variable. Call this only when no plan still depends on the table."""
        if self._shared is not None:
            self._shared.destroy()
            self._shared = None

    def restricted(self, rows: DataFrame) -> EmbeddingTable:
        """Return a copy that reads the large tables from ``rows``, which must hold every entry its examples need."""
        restricted_table = copy.copy(self.prepare())
        restricted_table.rows = rows
        return restricted_table

    def updated(self, rows: DataFrame, updates: pa.Table) -> EmbeddingTable:
        """Return a table for ``rows``, upserting ``updates`` into the cached small tables to avoid collecting them again.

        ``updates`` must contain every change to the small tables.
        """
        updated_table = EmbeddingTable(rows, self.sizes)
        cached_rows = self.prepare()._small_rows
        cached_keys, update_keys = (
            pc.binary_join_element_wise(table["table_name"], table["token"], "\0")
            for table in (cached_rows, updates)
        )
        unchanged_rows = cached_rows.filter(
            pc.invert(pc.is_in(cached_keys, update_keys))
        )
        updated_table._small_rows = pa.concat_tables(
            [unchanged_rows, updates.cast(cached_rows.schema)]
        ).combine_chunks()
        return updated_table

    def map_batches(
        self,
        examples_df: DataFrame,
        row_key: str,
        features: Sequence[Feature],
        work: Callable[[Iterator[pa.Table], LocalEmbeddings], Iterator[pa.Table]],
        schema: str,
        rows: int | None = None,
    ) -> DataFrame:
        """Apply ``work`` to all examples using the cheapest batching strategy. ``rows`` is the example count."""
        spark = examples_df.sparkSession
        runtime.ship_package(spark)
        broadcast_embeddings = self.prepare()._shared
        if self.is_small:

            def process_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                tables = (
                    pa.Table.from_batches([batch])
                    for batch in batches
                    if batch.num_rows
                )
                for result in work(tables, broadcast_embeddings.value):
                    yield from result.to_batches()

            return examples_df.mapInArrow(process_partition, schema)

        def process_block(block: pa.Table, block_embeddings: pa.Table) -> pa.Table:
            return pa.concat_tables(
                work(
                    iter([_deserialize_block(block)]),
                    LocalEmbeddings(
                        block_embeddings, beside=broadcast_embeddings.value
                    ),
                )
            )

        num_blocks = max(
            math.ceil(
                (rows or runtime.estimate_row_count(examples_df))
                / runtime.BLOCK_ROWS.of(spark)
            ),
            1,
        )
        num_partitions = min(num_blocks, runtime.shuffle_partition_count(spark))
        grouped_blocks = (
            _serialize_blocks(examples_df, row_key, features)
            .repartitionById(num_partitions, BLOCK_COLUMN)
            .groupBy(BLOCK_COLUMN)
        )
        lookup_keys_df = _requests(
            grouped_blocks,
            [
                feature
                for feature in filter_by_type(features, Embedded)
                if feature.table in self._large
            ],
        )
        embeddings_df = lookup_keys_df.join(
            self.rows.filter(self.is_large).hint("merge"), EMBEDDING_KEY
        )
        grouped_embeddings = embeddings_df.repartitionById(
            num_partitions, "_asker"
        ).groupBy("_asker")
        return grouped_blocks.cogroup(grouped_embeddings).applyInArrow(
            process_block, schema
        )
