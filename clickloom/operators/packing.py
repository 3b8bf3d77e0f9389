"""Serialize row batches as Parquet bytes. The columnar encoding is much smaller than shuffled rows."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq


def rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Yield tables of ``size`` consecutive rows; the last table may be smaller."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        remainder_start = len(table) - len(table) % size
        yield from (
            table.slice(start, size) for start in range(0, remainder_start, size)
        )
        buffered = table.slice(remainder_start).to_batches()
    if sum(map(len, buffered)):
        yield pa.Table.from_batches(buffered)


def to_parquet_bytes(table: pa.Table) -> bytes:
    """Serialize an Arrow table to Parquet bytes."""
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink, compression="zstd", write_statistics=False)
    return sink.getvalue().to_pybytes()


def unpacked(value: pa.BinaryScalar) -> pa.Table:
    """Deserialize an Arrow table written by ``to_parquet_bytes``."""
    return pq.ParquetFile(pa.BufferReader(value.as_buffer())).read(use_threads=False)
