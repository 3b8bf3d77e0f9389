"""Run consecutive minibatch steps with the model sharded across the executors.

Each batch is split into *blocks* once: a block encodes its tokens and requests the rows it needs from the shards.
Later epochs reuse both. Training a *batch group* starts by extracting those rows as a *working set*. Each step is then
two shuffles of plain arrays: weights go to the blocks, and gradients come back. Its cost depends on the few
batches in its *segment* of the group rather than on the model size, and no data passes through the driver.
Batches too small to distribute need no shuffles: one stage runs as many as fit in a task's block of rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from clickloom import runtime
from clickloom.features import Feature, build_input_expressions
from clickloom.model import Model
from clickloom.networks.examples import EncodedExamples, LocalEmbeddings
from clickloom.networks.layers import Layers
from clickloom.operators.blocks import EMBEDDING_KEY, distinct_tokens
from clickloom.operators.scoring import score_block
from clickloom.training import sums
from clickloom.training.pieces import (
    KeyedMessages,
    arrow_rdd_to_dataframe,
    map_arrow_partitions,
    concat_partitions,
    group_messages,
    shard_count,
)
from clickloom.training.sums import LAYERS, LOSS

# A segment's working set is cached after each step; this many copies accumulate before they are unpersisted.
_CACHED_STEPS = 4
# Every step copies its segment's working set, so the number of batches per segment is capped.
_BATCHES_PER_SEGMENT = 16
# Approximate number of requested keys that a shard looks up at a time.
_MAX_REQUESTED_KEYS = 1 << 20
_EMPTY_SHARD = pa.schema(
    {**dict.fromkeys(EMBEDDING_KEY, pa.string()), "weights": pa.list_(pa.float32())}
).empty_table()

# Batch id -> block id -> indices of the rows that the block needs.
_Routes = dict[int, dict[int, np.ndarray]]


@dataclass(frozen=True)
class _Block:
    """Encoded examples, their label and ``weight`` ``columns``, and their embedding keys sorted by shard."""

    batch: int
    examples: EncodedExamples
    columns: pa.Table
    weight: str | None
    keys: pa.Table
    owners: np.ndarray


@dataclass(frozen=True)
class _Upsert:
    rows: pa.Table


@dataclass(frozen=True)
class _WeightRequest:
    batch: int
    block: int
    keys: pa.Table


@dataclass(frozen=True)
class _WorkingSet:
    """The rows of one shard used by a batch group or segment, stored as flat arrays.

    Layer and loss rows come first, and their tokens are listed in ``layers``. ``routes`` holds the row indices
    that each block needs for every remaining batch. For a segment, ``origins`` holds its rows' indices in the
    group's working set, and ``moved_elsewhere`` is the total linear weight change of all other rows.
    """

    layers: list[str]
    routes: _Routes
    offsets: np.ndarray
    first_rate: np.ndarray
    rate: np.ndarray
    penalty: np.ndarray
    is_linear: np.ndarray
    is_loss: np.ndarray
    weights: np.ndarray
    squares: np.ndarray
    moved: np.ndarray
    origins: np.ndarray | None = None
    moved_elsewhere: float = 0.0

    @property
    def layer_cells(self) -> int:
        """Number of values in the layer rows. They come first in every route, so they need no index."""
        return int(self.offsets[len(self.layers)])

    def cells(self, row_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat indices of the given rows' values and the length of each row."""
        sizes = self.offsets[row_indices + 1] - self.offsets[row_indices]
        return _concat_ranges(self.offsets[row_indices], sizes), sizes


@dataclass(frozen=True)
class _WeightResponse:
    batch: int
    shard: int
    weights: pa.Array


@dataclass(frozen=True)
class _Weights:
    shard: int
    layers: list[str]
    sizes: np.ndarray
    values: np.ndarray
    moved: float


@dataclass(frozen=True)
class _Gradient:
    block: int
    uses: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class Batch:
    """The blocks and per-shard weight requests of one batch, or of several small batches ordered as in ``numbers``."""

    numbers: Sequence[int]
    blocks: RDD
    requests: RDD

    @classmethod
    def of(
        cls,
        numbers: Sequence[int],
        examples: DataFrame,
        features: Sequence[Feature],
        weight_col: str | None,
        num_tasks: int,
        shards: int,
        num_slices: int = 1,
    ) -> Batch:
        """Split stored ``examples`` into ``num_slices`` blocks per partition and ``_batch``, across ``num_tasks`` tasks."""

        def build_block(batch_id: int, rows: pa.Table) -> _Block:
            keys = distinct_tokens(rows, features)
            shard_ids = _shard_ids(keys, shards)
            order = np.argsort(shard_ids, kind="stable")
            keys = keys.take(order)
            columns = rows.drop_columns(list(build_input_expressions(features)))
            return _Block(
                batch_id,
                EncodedExamples(rows, features, LocalEmbeddings(keys)),
                columns,
                weight_col,
                keys,
                shard_ids[order],
            )

        def split_into_blocks(batches: Iterator[pa.RecordBatch]) -> KeyedMessages:
            if non_empty := [batch for batch in batches if batch.num_rows]:
                table = pa.Table.from_batches(non_empty).combine_chunks()
                partition_id = TaskContext.get().partitionId()
                for batch_id in table["_batch"].unique().to_pylist():
                    row_indices = np.flatnonzero(
                        pc.equal(table["_batch"], batch_id).to_numpy()
                    )
                    for i in range(min(num_slices, len(row_indices))):
                        yield partition_id * num_slices + i, build_block(
                            batch_id,
                            table.drop_columns("_batch").take(
                                row_indices[i::num_slices]
                            ),
                        )

        def build_requests(blocks: KeyedMessages) -> KeyedMessages:
            for block_id, block in blocks:
                for shard in range(shards):
                    yield shard, _WeightRequest(
                        block.batch,
                        block_id,
                        block.keys.take(np.flatnonzero(block.owners == shard)),
                    )

        blocks = map_arrow_partitions(examples, split_into_blocks).partitionBy(
            num_tasks
        )
        return cls(
            numbers, blocks, blocks.mapPartitions(build_requests).partitionBy(shards)
        )


class Shards:
    """A cached copy of the model table, hash-partitioned by token. Lost partitions are recomputed from the table."""

    def __init__(self, rows: DataFrame, size_bytes: int):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self.count = shard_count(self._spark, size_bytes)
        self._cached: list[RDD] = []
        runtime.ship_package(self._spark)
        self.load(rows)

    def load(self, rows: DataFrame, upsert: bool = False) -> None:
        """Load stored rows, replacing all current rows or, with ``upsert``, only those with matching keys."""
        self.release(*([self._tables] if upsert else []))
        upserts = map_arrow_partitions(
            rows, partial(_split_by_shard, shards=self.count)
        ).partitionBy(self.count)
        self._tables = self._cache(
            (
                concat_partitions(self._tables, upserts) if upsert else upserts
            ).mapPartitions(_merge_upserts, True)
        )

    def scored(
        self,
        batch_groups: Sequence[Sequence[Batch]],
        model: Model,
        layers: Layers,
        keep: StructType,
    ) -> DataFrame:
        """Score batches with the sharded embeddings, returning the ``keep`` columns and each model task's prediction."""
        sc, scored_rdds = self._spark.sparkContext, []
        score = partial(_score_blocks, keep=keep.names, model=model, layers=layers)
        for batch_group in batch_groups:
            blocks = sc.union([batch.blocks for batch in batch_group])
            weights = (
                self._asked(batch_group)
                .mapPartitions(_lookup_weights)
                .partitionBy(blocks.getNumPartitions())
            )
            scored_rdds.append(concat_partitions(weights, blocks).mapPartitions(score))
        pred_fields = [
            StructField(task.output("pred"), DoubleType()) for task in model.tasks
        ]
        return arrow_rdd_to_dataframe(
            self._spark, sc.union(scored_rdds), StructType([*keep, *pred_fields])
        )

    def trained(
        self,
        batch_group: Sequence[Batch],
        model: Model,
        layers: Layers,
        batches: int,
        rows: int,
    ) -> DataFrame:
        """Run one step per batch and return the updated model rows. ``batches`` and ``rows`` are counts per epoch.

        ``moved`` and the loss are summed over these steps.
        """
        linear = sums.linear_tables(model)
        trainable = sums.trainable_layers(model, layers)
        gradient_fn = partial(
            _compute_gradients,
            model=model,
            fixed={key: value for key, value in layers.items() if key not in trainable},
            shapes={key: value.shape for key, value in trainable.items()},
            batch_rows=rows / batches,
        )
        num_tasks = batch_group[0].blocks.getNumPartitions()
        num_state_partitions = min(num_tasks, self.count)

        def plan_steps(state: RDD, next_batches: Sequence[Batch]) -> list[RDD]:
            states = [state]
            for batch in next_batches:
                if num_tasks == 1:
                    step_input = batch.blocks
                    step_fn = partial(
                        _run_local_steps,
                        numbers=batch.numbers,
                        work=gradient_fn,
                        batches=batches,
                    )
                else:
                    (batch_id,) = batch.numbers
                    weights = (
                        states[-1]
                        .mapPartitions(partial(_send_weights, batch=batch_id))
                        .partitionBy(num_tasks)
                    )
                    step_input = (
                        concat_partitions(batch.blocks, weights)
                        .mapPartitions(gradient_fn)
                        .partitionBy(num_state_partitions)
                    )
                    step_fn = partial(
                        _apply_adagrad_step, batch=batch_id, batches=batches
                    )
                states.append(
                    self._cache(
                        concat_partitions(states[-1], step_input).mapPartitions(
                            step_fn, True
                        )
                    )
                )
            return states

        def run_segment(state: RDD, segment: Sequence[Batch], *retained: RDD) -> RDD:
            for start in range(0, len(segment), _CACHED_STEPS):
                # Plan the next steps while the earlier ones run.
                plan = partial(
                    plan_steps, state, segment[start : start + _CACHED_STEPS]
                )
                _, states = runtime.run_concurrently(self._spark, state.count, plan)
                self.release(self._tables, *retained, *states)
                state = states[-1]
            return state

        initial_state = state = (
            self._asked(batch_group)
            .mapPartitions(partial(_extract_working_set, linear=linear))
            .partitionBy(num_state_partitions)
        )
        if len(batch_group) <= _BATCHES_PER_SEGMENT:
            state = run_segment(state, batch_group)
        else:
            for segment in (
                batch_group[start : start + _BATCHES_PER_SEGMENT]
                for start in range(0, len(batch_group), _BATCHES_PER_SEGMENT)
            ):
                filter_fn = partial(
                    _filter_working_set,
                    numbers=[
                        batch_id for batch in segment for batch_id in batch.numbers
                    ],
                )
                # The shuffle separates this segment's lineage from that of earlier segments.
                segment_state = run_segment(
                    state.mapPartitions(filter_fn).partitionBy(num_state_partitions),
                    segment,
                    state,
                )
                state = self._cache(
                    concat_partitions(state, segment_state).mapPartitions(
                        _merge_working_set, True
                    )
                )
        keys = initial_state.filter(lambda kv: isinstance(kv[1], pa.Table))
        return arrow_rdd_to_dataframe(
            self._spark,
            concat_partitions(keys, state).mapPartitions(_emit_updated_rows),
            self._schema,
        )

    def release(self, *retained: RDD) -> None:
        """Unpersist all cached RDDs except those in ``retained``."""
        for rdd in self._cached:
            if rdd not in retained:
                rdd.unpersist()
        self._cached = list(retained)

    def _asked(self, batch_group: Sequence[Batch]) -> RDD:
        return concat_partitions(
            self._tables,
            self._spark.sparkContext.union([batch.requests for batch in batch_group]),
        )

    def _cache(self, pieces: RDD) -> RDD:
        # The messages are already pickled; a serialised storage level would also compress them at every step.
        self._cached.append(pieces.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        return pieces


def _shard_ids(rows: pa.Table, shards: int) -> np.ndarray:
    return (
        pd.util.hash_array(rows["token"].to_numpy(), categorize=False) % shards
    ).astype(np.int32)


def _composite_keys(rows: pa.Table) -> pa.ChunkedArray:
    return pc.binary_join_element_wise(rows["table_name"], rows["token"], "\0")


def _table_mask(rows: pa.Table, table_names: Sequence[str]) -> np.ndarray:
    return pc.is_in(rows["table_name"], pa.array(table_names, pa.string())).to_numpy()


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes)).astype(np.int32)


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    return np.repeat(starts - _offsets(sizes)[:-1], sizes) + np.arange(sizes.sum())


def _split_by_shard(batches: Iterator[pa.RecordBatch], shards: int) -> KeyedMessages:
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        shard_ids = _shard_ids(rows, shards)
        for shard in np.unique(shard_ids).tolist():
            yield shard, _Upsert(rows.take(np.flatnonzero(shard_ids == shard)))


def _merge_upserts(pieces: KeyedMessages) -> KeyedMessages:
    """Merge upserts into each shard's table, replacing rows with matching keys."""
    for shard, messages in group_messages(pieces):
        updates = pa.concat_tables(upsert.rows for upsert in messages[_Upsert])
        unchanged = [
            table.filter(
                pc.invert(pc.is_in(_composite_keys(table), _composite_keys(updates)))
            )
            for table in messages[pa.Table]
        ]
        yield shard, pa.concat_tables([*unchanged, updates]).combine_chunks()


def _find_key_indices(
    requests: Sequence[_WeightRequest], table: pa.Table
) -> pa.ChunkedArray:
    """Return the row index in ``table`` of each requested key, or null for missing keys."""
    requested_keys = pa.chunked_array(
        [
            chunk
            for request in requests
            for chunk in _composite_keys(request.keys).chunks
        ],
        pa.string(),
    )
    return pc.index_in(requested_keys, _composite_keys(table))


def _build_routes(
    pieces: KeyedMessages, table: pa.Table, layers: np.ndarray
) -> _Routes:
    """Resolve each request to row indices, prefixed with ``layers``. Only a few requests are buffered at a time."""
    routes, pending, num_keys = defaultdict(dict), [], 0

    def resolve_pending() -> None:
        indices_by_request = np.split(
            _find_key_indices(pending, table).to_numpy(),
            _offsets([len(request.keys) for request in pending])[1:],
        )
        for request, row_indices in zip(pending, indices_by_request):
            routes[request.batch][request.block] = np.append(
                layers, row_indices
            ).astype(np.int32)

    for _, message in pieces:
        pending.append(message)
        num_keys += len(message.keys)
        if num_keys >= _MAX_REQUESTED_KEYS:
            resolve_pending()
            pending, num_keys = [], 0
    resolve_pending()
    return routes


def _reindex_routes(
    routes: _Routes, layers: np.ndarray, rows: int
) -> tuple[np.ndarray, _Routes]:
    """Return the used indices out of ``rows`` rows, ``layers`` first, and the routes reindexed to that subset."""
    is_used = np.zeros(rows, bool)
    new_indices = np.empty(rows, np.int32)
    for blocks in routes.values():
        for route in blocks.values():
            is_used[route] = True
    is_used[layers] = False
    used_indices = np.append(layers, np.flatnonzero(is_used))
    new_indices[used_indices] = np.arange(len(used_indices))
    return used_indices, {
        batch: {block_id: new_indices[route] for block_id, route in blocks.items()}
        for batch, blocks in routes.items()
    }


def _extract_working_set(pieces: KeyedMessages, linear: Sequence[str]) -> KeyedMessages:
    """Yield the working set of requested rows and, separately, their keys. Every block also gets the layer rows."""
    pieces = iter(pieces)
    for shard, table in pieces:
        # A shard's table, unless it is empty, comes before its requests.
        if isinstance(table, pa.Table):
            layer_indices = np.flatnonzero(_table_mask(table, [LAYERS, LOSS]))
            used_indices, routes = _reindex_routes(
                _build_routes(pieces, table, layer_indices), layer_indices, len(table)
            )
            rows = table.take(used_indices)
            sizes = pc.list_value_length(rows["weights"]).to_numpy()
            is_loss = _table_mask(rows, [LOSS])
            working_set = _WorkingSet(
                layers=rows["token"][: len(layer_indices)].to_pylist(),
                routes=routes,
                offsets=_offsets(sizes),
                **{
                    name: rows[name].to_numpy()
                    for name in ("first_rate", "rate", "penalty")
                },
                is_linear=_table_mask(rows, linear),
                is_loss=is_loss,
                weights=pc.list_flatten(rows["weights"]).to_numpy().copy(),
                squares=np.where(
                    is_loss.repeat(sizes),
                    0.0,
                    pc.list_flatten(rows["squares"]).to_numpy(),
                ),
                moved=np.zeros(len(rows)),
            )
            yield from ((shard, working_set), (shard, rows.select(EMBEDDING_KEY)))


def _filter_working_set(pieces: KeyedMessages, numbers: Sequence[int]) -> KeyedMessages:
    """Filter a batch group's working set to the rows used by the batch ids in ``numbers``."""
    for shard, messages in group_messages(pieces):
        (working_set,) = messages[_WorkingSet]
        requested_routes = {
            batch_id: working_set.routes.get(batch_id, {}) for batch_id in numbers
        }
        used_indices, routes = _reindex_routes(
            requested_routes, np.arange(len(working_set.layers)), len(working_set.moved)
        )
        flat_indices, sizes = working_set.cells(used_indices)
        subset = replace(
            working_set,
            routes=routes,
            offsets=_offsets(sizes),
            **{
                name: getattr(working_set, name)[used_indices]
                for name in ("first_rate", "rate", "penalty", "is_linear", "is_loss")
            },
            weights=working_set.weights[flat_indices],
            squares=working_set.squares[flat_indices],
            moved=working_set.moved[used_indices],
            origins=used_indices,
            moved_elsewhere=float(
                np.delete(working_set.moved * working_set.is_linear, used_indices).sum()
            ),
        )
        yield shard, subset


def _merge_working_set(pieces: KeyedMessages) -> KeyedMessages:
    """Merge a finished segment's rows into the task's copy of the batch group's working set."""
    for shard, messages in group_messages(pieces):
        working_set, subset = messages[_WorkingSet]
        flat_indices, _ = working_set.cells(subset.origins)
        (
            working_set.weights[flat_indices],
            working_set.squares[flat_indices],
            working_set.moved[subset.origins],
        ) = (subset.weights, subset.squares, subset.moved)
        yield shard, working_set


def _send_weights(pieces: KeyedMessages, batch: int) -> KeyedMessages:
    for shard, messages in group_messages(pieces):
        (working_set,) = messages[_WorkingSet]
        linear_delta = working_set.moved_elsewhere + float(
            working_set.moved @ working_set.is_linear
        )
        for block_id, row_indices in working_set.routes.get(batch, {}).items():
            flat_indices, _ = working_set.cells(row_indices[len(working_set.layers) :])
            values = np.append(
                working_set.weights[: working_set.layer_cells],
                working_set.weights.take(flat_indices),
            )
            yield block_id, _Weights(
                shard,
                working_set.layers,
                working_set.offsets[row_indices + 1] - working_set.offsets[row_indices],
                values,
                linear_delta,
            )


def _lookup_weights(pieces: KeyedMessages) -> KeyedMessages:
    """Look up the weights requested by each block. Out-of-vocabulary tokens get null."""
    for shard, messages in group_messages(pieces):
        (table,), requests = (
            messages[pa.Table] or [_EMPTY_SHARD],
            messages[_WeightRequest],
        )
        weights = table["weights"].combine_chunks()
        row_indices = _find_key_indices(requests, table).combine_chunks()
        for request, start in zip(
            requests, _offsets([len(request.keys) for request in requests])
        ):
            yield request.block, _WeightResponse(
                request.batch,
                shard,
                weights.take(row_indices.slice(start, len(request.keys))),
            )


def _score_blocks(
    pieces: KeyedMessages, keep: Sequence[str], model: Model, layers: Layers
) -> Iterator[pa.Table]:
    """Yield each block's predictions. All weight responses arrive first, so only one block is in memory at a time."""
    responses = defaultdict(dict)
    for block_id, message in pieces:
        if isinstance(message, _WeightResponse):
            responses[message.batch, block_id][message.shard] = message.weights
        else:
            weights_by_shard = responses.pop((message.batch, block_id))
            weights = pa.concat_arrays(
                [weights_by_shard[shard] for shard in sorted(weights_by_shard)]
            )
            sizes = weights.value_lengths().fill_null(0).to_numpy()
            examples = message.examples.with_weights(
                weights.flatten().to_numpy(), sizes
            )
            yield score_block(message.columns, examples, keep, model, layers)


def _compute_gradients(
    pieces: KeyedMessages, model: Model, fixed: Layers, shapes: dict, batch_rows: float
) -> KeyedMessages:
    """Compute each block's gradient and split it by shard, matching the layout of the weights each shard sent."""
    for block_id, messages in group_messages(pieces):
        (block,), shard_weights = messages[_Block], sorted(
            messages[_Weights], key=lambda part: part.shard
        )
        layer_rows, embeddings = {}, []
        for part in shard_weights:
            *rows, embedding_values = np.split(
                part.values, part.sizes[: len(part.layers)].cumsum()
            )
            layer_rows.update(zip(part.layers, rows))
            embeddings.append(embedding_values)
        # The first row holds the loss.
        tokens = sorted(layer_rows, key=int)
        layers = fixed | sums.unflatten_layers(
            np.concatenate([[], *(layer_rows[token] for token in tokens[1:])]), shapes
        )
        sizes = [part.sizes[len(part.layers) :] for part in shard_weights]
        examples = block.examples.with_weights(
            np.concatenate(embeddings), np.concatenate(sizes)
        )
        current_model = model.with_offset(
            model.tasks[0].offset
            - sum(part.moved for part in shard_weights) / batch_rows
        )
        embedding_grads, layer_grads, loss = sums.block_gradient(
            block.columns, examples, current_model, layers, block.weight
        )

        flat_grads = np.concatenate(
            [loss, *(layer_grads[key].ravel() for key in sorted(shapes))]
        )
        layer_row_grads = dict(
            zip(
                tokens,
                np.split(
                    flat_grads, np.cumsum([len(layer_rows[token]) for token in tokens])
                ),
            )
        )
        use_counts = np.bincount(examples.ids).astype(np.int32)
        ids = 1 + np.argsort(examples.used)
        for part, lengths, requested_ids in zip(
            shard_weights, sizes, np.split(ids, np.cumsum(list(map(len, sizes))))
        ):
            row_grads = embedding_grads.take(requested_ids, 0)[
                np.arange(embedding_grads.shape[1]) < lengths[:, None]
            ]
            values = np.concatenate(
                [*(layer_row_grads[token] for token in part.layers), row_grads]
            )
            yield part.shard, _Gradient(
                block_id,
                np.pad(use_counts[requested_ids], (len(part.layers), 0)),
                values,
            )


def _apply_adagrad_step(
    pieces: KeyedMessages, batch: int, batches: int
) -> KeyedMessages:
    """Apply one Adagrad step to the task's copy of the rows that the batch uses. The loss row only accumulates."""
    for shard, messages in group_messages(pieces):
        (working_set,) = messages[_WorkingSet]
        routes, block_grads = working_set.routes.pop(batch, {}), sorted(
            messages[_Gradient], key=lambda grad: grad.block
        )
        # Layers are regularised at every step, even if the batch is empty.
        requested_indices = [
            np.arange(len(working_set.layers)),
            *(routes[grad.block] for grad in block_grads),
        ]
        codes, row_indices = pd.factorize(np.concatenate(requested_indices))
        flat_indices, sizes = working_set.cells(row_indices)
        row_starts = _offsets(sizes)[:-1]
        use_counts = np.zeros(len(row_indices))
        grad_sums = np.zeros(len(flat_indices))
        for grad, block_codes in zip(
            block_grads,
            np.split(codes, np.cumsum(list(map(len, requested_indices))))[1:],
        ):
            embedding_codes = block_codes[len(working_set.layers) :]
            use_counts[block_codes] += grad.uses
            grad_sums[: working_set.layer_cells] += grad.values[
                : working_set.layer_cells
            ]
            grad_sums[
                _concat_ranges(row_starts[embedding_codes], sizes[embedding_codes])
            ] += grad.values[working_set.layer_cells :]

        old_weights = working_set.weights[flat_indices].astype(float)
        rates = working_set.rate[row_indices].repeat(sizes)
        rates[row_starts] = working_set.first_rate[row_indices]
        grads = (
            grad_sums
            + (
                working_set.penalty[row_indices]
                * np.where(use_counts, use_counts, 1 / batches)
            ).repeat(sizes)
            * old_weights
        )
        is_loss = working_set.is_loss[row_indices].repeat(sizes)
        working_set.squares[flat_indices] += np.where(is_loss, grads, grads * grads)
        working_set.weights[flat_indices] = old_weights - rates * grads / np.sqrt(
            np.where(is_loss, 1.0, working_set.squares[flat_indices])
        )
        working_set.moved[row_indices] += use_counts * (
            working_set.weights[flat_indices[row_starts]] - old_weights[row_starts]
        )
        yield shard, working_set


def _run_local_steps(
    pieces: KeyedMessages, numbers: Sequence[int], work: Callable, batches: int
) -> KeyedMessages:
    """Run the steps for several small batches whose blocks are co-located with their working sets."""
    state, blocks = [], defaultdict(list)
    for key, message in pieces:
        (blocks[message.batch] if isinstance(message, _Block) else state).append(
            (key, message)
        )
    for batch_id in numbers:
        gradients = work([*blocks[batch_id], *_send_weights(state, batch_id)])
        state = list(_apply_adagrad_step([*state, *gradients], batch_id, batches))
    return state


def _emit_updated_rows(pieces: KeyedMessages) -> Iterator[pa.Table]:
    """Yield each working set's keys with their values after the batch group's last step."""
    for _, messages in group_messages(pieces):
        (keys,), (working_set,) = messages[pa.Table], messages[_WorkingSet]
        list_columns = {
            name: pa.ListArray.from_arrays(
                working_set.offsets, getattr(working_set, name)
            )
            for name in ("weights", "squares")
        }
        scalar_columns = {
            name: getattr(working_set, name)
            for name in ("first_rate", "rate", "penalty", "moved")
        }
        yield pa.table(
            {**dict(zip(EMBEDDING_KEY, keys.columns)), **list_columns, **scalar_columns}
        )
