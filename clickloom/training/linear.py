"""Fit linear models by minimizing the mean loss plus ``l2`` times the sum of squared weights.

Weights are partitioned into shards and examples into blocks. Each iteration sends a block the weights it
needs and returns its gradient, so examples are shuffled only once. Vector-free L-BFGS uses only dot products
(Chen, Wang and Zhou, "Large-scale L-BFGS using MapReduce", 2014), so no process needs the full weight vector.
Fitting stops only when the gradient guarantees that the objective is close to its minimum. Small models are
warm-started with Spark ML and need few further iterations, if any.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from clickloom import runtime
from clickloom.functions import sql
from clickloom.model import BINARY
from clickloom.networks.arrays import sigmoid
from clickloom.operators.packing import rebatch
from clickloom.sources import files
from clickloom.training.pieces import (
    KeyedMessages,
    arrow_rdd_to_dataframe,
    map_arrow_partitions,
    concat_partitions,
    group_messages,
    shard_count,
)

BIAS_INDEX = -1
_MAX_ITERATIONS = 1000
_LBFGS_HISTORY_SIZE = 6
_BYTES_PER_WEIGHT = 16
# Spark ML collects the full gradient on every iteration, so only use it for vectors up to this size.
_MAX_VECTOR_BYTES = 4 << 20
_ROWS_PER_TASK = 1 << 19
# Offset between the first block IDs of consecutive partitions.
_BLOCK_STRIDE = 2**31 - 1
# Shard checkpoint interval in iterations, which limits recomputation after an executor is lost.
_STORED_EVERY = 20
# Spark ML stops when the total improvement over twenty iterations is below this tolerance.
_TOLERANCE = 1e-6
# Fitting stops when the optimality gap is guaranteed to be within this tolerance.
_GAP_TOLERANCE = 5e-4
_WEIGHTS_SCHEMA = "index bigint, weight double"


@dataclass(frozen=True)
class LinearFit:
    """Fitted ``(index, weight)`` rows, with the unregularized bias at ``BIAS_INDEX``, and the objective history."""

    weights: DataFrame
    objectives: list[float]


def fit_linear(
    examples: DataFrame, key: str, size: int, kind: str, l2: float
) -> LinearFit:
    """Fit a linear model to rows with a ``label`` and a sparse feature vector of length ``size``.

    Each vector is given as ascending ``indices`` with the corresponding values in ``amounts``.
    """
    if l2 <= 0:
        raise ValueError("l2 must be positive, or the minimum need not exist")
    spark = examples.sparkSession
    train_df = files.materialize(
        examples.selectExpr(sql.name(key), "label", "indices", "amounts"), "examples"
    )
    count, label_stddev = train_df.selectExpr(
        "count(*)", "coalesce(stddev_samp(label), 0D)"
    ).first()
    if kind == BINARY and not label_stddev:
        raise ValueError("a linear click model needs rows with both labels")
    if not count:
        return LinearFit(
            runtime.create_small_dataframe(spark, [(BIAS_INDEX, 0.0)], _WEIGHTS_SCHEMA),
            [],
        )
    initial_weights, warm_start_history = None, []
    if _BYTES_PER_WEIGHT * size <= min(
        runtime.BROADCAST_BYTES.of(spark), _MAX_VECTOR_BYTES
    ):
        initial_weights, warm_start_history = _fit_vector(
            _to_sparse_vectors(train_df, size), label_stddev, kind, l2
        )
    objective = _Objective(train_df, count, size, kind, l2)
    try:
        return _minimize(
            objective, objective.origin(initial_weights), warm_start_history[:-1]
        )
    finally:
        objective.close()


def _to_sparse_vectors(examples: DataFrame, size: int) -> DataFrame:
    """Convert features to sparse ML vectors via a Parquet round trip, so rows never pass through Python."""
    vector_expr = f"struct(0Y AS type, {size} AS size, cast(indices AS array<int>) AS indices, amounts AS values)"
    path = files.scratch_path(examples.sparkSession, "vectors")
    examples.selectExpr(
        "double(label) AS label", f"{vector_expr} AS features"
    ).write.parquet(path)
    schema = StructType().add("label", "double").add("features", VectorUDT())
    return examples.sparkSession.read.schema(schema).parquet(
        files.literal_pattern(path)
    )


def _fit_vector(
    train_df: DataFrame, label_stddev: float, kind: str, l2: float
) -> tuple[np.ndarray, list[float]]:
    """Fit with Spark ML and return the weights (bias first) and the objective history."""
    common_params = {
        "maxIter": _MAX_ITERATIONS,
        "standardization": False,
        "tol": _TOLERANCE,
    }
    # Spark ML halves the penalty. For regression, it also halves the loss and scales labels by their stddev.
    if kind == BINARY:
        estimator, scale = (
            LogisticRegression(regParam=2 * l2, family="binomial", **common_params),
            1.0,
        )
    else:
        estimator, scale = (
            LinearRegression(
                regParam=l2 * label_stddev, solver="l-bfgs", **common_params
            ),
            2 * label_stddev**2,
        )
    model = estimator.fit(train_df)
    weights = np.append(model.intercept, model.coefficients.toArray())
    return weights, [scale * objective for objective in model.summary.objectiveHistory]


@dataclass(frozen=True)
class _SparseRows:
    """A sparse matrix stored as per-row entry counts, positions in the block's weight vector, and values."""

    sizes: np.ndarray
    places: np.ndarray
    amounts: np.ndarray | float

    def times(self, weights: np.ndarray) -> np.ndarray:
        row_sums = np.zeros(len(self.sizes))
        non_empty = self.sizes > 0
        row_offsets = (self.sizes.cumsum() - self.sizes)[non_empty]
        row_sums[non_empty] = np.add.reduceat(
            weights.take(self.places) * self.amounts, row_offsets
        )
        return row_sums

    def pulls(self, logit_grads: np.ndarray, length: int) -> np.ndarray:
        return np.bincount(
            self.places, logit_grads.repeat(self.sizes) * self.amounts, length
        )


@dataclass(frozen=True)
class _Block:
    labels: np.ndarray
    entries: list[_SparseRows]


@dataclass(frozen=True)
class _WeightRequest:
    """The feature indices a block needs from one shard, with each feature's sum and sum of squares."""

    block: int
    indices: np.ndarray
    sums: np.ndarray


@dataclass(frozen=True)
class _Weights:
    shard: int
    values: np.ndarray
    shift: float


@dataclass(frozen=True)
class _PartialGradient:
    block: int
    values: np.ndarray
    loss: float
    slope: float


@dataclass(frozen=True)
class _Shard:
    """A partition of the weights, the positions each block needs, and the mean ``loss`` over all examples.

    Features are centred on their ``mean`` and steps are preconditioned by ``scale``, which gives rare
    and frequent features the same curvature. The rows of ``basis`` hold the L-BFGS history
    (alternating steps and gradient differences), followed by the current gradient.
    """

    indices: np.ndarray
    routes: dict[int, np.ndarray]
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    basis: np.ndarray
    loss: float = 0.0

    @property
    def penalised(self) -> np.ndarray:
        return self.weights * (self.indices != BIAS_INDEX)

    def totals(self) -> tuple:
        """Return the loss and this shard's partial sums for the squared weight norm and ``_TrialStep`` fields."""
        gradient = self.basis[-1] / self.scale
        weights = self.penalised
        return (
            self.loss,
            weights @ weights,
            weights @ self.mean,
            gradient @ gradient,
            self.basis @ self.basis.T,
        )


@dataclass(frozen=True)
class _TrialStep:
    """The result of a trial step, including updated shards, the logit centring offset and the basis Gram matrix."""

    shards: RDD
    objective: float
    shift: float
    squared_gradient: float
    products: np.ndarray


class _Objective:
    """Evaluates the objective and its gradient over materialized examples, using cached weight shards."""

    def __init__(
        self, examples: DataFrame, count: int, size: int, kind: str, l2: float
    ):
        self.spark = examples.sparkSession
        self.count = count
        self.kind = kind
        self.l2 = l2
        runtime.ship_package(self.spark)
        self._shards = shard_count(self.spark, 8 * (2 * _LBFGS_HISTORY_SIZE + 6) * size)
        self._tasks = max(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(count / _ROWS_PER_TASK),
        )
        indices_expr = f"concat(array({BIAS_INDEX}L), indices) AS indices"
        amounts_expr = "concat(array(1D), amounts) AS amounts"
        build_blocks = partial(
            _build_blocks, size=runtime.BLOCK_ROWS.of(self.spark), shards=self._shards
        )
        blocks_with_requests = map_arrow_partitions(
            examples.selectExpr("double(label) AS label", indices_expr, amounts_expr),
            build_blocks,
        ).partitionBy(self._tasks)
        self._blocks = blocks_with_requests.mapValues(lambda pair: pair[0]).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        self._requests = (
            blocks_with_requests.values()
            .flatMap(lambda pair: enumerate(pair[1]))
            .partitionBy(self._shards)
        )
        self._cached: list[RDD] = []
        self._stored: list[files.ManagedFolder] = []

    def origin(self, start: np.ndarray | None) -> RDD:
        """Initialize the shards from the weights in ``start`` (bias first), or with zeros if it is ``None``."""
        init_shards = partial(
            _init_shards,
            count=self.count,
            bend=0.25 if self.kind == BINARY else 2.0,
            l2=self.l2,
        )
        shards = self._requests.mapPartitions(init_shards, True)
        if start is None:
            return shards
        centred_weights = start.copy()
        centred_weights[0] += (
            shards.values()
            .map(lambda shard: start[shard.indices - BIAS_INDEX] @ shard.mean)
            .sum()
        )
        return shards.mapValues(
            lambda shard: replace(
                shard, weights=centred_weights[shard.indices - BIAS_INDEX]
            )
        )

    def moved(self, shards: RDD, direction: np.ndarray) -> _TrialStep:
        """Evaluate a trial step, with ``direction`` given as coefficients of the basis vectors."""
        self._release(shards)
        weights = shards.mapPartitions(
            partial(_send_weights, direction=direction)
        ).partitionBy(self._tasks)
        gradients = (
            concat_partitions(self._blocks, weights)
            .mapPartitions(partial(_compute_gradients, kind=self.kind))
            .partitionBy(self._shards)
        )
        apply_step = partial(
            _apply_step, direction=direction, count=self.count, l2=self.l2
        )
        updated_shards = (
            concat_partitions(shards, gradients)
            .mapPartitions(apply_step, True)
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        self._cached.append(updated_shards)
        losses, squared_norms, *partial_sums = zip(
            *updated_shards.values().map(_Shard.totals).collect()
        )
        return _TrialStep(
            updated_shards,
            float(losses[0] + self.l2 * sum(squared_norms)),
            *map(sum, partial_sums),
        )

    def stored(self, shards: RDD) -> RDD:
        """Checkpoint the shards to shared storage and reload them to truncate their lineage."""
        self._stored.append(files.create_scratch_folder(self.spark, "weights"))
        path = f"{self._stored[-1].path}/shards"
        shards.saveAsPickleFile(path, 1)
        if len(self._stored) > 1:
            self._stored.pop(0).remove()
        pattern = files.literal_pattern(path).replace(",", "?")
        return self.spark.sparkContext.pickleFile(pattern).partitionBy(self._shards)

    def weights(self, trial: _TrialStep) -> DataFrame:
        """Return a trial's weights for uncentred features, materialized so they remain usable after ``close``."""
        shift = trial.shift

        def to_arrow_table(shard: _Shard) -> pa.Table:
            return pa.table(
                {
                    "index": shard.indices,
                    "weight": shard.weights - shift * (shard.indices == BIAS_INDEX),
                }
            )

        tables = trial.shards.values().map(to_arrow_table)
        return files.materialize(
            arrow_rdd_to_dataframe(
                self.spark, tables, StructType.fromDDL(_WEIGHTS_SCHEMA)
            ),
            "weights",
        )

    def close(self) -> None:
        """Unpersist all cached RDDs."""
        self._release()
        self._blocks.unpersist()

    def _release(self, *retained_rdds: RDD) -> None:
        for rdd in self._cached:
            if rdd not in retained_rdds:
                rdd.unpersist()
        self._cached = list(retained_rdds)


def _build_blocks(
    batches: Iterator[pa.RecordBatch], size: int, shards: int
) -> KeyedMessages:
    """Yield blocks of consecutive examples, each with its weight requests in shard order."""
    for block_id, batch in enumerate(
        rebatch(batches, size), TaskContext.get().partitionId() * _BLOCK_STRIDE
    ):
        amounts = pc.list_flatten(batch["amounts"]).to_numpy()
        codes, indices = pd.factorize(pc.list_flatten(batch["indices"]).to_numpy())
        order = np.argsort(indices % shards, kind="stable")
        indices, positions = (
            indices[order],
            np.argsort(order).astype(np.min_scalar_type(len(order)))[codes],
        )
        sums = np.array(
            [np.bincount(positions, amounts), np.bincount(positions, amounts * amounts)]
        )
        shard_bounds = np.searchsorted(indices % shards, range(1, shards))
        requests = [
            _WeightRequest(block_id, *shard_slice)
            for shard_slice in zip(
                np.split(indices, shard_bounds), np.split(sums, shard_bounds, 1)
            )
        ]

        # Most feature values are 0 or 1, and neither needs to be stored explicitly.
        row_sizes = pc.list_value_length(batch["indices"]).to_numpy()
        is_one, is_non_binary = amounts == 1, (amounts != 0) & (amounts != 1)
        entries = [
            _SparseRows(
                np.add.reduceat(mask, row_sizes.cumsum() - row_sizes, dtype=np.int32),
                positions[mask],
                values,
            )
            for mask, values in ((is_one, 1.0), (is_non_binary, amounts[is_non_binary]))
        ]
        yield block_id, (_Block(batch["label"].to_numpy(), entries), requests)


def _init_shards(
    pieces: KeyedMessages, count: int, bend: float, l2: float
) -> KeyedMessages:
    """Initialize each shard with zero weights; ``bend`` is the maximum curvature of the per-example loss."""
    for shard_id, messages_by_type in group_messages(pieces):
        requests = sorted(
            messages_by_type[_WeightRequest], key=lambda request: request.block
        )
        indices = np.unique(np.concatenate([request.indices for request in requests]))
        routes = {
            request.block: np.searchsorted(indices, request.indices).astype(np.int32)
            for request in requests
        }
        sums = np.zeros((2, len(indices)))
        for request in requests:
            sums[:, routes[request.block]] += request.sums
        mean = sums[0] / count * (indices != BIAS_INDEX)
        scale = (bend * (sums[1] / count - mean * mean) + 2 * l2) ** -0.5
        yield shard_id, _Shard(
            indices,
            routes,
            mean,
            scale,
            np.zeros(len(indices)),
            np.empty((0, len(indices))),
        )


def _send_weights(pieces: KeyedMessages, direction: np.ndarray) -> KeyedMessages:
    for shard_id, shard in pieces:
        weights = shard.weights + shard.scale * (direction @ shard.basis)
        shift = weights @ shard.mean
        for block_id, positions in shard.routes.items():
            yield block_id, _Weights(shard_id, weights[positions], shift)


def _compute_gradients(pieces: KeyedMessages, kind: str) -> KeyedMessages:
    """Compute the gradient of each block's summed loss and split it by weight shard."""
    for block_id, messages_by_type in group_messages(pieces):
        (block,), weight_parts = messages_by_type[_Block], sorted(
            messages_by_type[_Weights], key=lambda part: part.shard
        )
        weights, labels = (
            np.concatenate([part.values for part in weight_parts]),
            block.labels,
        )
        logits = sum(entries.times(weights) for entries in block.entries) - sum(
            part.shift for part in weight_parts
        )
        if kind == BINARY:
            losses, logit_grads = (
                np.logaddexp(logits, 0) - logits * labels,
                sigmoid(logits) - labels,
            )
        else:
            losses, logit_grads = (logits - labels) ** 2, 2 * (logits - labels)
        gradient = sum(
            entries.pulls(logit_grads, len(weights)) for entries in block.entries
        )
        totals = losses.sum(), logit_grads.sum()
        for part, values in zip(
            weight_parts,
            np.split(gradient, np.cumsum([len(part.values) for part in weight_parts])),
        ):
            yield part.shard, _PartialGradient(block_id, values, *totals)


def _apply_step(
    pieces: KeyedMessages, direction: np.ndarray, count: int, l2: float
) -> KeyedMessages:
    """Apply a step to each shard's weights and update its basis with the step and the new gradient."""
    for shard_id, messages_by_type in group_messages(pieces):
        (shard,), gradient_parts = messages_by_type[_Shard], sorted(
            messages_by_type[_PartialGradient], key=lambda part: part.block
        )
        step = direction @ shard.basis
        gradient_sum = -shard.mean * sum(part.slope for part in gradient_parts)
        for part in gradient_parts:
            gradient_sum[shard.routes[part.block]] += part.values
        updated_shard = replace(shard, weights=shard.weights + shard.scale * step)
        gradient = shard.scale * (
            gradient_sum / count + 2 * l2 * updated_shard.penalised
        )
        history = (
            [*shard.basis[:-1], step, gradient - shard.basis[-1]]
            if len(direction)
            else []
        )
        basis = np.array([*history[-2 * _LBFGS_HISTORY_SIZE :], gradient])
        yield shard_id, replace(
            updated_shard,
            basis=basis,
            loss=sum(part.loss for part in gradient_parts) / count,
        )


def _minimize(
    objective: _Objective, start: RDD, warm_start_history: list[float]
) -> LinearFit:
    trial = objective.moved(start, np.empty(0))
    objective_history = [*warm_start_history, trial.objective]
    for iteration in range(1, _MAX_ITERATIONS + 1):
        # The L2 penalty makes the objective strongly convex, so the gradient norm bounds the optimality gap.
        if trial.squared_gradient / (4 * objective.l2) <= _GAP_TOLERANCE:
            return LinearFit(objective.weights(trial), objective_history)
        shards = (
            trial.shards
            if iteration % _STORED_EVERY
            else objective.stored(trial.shards)
        )
        direction = _lbfgs_direction(trial.products)
        gradient_products = trial.products[-1]
        while True:
            trial = objective.moved(shards, direction)
            if (
                trial.objective
                <= objective_history[-1] + 1e-4 * direction @ gradient_products + 1e-12
            ):
                break
            direction = direction / 2
        objective_history.append(trial.objective)
    raise ArithmeticError(
        f"the linear fit has not converged after {_MAX_ITERATIONS} iterations"
    )


def _lbfgs_direction(gram_matrix: np.ndarray) -> np.ndarray:
    """Compute the quasi-Newton direction as coefficients of the basis vectors, using the two-loop recursion."""
    coefficients = np.zeros(len(gram_matrix))
    coefficients[-1] = -1
    step_indices = range(0, len(gram_matrix) - 1, 2)
    alphas = {}
    for i in reversed(step_indices):
        alphas[i] = coefficients @ gram_matrix[i] / gram_matrix[i, i + 1]
        coefficients[i + 1] -= alphas[i]
    if step_indices:
        coefficients *= gram_matrix[-3, -2] / gram_matrix[-2, -2]
    for i in step_indices:
        coefficients[i] += (
            alphas[i] - coefficients @ gram_matrix[i + 1] / gram_matrix[i, i + 1]
        )
    return coefficients
