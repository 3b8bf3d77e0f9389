"""Full-batch gradient descent for continuing to train a saved model.

Each task computes partial gradient sums per weight row. These are aggregated and joined to the
weight table to apply the update. All arithmetic uses double precision, so the result does not
depend on partitioning. Tokens without a row in the weight table keep zero weights.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom import runtime
from clickloom.functions import sql, vectors
from clickloom.networks.layers import Layers
from clickloom.operators import scoring
from clickloom.operators.blocks import EMBEDDING_KEY, EmbeddingTable
from clickloom.operators.scoring import Predictor
from clickloom.training import sums
from clickloom.training.checkpoints import (
    Checkpoints,
    checksum,
    layer_digest,
    table_digest,
)
from clickloom.training.sums import IS_EMBEDDING, LAYERS, LOSS


@dataclass(frozen=True)
class DescentConfig:
    """Hyperparameters for full-batch gradient descent.

    Attributes:
        steps: The number of gradient steps.
        linear_rate: The learning rate for per-value linear weights.
        embedding_rate: The learning rate for embeddings.
        layer_rate: The learning rate for layers; 0 freezes them.
        initial_squares: If set, use Adagrad on the summed loss with this initial accumulator
            value. Otherwise, use plain gradient descent on the mean loss.
    """

    steps: int = 5
    linear_rate: float = 0.01
    embedding_rate: float = 0.01
    layer_rate: float = 0.01
    initial_squares: float | None = None


@dataclass(frozen=True)
class DescentResult:
    """The final model and a history of ``(completed steps, mean loss, gradient norm)`` tuples."""

    predictor: Predictor
    history: list[tuple[int, float, float]]


def run_gradient_descent(
    initial_predictor: Predictor,
    train_df: DataFrame,
    key_col: str,
    config: DescentConfig = DescentConfig(),
    checkpoint_dir: str | None = None,
    measure_last: bool = False,
) -> DescentResult:
    """Run gradient descent on labelled rows, resuming from any checkpoint without repeating an update.

    The history records metrics before each step; ``measure_last`` adds a pass to evaluate the final weights.
    """
    spark = train_df.sparkSession
    model = initial_predictor.model
    passthrough_cols = [key_col, *(task.label for task in model.tasks)]
    examples_df = runtime.materialize_unless_scan(
        scoring.encode(
            initial_predictor.encoders.apply(train_df, key_col),
            model.features,
            passthrough_cols,
        )
    )
    (count, examples_digest), embeddings_digest = runtime.run_concurrently(
        spark,
        lambda: examples_df.selectExpr(
            "count(*)", checksum(examples_df.columns)
        ).collect()[0],
        lambda: table_digest(initial_predictor.embeddings.rows),
    )
    if not count:
        return DescentResult(initial_predictor, [])
    trainable_layers = sums.trainable_layers(model, initial_predictor.layers)
    # The tables keep their initial rows, but double precision makes them twice as large.
    table_sizes = {
        table: 2 * size for table, size in initial_predictor.embeddings.sizes.items()
    }
    fingerprint = (
        model.to_json(),
        asdict(config),
        examples_digest,
        embeddings_digest,
        layer_digest(initial_predictor.layers),
    )
    checkpoints = Checkpoints(spark, checkpoint_dir, *fingerprint)

    def load_state(checkpoint_df: DataFrame) -> tuple[Predictor, tuple[float, float]]:
        embeddings = EmbeddingTable(
            checkpoint_df.filter(IS_EMBEDDING).select(*EMBEDDING_KEY, "weights"),
            table_sizes,
        )
        non_embedding_df = checkpoint_df.filter(f"NOT ({IS_EMBEDDING})").select(
            *EMBEDDING_KEY, "weights"
        )
        layer_rows, metrics, _ = runtime.run_concurrently(
            spark,
            non_embedding_df.toArrow,
            lambda: _loss_and_norm(checkpoint_df, count),
            embeddings.prepare,
        )
        layers = initial_predictor.layers | sums.rows_to_layers(
            layer_rows, trainable_layers
        )
        return replace(initial_predictor, embeddings=embeddings, layers=layers), metrics

    def compute_gradient(predictor: Predictor) -> DataFrame:
        return sums.sum_gradients(
            sums.partial_gradients(predictor, examples_df, key_col, count)
        ).drop("uses")

    # Each checkpoint stores the gradient applied in its step and the metrics of all previous steps.
    state_df, predictor, metrics_history = (
        _initial_state(initial_predictor, trainable_layers),
        initial_predictor,
        [],
    )
    if latest_checkpoint := checkpoints.latest():
        state_df, progress = latest_checkpoint
        predictor, metrics = load_state(state_df)
        metrics_history = [*progress["measurements"], metrics]
    while len(metrics_history) < config.steps:
        gradient_df = compute_gradient(predictor)
        state_df = checkpoints.save(
            _apply_gradient(state_df, gradient_df, config, count),
            measurements=metrics_history,
        )
        if predictor is not initial_predictor:
            predictor.embeddings.release()
        predictor, metrics = load_state(state_df)
        metrics_history.append(metrics)
    if measure_last:
        metrics_history.append(_loss_and_norm(compute_gradient(predictor), count))
    return DescentResult(
        predictor,
        [(step, loss, norm) for step, (loss, norm) in enumerate(metrics_history)],
    )


def _initial_state(predictor: Predictor, layers: Layers) -> DataFrame:
    embeddings_df = predictor.embeddings.rows.selectExpr(
        *EMBEDDING_KEY, "cast(weights AS array<double>) AS weights"
    )
    layer_rows = sums.layers_to_rows("weights", layers)
    return embeddings_df.union(
        embeddings_df.sparkSession.createDataFrame(layer_rows)
    ).selectExpr("*", "array_repeat(0D, size(weights)) AS squares")


def _apply_gradient(
    state_df: DataFrame, gradient_df: DataFrame, config: DescentConfig, count: int
) -> DataFrame:
    rate_expr = f"""CASE
        WHEN table_name = {sql.text(LAYERS)} THEN {sql.number(config.layer_rate)}
        WHEN k = 0 THEN {sql.number(config.linear_rate)}
        ELSE {sql.number(config.embedding_rate)} END"""
    scale_expr = (
        f"{count}D"
        if config.initial_squares is None
        else f"sqrt({sql.number(config.initial_squares)} + squares[k])"
    )
    grad_expr = "coalesce(gradient[k], 0D)"
    return (
        state_df.drop("gradient")
        .join(gradient_df, EMBEDDING_KEY, "left")
        .withColumn(
            "squares",
            F.expr(
                f"transform(squares, (total, k) -> total + {grad_expr} * {grad_expr})"
            ),
        )
        .withColumn(
            "weights",
            F.expr(
                f"transform(weights, (weight, k) -> weight - {rate_expr} * {grad_expr} / {scale_expr})"
            ),
        )
    )


def _loss_and_norm(gradient_df: DataFrame, count: int) -> tuple[float, float]:
    is_loss = f"table_name = {sql.text(LOSS)}"
    loss, squared_norm = gradient_df.selectExpr(
        f"sum(gradient[0]) FILTER (WHERE {is_loss})",
        f"coalesce(sum({vectors.squared_norm('gradient')}) FILTER (WHERE NOT {is_loss}), 0D)",
    ).collect()[0]
    return loss / count, squared_norm**0.5 / count
