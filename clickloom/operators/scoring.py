"""Batch scoring: a model with its weights, applied to a table."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.features import (
    Category,
    CategoryList,
    Dense,
    Feature,
    build_input_expressions,
    filter_by_type,
)
from clickloom.functions import sql
from clickloom.model import Model
from clickloom.networks.examples import (
    EncodedExamples,
    LocalEmbeddings,
    chunks,
    row_width,
    to_arrow_lists,
)
from clickloom.networks.inputs import Inputs, PaddedSequence
from clickloom.networks.layers import Layers
from clickloom.operators.blocks import EmbeddingTable
from clickloom.operators.encoding import Encoders


def encode(
    rows: DataFrame, features: Sequence[Feature], keep: Sequence[str]
) -> DataFrame:
    """The ``keep`` columns and the model inputs of raw rows; needs no shuffle and suits streams."""
    inputs = (
        f"{value} AS {sql.name(name)}"
        for name, value in build_input_expressions(features).items()
    )
    return rows.selectExpr(*map(sql.name, keep), *inputs)


def dry_run(
    model: Model, layers: Layers, seed: int | None = None
) -> tuple[Layers, dict[str, str]]:
    """Run one blank example: returns the layers that the model uses and the types of its outputs.

    Layers of the wrong size are refused. So are absent ones, unless ``seed`` is given to create them.
    """
    width = row_width(model.features)
    lists = {
        feature.name: PaddedSequence(
            np.zeros((1, length, width)), np.ones((1, length), bool), None
        )
        for feature in filter_by_type(model.features, CategoryList)
        for length in [feature.maxlen or 2]
    }
    singles = np.zeros((1, len(filter_by_type(model.features, Category)), width))
    numbers = np.zeros(
        (1, sum(feature.width for feature in filter_by_type(model.features, Dense)))
    )
    random = None if seed is None else np.random.default_rng(seed)
    net = model.net(dict(layers), create=random)
    outputs = model.forward(net, Inputs(model.features, singles, lists, numbers))
    depths = {
        name: np.ndim(value[0] if isinstance(value, tuple) else value) - 1
        for name, value in outputs.items()
    }
    return net.used, {
        name: "array<" * depth + "double" + ">" * depth
        for name, depth in depths.items()
        if depth >= 0
    }


@dataclass(frozen=True)
class Predictor:
    """A model and its weights.

    The layers have a size fixed by the model and are held as arrays. The embeddings grow with the
    data and stay a table, whose column ``weights`` holds the linear weight and then the embedding.
    """

    model: Model
    embeddings: EmbeddingTable
    layers: Layers
    encoders: Encoders = field(default_factory=Encoders)

    def predict(
        self, rows: DataFrame, keep: Sequence[str], outputs: Sequence[str] = ()
    ) -> DataFrame:
        """The ``keep`` columns of raw rows, their key first, and ``outputs``, by default each task's pred."""
        return self.score(
            encode(self.encoders.apply(rows, keep[0]), self.model.features, keep),
            keep,
            outputs,
        )

    def score(
        self, examples: DataFrame, keep: Sequence[str], outputs: Sequence[str] = ()
    ) -> DataFrame:
        """As ``predict``, for rows that are already encoded."""
        outputs = outputs or [task.output("pred") for task in self.model.tasks]
        return score_models(
            examples, keep, [(self, {output: output for output in outputs})]
        )


def score_models(
    examples: DataFrame,
    keep: Sequence[str],
    wanted: Sequence[tuple[Predictor, Mapping[str, str]]],
) -> DataFrame:
    """Score encoded rows with models that share features and embeddings, looking these up once.

    Each predictor comes with the columns that it fills, as ``{column: output}``.
    """
    keep, embeddings, features = (
        list(keep),
        wanted[0][0].embeddings,
        wanted[0][0].model.features,
    )
    needed = examples.selectExpr(
        *map(sql.name, dict.fromkeys([*keep, *build_input_expressions(features)]))
    )
    types = {column: needed.schema[column].dataType.simpleString() for column in keep}
    parts = []
    for predictor, columns in wanted:
        if (
            predictor.embeddings is not embeddings
            or predictor.model.features != features
        ):
            raise ValueError(
                "models scored together must share their features and embeddings"
            )
        layers, offered = dry_run(predictor.model, predictor.layers)
        if unknown := set(columns.values()) - set(offered):
            raise ValueError(
                f"{predictor.model.family} has no output {sorted(unknown)}, only {sorted(offered)}"
            )
        types.update((column, offered[output]) for column, output in columns.items())
        parts.append(_ScoringSpec(predictor.model, layers, dict(columns)))
    shared = examples.sparkSession.sparkContext.broadcast(parts)

    def work(
        batches: Iterator[pa.Table], vectors: LocalEmbeddings
    ) -> Iterator[pa.Table]:
        return (
            _score_batch(
                rows, EncodedExamples(rows, features, vectors), keep, shared.value
            )
            for rows in batches
        )

    schema = ", ".join(
        f"{sql.name(column)} {data_type}" for column, data_type in types.items()
    )
    return embeddings.map_batches(needed, keep[0], features, work, schema)


def score_block(
    rows: pa.Table,
    examples: EncodedExamples,
    keep: Sequence[str],
    model: Model,
    layers: Layers,
) -> pa.Table:
    """Within a task: the ``keep`` columns of the ``rows`` of some examples, and each task's pred."""
    preds = [task.output("pred") for task in model.tasks]
    return _score_batch(
        rows,
        examples,
        list(keep),
        [_ScoringSpec(model, layers, dict(zip(preds, preds)))],
    )


@dataclass(frozen=True)
class _ScoringSpec:
    """What tasks need of one model: its layers, and the output that fills each of its columns."""

    model: Model
    layers: Layers
    columns: dict[str, str]

    @cached_property
    def _precise_layers(self) -> Layers:
        return {key: value.astype(np.float64) for key, value in self.layers.items()}

    def fill(self, inputs: Inputs) -> dict[str, pa.Array]:
        outputs = self.model.forward(self.model.net(self._precise_layers), inputs)
        return {
            column: _to_column(outputs[output])
            for column, output in self.columns.items()
        }


def _score_batch(
    rows: pa.Table,
    examples: EncodedExamples,
    keep: list[str],
    parts: Sequence[_ScoringSpec],
) -> pa.Table:
    order, scored = list(chunks(examples)), []
    for chosen in order:
        columns = {}
        for part in parts:
            columns.update(part.fill(examples.inputs(chosen)[0]))
        scored.append(pa.table(columns))
    kept = rows.select(keep).take(np.concatenate(order))
    filled = pa.concat_tables(scored)
    return pa.table(
        [*kept.columns, *filled.columns], [*keep, *filled.column_names]
    ).combine_chunks()


def _to_column(result: np.ndarray | tuple[np.ndarray, np.ndarray]) -> pa.Array:
    return (
        to_arrow_lists(*result) if isinstance(result, tuple) else to_arrow_lists(result)
    )
