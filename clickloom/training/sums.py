"""Compute a model's gradient over a table of examples: tasks compute partial gradients, and Spark sums them.

Layers and the loss are stored as rows alongside the embeddings, so one aggregation covers the whole model. Each
task emits one row per distinct token, so frequent tokens do not skew the aggregation.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.features import Category, filter_by_type
from clickloom.functions import sql
from clickloom.model import Model
from clickloom.networks.examples import (
    EncodedExamples,
    LocalEmbeddings,
    chunks,
    row_width,
    to_arrow_lists,
)
from clickloom.networks.layers import Layers
from clickloom.operators.blocks import EMBEDDING_KEY
from clickloom.operators.scoring import Predictor

# Reserved ``table_name`` values for the layer and loss rows.
LAYERS, LOSS = "#layers", "#loss"
IS_EMBEDDING = f"NOT {sql.is_in('table_name', (LAYERS, LOSS))}"
# Layers are split into rows of at most this many values.
_LAYER_ROW_WIDTH = 1024
# Backpropagation keeps the hidden states of every slot; this many slots still fit in the CPU cache.
_GRADIENT_SLOTS = 2048


def trainable_layers(model: Model, layers: Layers) -> Layers:
    """Return all layers except the saved scaling layer, which is never trained."""
    return {key: value for key, value in layers.items() if key[0] != model.scale_layer}


def linear_tables(model: Model) -> list[str]:
    """Return the table names of the categorical features that add a linear term to the logit."""
    return [
        field.table
        for field in filter_by_type(model.features, Category)
        if field.linear and model.has_linear_term
    ]


def layers_to_rows(
    column: str, layers: Layers, loss: Sequence[float] = (0.0, 0.0)
) -> pa.Table:
    """Build ``(table_name, token, <column>)`` rows: the total loss and example weight, then the flattened layers."""
    parts = [np.array(loss, float)]
    for key in sorted(layers):
        parts += np.split(
            layers[key].ravel(),
            range(_LAYER_ROW_WIDTH, layers[key].size, _LAYER_ROW_WIDTH),
        )
    values = pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, parts)]), np.concatenate(parts)
    )
    return pa.table(
        [
            [LOSS] + [LAYERS] * (len(parts) - 1),
            list(map(str, range(len(parts)))),
            values,
        ],
        [*EMBEDDING_KEY, column],
    )


def rows_to_layers(rows: pa.Table, template: Layers) -> Layers:
    """Rebuild layers from the ``weights`` column written by ``layers_to_rows``, using the shapes of ``template``."""
    layer_rows = rows.filter(pc.equal(rows["table_name"], LAYERS))
    flat_values = pc.list_flatten(
        layer_rows["weights"].take(
            pc.sort_indices(layer_rows["token"].cast(pa.int64()))
        )
    ).to_numpy()
    return unflatten_layers(
        flat_values, {key: value.shape for key, value in template.items()}
    )


def unflatten_layers(
    flat_values: np.ndarray, shapes: Mapping[tuple[str, str], tuple[int, ...]]
) -> Layers:
    """Split a flat array into layers with the given ``shapes``, in sorted key order."""
    parts = np.split(
        flat_values,
        np.cumsum([math.prod(shapes[key]) for key in sorted(shapes)], dtype=int),
    )
    return {key: part.reshape(shapes[key]) for key, part in zip(sorted(shapes), parts)}


def block_gradient(
    labelled_rows: pa.Table,
    examples: EncodedExamples,
    model: Model,
    layers: Layers,
    weight_col: str | None,
) -> tuple[np.ndarray, Layers, np.ndarray]:
    """Return the loss gradients with respect to ``examples.stored`` and the layers, plus the total loss and weight."""
    layers = {key: value.astype(float, copy=False) for key, value in layers.items()}
    labels = np.array(
        [labelled_rows[task.label].to_numpy() for task in model.tasks], float
    )
    weights = (
        labelled_rows[weight_col].to_numpy().astype(float)
        if weight_col
        else np.ones(examples.size)
    )
    flat_indices = np.arange(examples.stored.size).reshape(examples.stored.shape)
    embedding_grads = np.zeros(flat_indices.size)
    layer_grads = defaultdict(float)
    totals = np.zeros(2)
    for chunk in chunks(examples, _GRADIENT_SLOTS):
        inputs, ids = examples.inputs(chunk)
        loss, grads = model.gradient(
            model.net(layers), inputs, labels[:, chunk], weights[chunk]
        )
        totals += loss, weights[chunk].sum()
        for key, grad in grads.layers.items():
            layer_grads[key] += grad
        for token_ids, grad in zip(
            ids, [grads.rows[:, : ids[0].shape[1]], *grads.lists.values()]
        ):
            np.add.at(
                embedding_grads, flat_indices.take(token_ids, 0).ravel(), grad.ravel()
            )
    return embedding_grads.reshape(flat_indices.shape), layer_grads, totals


def task_gradient(
    batches: Iterable[pa.Table],
    local_embeddings: LocalEmbeddings,
    model: Model,
    layers: Layers,
    weight_col: str | None = None,
) -> Iterator[pa.Table]:
    """Yield the model rows used by the examples, with their ``uses`` count and the ``gradient`` of the total loss."""
    layers = {key: value.astype(float) for key, value in layers.items()}
    width = row_width(model.features)
    embedding_grads = np.zeros((len(local_embeddings.table), width))
    use_counts = np.zeros(len(local_embeddings.table), np.int64)
    layer_grads = defaultdict(float)
    totals = np.zeros(2)
    for batch in batches:
        examples = EncodedExamples(batch, model.features, local_embeddings)
        batch_embedding_grads, batch_layer_grads, batch_totals = block_gradient(
            batch, examples, model, layers, weight_col
        )
        totals += batch_totals
        for key, grad in batch_layer_grads.items():
            layer_grads[key] += grad
        # Id 0 is reserved for padding and missing tokens, which have no row.
        embedding_grads[examples.used] += batch_embedding_grads[1:]
        use_counts[examples.used] += np.bincount(examples.ids)[1:]
    if layer_grads or use_counts.any():
        used_indices = np.flatnonzero(use_counts)
        used_rows = local_embeddings.table.take(used_indices).append_column(
            "uses", pa.array(use_counts[used_indices])
        )
        parts = [
            used_rows.append_column(
                "gradient", to_arrow_lists(embedding_grads[used_indices])
            ),
            layers_to_rows("gradient", layer_grads, totals),
        ]
        yield pa.concat_tables(parts, promote_options="permissive")


def partial_gradients(
    predictor: Predictor,
    examples: DataFrame,
    key: str,
    num_rows: int,
    weight_col: str | None = None,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Run ``task_gradient`` in each task, keeping the embeddings' ``passthrough_cols``. ``num_rows`` is approximate."""
    model = predictor.model
    embeddings = predictor.embeddings
    layers = predictor.layers
    columns = [*EMBEDDING_KEY, *passthrough_cols, "uses", "gradient"]

    def compute_gradients(
        batches: Iterator[pa.Table], local_embeddings: LocalEmbeddings
    ) -> Iterator[pa.Table]:
        return (
            grads.select(columns)
            for grads in task_gradient(
                batches, local_embeddings, model, layers, weight_col
            )
        )

    types = dict(embeddings.rows.dtypes) | {
        "uses": "bigint",
        "gradient": "array<double>",
    }
    schema = ", ".join(f"{column} {types[column]}" for column in columns)
    return embeddings.map_batches(
        examples, key, model.features, compute_gradients, schema, num_rows
    )


def sum_gradients(partials: DataFrame) -> DataFrame:
    """Sum ``uses`` and ``gradient`` by key. Each group has at most one row per task or block."""
    passthrough_cols = [
        column
        for column in partials.columns
        if column not in (*EMBEDDING_KEY, "uses", "gradient")
    ]
    merge_expr = "(sum, part) -> zip_with(sum, part, (a, b) -> a + b)"
    sum_expr = f"aggregate(slice(parts, 2, size(parts)), get(parts, 0), {merge_expr})"
    grouped = partials.groupBy(*EMBEDDING_KEY).agg(
        F.sum("uses").alias("uses"),
        F.collect_list("gradient").alias("parts"),
        *(
            F.first(column, ignorenulls=True).alias(column)
            for column in passthrough_cols
        ),
    )
    return grouped.selectExpr("* EXCEPT (parts)", f"{sum_expr} AS gradient")
