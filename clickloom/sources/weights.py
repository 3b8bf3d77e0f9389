"""Saving and loading weights and models.

Weights are stored in two Parquet tables: ``embeddings`` (table_name, token, linear_weight, embedding) and
``layers`` (layer, kernel, bias). A model folder also records their sizes and the model definition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom import runtime
from clickloom.features import Feature, get_table_dims
from clickloom.functions import sql
from clickloom.model import Model
from clickloom.networks.examples import to_arrow_lists
from clickloom.networks.layers import Layers
from clickloom.operators.blocks import EMBEDDING_KEY, EmbeddingTable
from clickloom.operators.encoding import Encoders
from clickloom.operators.lookup import (
    Lookup,
    NamedTables,
    measure_size_bytes,
    row_size_expression,
)
from clickloom.operators.scoring import Predictor, dry_run
from clickloom.sources import outputs
from clickloom.sources.tables import (
    EMBEDDING_WEIGHTS,
    EXTRA_EMBEDDING_WEIGHTS,
    EXTRA_LAYER_WEIGHTS,
    LAYER_WEIGHTS,
)

# Every task holds a model's layers in memory. Their size depends only on the model, not on the data.
MAX_LAYER_BYTES = 1 << 30


def validate_embedding_tables(
    embeddings: DataFrame, dims: Mapping[str, int]
) -> tuple[DataFrame, dict[str, int]]:
    """Return the rows and byte sizes of the embedding tables in ``dims``, raising on a dimension mismatch."""
    df = embeddings.filter(sql.is_in("table_name", dims))
    mismatch_expr = f"bool_or(NOT array_size(embedding) <=> {sql.nested_literal(dict(dims), 'map<string, int>')}[table_name])"
    table_stats = (
        df.groupBy("table_name")
        .agg(F.expr(mismatch_expr), F.expr(f"sum({row_size_expression(df)})"))
        .collect()
    )
    if invalid_table := min(
        (name for name, has_mismatch, _ in table_stats if has_mismatch), default=None
    ):
        raise ValueError(
            f"embedding table {invalid_table} holds vectors whose length is not {dims[invalid_table]}"
        )
    return df, {name: size for name, _, size in table_stats}


def build_embedding_lookup(embeddings: DataFrame, dims: Mapping[str, int]) -> Lookup:
    """Validate the embedding tables in ``dims`` and build a lookup keyed by table name and token."""
    df, sizes = validate_embedding_tables(embeddings, dims)
    return Lookup(df, *EMBEDDING_KEY, size_bytes=sum(sizes.values()))


def build_embedding_table(
    embeddings: DataFrame, dims: Mapping[str, int]
) -> EmbeddingTable:
    """Validate the embedding tables in ``dims`` and prepare them for scoring or training."""
    df, sizes = validate_embedding_tables(embeddings, dims)
    return EmbeddingTable(
        df.selectExpr(
            *EMBEDDING_KEY, "concat(array(linear_weight), embedding) AS weights"
        ),
        sizes,
    )


def build_feature_tables(
    embeddings: DataFrame, features: Sequence[Feature]
) -> NamedTables:
    """Validate the features' embedding tables against their declared dimensions and prepare them for assembly."""
    embedding_table = build_embedding_table(embeddings, get_table_dims(features))
    return NamedTables(embedding_table.rows, embedding_table.sizes)


def collect_layer_arrays(layers: DataFrame, *scopes: str) -> Layers:
    """Collect the layers named ``<scope>/...`` to the driver as NumPy arrays."""
    scoped_df = layers.filter(
        " OR ".join(f"startswith(layer, {sql.text(scope + '/')})" for scope in scopes)
        or "false"
    )
    if measure_size_bytes(scoped_df) > MAX_LAYER_BYTES:
        raise ValueError(
            f"the layers of {scopes} take more than {MAX_LAYER_BYTES} bytes"
        )
    table, arrays = scoped_df.toArrow(), {}
    for name, kernel, bias in zip(
        table["layer"].to_pylist(), table["kernel"], table["bias"]
    ):
        widths = set(kernel.values.value_lengths().to_pylist()) or {0}
        if len(widths) > 1:
            raise ValueError(f"the kernel rows of layer {name} differ in length")
        arrays[name, "kernel"] = (
            kernel.values.flatten().to_numpy().reshape(len(kernel), widths.pop())
        )
        arrays[name, "bias"] = bias.values.to_numpy()
    return arrays


@dataclass(frozen=True)
class Weights:
    """The embedding and layer tables of one model, or of several models that share embeddings."""

    embeddings: DataFrame
    layers: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, extra: bool = False) -> Weights:
        """Read weights from the input tables, including the extra weight tables if ``extra`` is set."""
        embeddings = EMBEDDING_WEIGHTS.read(spark, data_dir)
        layers = LAYER_WEIGHTS.read(spark, data_dir)
        if extra:
            embeddings = embeddings.union(EXTRA_EMBEDDING_WEIGHTS.read(spark, data_dir))
            layers = layers.union(EXTRA_LAYER_WEIGHTS.read(spark, data_dir))
        return cls(embeddings, layers)

    @classmethod
    def of(cls, predictor: Predictor) -> Weights:
        """Convert a predictor's weights to the storage schema."""
        df = predictor.embeddings.rows
        embeddings = df.selectExpr(
            *EMBEDDING_KEY,
            "float(weights[0]) AS linear_weight",
            "cast(slice(weights, 2, size(weights)) AS array<float>) AS embedding",
        )
        return cls(embeddings, layers_to_dataframe(df.sparkSession, predictor.layers))

    def needed_by(self, *models: Model) -> tuple[EmbeddingTable, Layers]:
        """Return the models' validated embedding tables and any layers saved under their scopes."""
        scopes = {
            name.partition("/")[0]
            for model in models
            for name, _ in dry_run(model, {}, seed=0)[0]
        }
        dims = get_table_dims(
            [feature for model in models for feature in model.features]
        )
        embeddings, layers = runtime.run_concurrently(
            self.layers.sparkSession,
            lambda: build_embedding_table(self.embeddings, dims).prepare(),
            lambda: collect_layer_arrays(self.layers, *sorted(scopes)),
        )
        return embeddings, layers

    def predictors(self, *models: Model) -> list[Predictor]:
        """Build predictors for models that share embeddings, raising on missing layers or shape mismatches."""
        embeddings, layers = self.needed_by(*models)
        return [
            Predictor(model, embeddings, dry_run(model, layers)[0]) for model in models
        ]

    def predictor(self, model: Model) -> Predictor:
        """Build a predictor for a single model; see ``predictors``."""
        return self.predictors(model)[0]

    def sizes(self) -> dict[str, list[int]]:
        """Return the vector and element counts of each embedding table, kernel and bias."""
        embedding_sizes_df = self.embeddings.selectExpr(
            "'embedding ' || table_name AS part",
            "1 AS vectors",
            "size(embedding) AS numbers",
        )
        layer_sizes_df = self.layers.selectExpr(
            "stack(2, 'kernel ' || layer, size(kernel), size(flatten(kernel)), 'bias ' || layer, 1, size(bias))"
        )
        totals_df = (
            embedding_sizes_df.union(layer_sizes_df)
            .groupBy("part")
            .agg(F.expr("array(sum(vectors), sum(numbers))"))
        )
        return dict(totals_df.collect())

    def save(
        self, folder: str, vocabulary: DataFrame | None = None, **metadata: Any
    ) -> None:
        """Write a new version to a model folder; readers load the previous one until it is committed."""
        spark = self.layers.sparkSession
        pending_version = outputs.PendingVersion(spark, folder)
        tables = {
            "embeddings": self.embeddings,
            "layers": self.layers,
            "vocabulary": vocabulary,
        }
        writes = (
            partial(pending_version.add, df, table_name)
            for table_name, df in tables.items()
            if df is not None
        )
        sizes, *_ = runtime.run_concurrently(spark, self.sizes, *writes)
        pending_version.commit(sizes=sizes, **metadata)

    @classmethod
    def load(cls, spark: SparkSession, version: outputs.Version) -> Weights:
        """The weights of one version of a model folder, refused unless they have the recorded sizes."""
        weights = cls(
            version.table(spark, "embeddings"), version.table(spark, "layers")
        )
        expected = version.manifest(spark)["sizes"]
        actual = weights.sizes()
        mismatches = sorted(
            name
            for name in expected.keys() | actual.keys()
            if expected.get(name) != actual.get(name)
        )
        if mismatches:
            raise ValueError(
                f"{version.path} does not have the recorded sizes of {', '.join(mismatches[:5])}"
            )
        return weights


def layers_to_dataframe(spark: SparkSession, layers: Layers) -> DataFrame:
    """Convert layers to the storage schema; a missing kernel or bias becomes an empty array."""
    names = sorted({name for name, _ in layers})
    if not names:
        return spark.createDataFrame([], LAYER_WEIGHTS.schema)

    def build_column(param: str, default: np.ndarray) -> pa.Array:
        return pa.concat_arrays(
            [
                to_arrow_lists(
                    layers.get((name, param), default).astype(np.float32)[None]
                )
                for name in names
            ]
        )

    kernels = build_column("kernel", np.empty((0, 0)))
    biases = build_column("bias", np.empty(0))
    return spark.createDataFrame(
        pa.table({"layer": names, "kernel": kernels, "bias": biases})
    )


def save_model(predictor: Predictor, folder: str) -> None:
    """Save everything needed for scoring: weights, feature definitions and encoders."""
    encoders = predictor.encoders
    metadata = {
        "model": predictor.model.to_json(),
        "derived": dict(encoders.derived),
        "coded": dict(encoders.coded),
    }
    Weights.of(predictor).save(folder, encoders.vocabulary, **metadata)


def load_model(spark: SparkSession, folder: str) -> Predictor:
    """Load the latest committed model written to a folder by ``save_model``."""
    version = outputs.latest(spark, folder)
    manifest = version.manifest(spark)
    if "model" not in manifest:
        raise ValueError(
            f"{version.path} holds weights only; use Weights.load and declare the model"
        )
    vocabulary = version.table(spark, "vocabulary") if manifest["coded"] else None
    predictor = Weights.load(spark, version).predictor(
        Model.from_json(manifest["model"])
    )
    return replace(
        predictor, encoders=Encoders(manifest["derived"], manifest["coded"], vocabulary)
    )
