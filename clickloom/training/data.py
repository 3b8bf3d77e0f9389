"""Staging and batching of encoded training examples."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from threading import Lock
from weakref import WeakValueDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom import runtime
from clickloom.features import CategoryList, build_input_expressions, filter_by_type
from clickloom.functions import sql
from clickloom.model import Model
from clickloom.operators import scoring
from clickloom.operators.blocks import count_token_uses
from clickloom.operators.encoding import Encoders
from clickloom.operators.sampling import TRAIN, VALIDATION
from clickloom.sources import files
from clickloom.training.checkpoints import checksum

# Below this row count, a separate task is not worth the overhead.
_MIN_ROWS_PER_TASK = 2048
# Up to this batch size, splitting a batch across tasks saves less time than the two shuffles it requires.
_SINGLE_TASK_ROWS = 4096
# Approximate number of rows each task sorts and writes into the per-batch partition folders.
_REPARTITION_ROWS = 1 << 16


@dataclass(frozen=True)
class TrainingSet:
    """Encoded rows of all subsets; models with the same inputs can share them.

    Attributes:
        examples: The model inputs and passthrough (``carried``) columns of all rows.
        fitted: The key, labels, sample weight and model inputs of the training rows.
        tokens: The ``(table_name, token)`` pairs in the training rows, with their counts in ``uses``.
        mass: The total sample weight of the training rows.
        checksum: A checksum of the training rows.
        cut: A weak cache of batches packed into blocks, shared by models that train concurrently.
    """

    examples: DataFrame
    fitted: DataFrame
    tokens: DataFrame
    encoders: Encoders
    carried: list[str]
    weight: str | None
    train_rows: int
    validation_rows: int
    mass: float
    label_means: dict[str, float]
    checksum: int
    cut: WeakValueDictionary = field(default_factory=WeakValueDictionary)
    _dealt: dict[int, DataFrame] = field(default_factory=dict)
    _dealing: Lock = field(default_factory=Lock)

    @property
    def key(self) -> str:
        """The unique row key, which is the first passthrough (``carried``) column."""
        return self.carried[0]

    def validation(self) -> TrainingSet:
        """Return a copy with ``fitted`` replaced by the validation rows, so that they can be batched."""
        validation_df = self.examples.filter(
            f"subset = {sql.text(VALIDATION)}"
        ).selectExpr(*map(sql.name, self.fitted.columns))
        reset_fields = {"cut": WeakValueDictionary(), "_dealt": {}, "_dealing": Lock()}
        return replace(
            self, fitted=validation_df, train_rows=self.validation_rows, **reset_fields
        )

    def tasks(self, batches: int) -> int:
        """Return the number of tasks per batch, given the total number of ``batches``."""
        spark = self.fitted.sparkSession
        batch_size = self.train_rows / batches
        parallelism = min(
            spark.sparkContext.defaultParallelism,
            math.ceil(batch_size / _MIN_ROWS_PER_TASK),
        )
        return max(
            parallelism if batch_size > _SINGLE_TASK_ROWS else 1,
            math.ceil(batch_size / runtime.BLOCK_ROWS.of(spark)),
        )

    def batch(self, number: int, batches: int) -> DataFrame:
        """Return one training batch out of ``batches``. Rows are assigned by key hash, with one folder per batch."""
        return self.batches([number], batches).drop("_batch")

    def batches(self, numbers: Sequence[int], batches: int) -> DataFrame:
        """Return the batches listed in ``numbers`` out of ``batches``, with each row's batch number in ``_batch``."""
        with self._dealing:
            if batches not in self._dealt:
                with runtime.wide_rows(self.fitted.sparkSession):
                    self._dealt[batches] = files.materialize(
                        self._deal(batches), "batches", ["_batch"]
                    )
        return self._dealt[batches].filter(F.col("_batch").isin(*numbers))

    def _deal(self, batches: int) -> DataFrame:
        """Assign each training row a ``_batch``. Each partition holds one task's shard of several batches."""
        tasks_per_batch = self.tasks(batches)
        num_cores = self.fitted.sparkSession.sparkContext.defaultParallelism
        num_groups = min(
            math.ceil(
                max(self.train_rows / _REPARTITION_ROWS, num_cores) / tasks_per_batch
            ),
            batches,
        )
        bucket_expr = f"int(pmod(xxhash64({sql.name(self.key)}, 'deal'), {batches * tasks_per_batch}))"
        batch_expr = f"{bucket_expr} % {batches}"
        partition_id = F.expr(
            f"{batch_expr} % {num_groups} * {tasks_per_batch} + int({bucket_expr} div {batches})"
        )
        return self.fitted.repartitionById(
            num_groups * tasks_per_batch, partition_id
        ).withColumn("_batch", F.expr(batch_expr))


def stage(
    df: DataFrame,
    key: str,
    model: Model,
    *,
    encoders: Encoders = Encoders(),
    keep: Sequence[str] = (),
    weight: str | None = None,
) -> TrainingSet:
    """Encode labelled rows for a model, and count the training rows and their tokens.

    Args:
        df: One row per ``key``. The ``subset`` column marks the training rows; if it is absent, all rows are used.
        encoders: Applied to the input first, and reused by the trained model at scoring time.
        keep: Additional columns to pass through to the predictions.
        weight: The column with each row's sample weight in the loss.
    """
    if "subset" not in df.columns:
        df = df.withColumn("subset", F.lit(TRAIN))
    labels = [task.label for task in model.tasks]
    train_cols = [key, *labels, *([weight] if weight else [])]
    passthrough_cols = list(dict.fromkeys([*train_cols, "subset", *keep]))
    encoded_df = scoring.encode(
        encoders.apply(df, key), model.features, passthrough_cols
    )
    # List features are split, masked and hashed per element, so recomputing them costs more than reading them back.
    has_lists = bool(filter_by_type(model.features, CategoryList))
    with runtime.wide_rows(df.sparkSession):
        examples_df = (
            files.materialize(encoded_df, "rows")
            if has_lists
            else runtime.materialize_unless_scan(encoded_df)
        )
    train_cols += build_input_expressions(model.features)

    is_train = f"subset = {sql.text(TRAIN)}"
    weight_expr = f"if({is_train}, double({sql.name(weight) if weight else 1}), NULL)"
    summary_df = examples_df.selectExpr(
        f"count_if({is_train})",
        f"count_if(subset = {sql.text(VALIDATION)})",
        f"coalesce(sum({weight_expr}), 0D)",
        f"coalesce({checksum(train_cols)} FILTER (WHERE {is_train}), 0)",
        *(
            f"try_divide(sum({weight_expr} * {sql.name(label)}), sum({weight_expr}))"
            for label in labels
        ),
    )
    with runtime.wide_rows(df.sparkSession):
        (train_rows, validation_rows, total_weight, digest, *means), tokens_df = (
            runtime.run_concurrently(
                df.sparkSession,
                summary_df.first,
                lambda: files.materialize(
                    count_token_uses(examples_df.filter(is_train), model.features),
                    "tokens",
                ),
            )
        )
    return TrainingSet(
        examples=examples_df,
        fitted=examples_df.filter(is_train).selectExpr(*map(sql.name, train_cols)),
        tokens=tokens_df,
        encoders=encoders,
        carried=passthrough_cols,
        weight=weight,
        train_rows=train_rows,
        validation_rows=validation_rows,
        mass=total_weight,
        label_means={
            label: mean for label, mean in zip(labels, means) if mean is not None
        },
        checksum=digest,
    )
