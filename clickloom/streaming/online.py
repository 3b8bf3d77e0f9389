"""An online linear click model that scores each day of a stream before training on it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom import runtime
from clickloom.functions import interactions, scalars, sql
from clickloom.operators.fields import aggregate_fields, stack
from clickloom.operators.lookup import Lookup
from clickloom.sources import outputs
from clickloom.sources.batch_table import BatchTable

_WEIGHTS_SCHEMA = "feature string, token string, weight double, squares double, age int"
_BIAS = "_bias"


@dataclass(frozen=True)
class _DailyUpdate:
    """One day's training update: its row count and the version storing its predictions and updated weights."""

    day: str
    rows: int
    version: outputs.Version


class OnlineLearner:
    """Trains a bias and one weight per feature value, all initialized to 0, with one Adagrad step per day.

    ``schema`` lists the columns in order: key, day (a string of digits), label, then the features.
    Incoming rows are stored partitioned by day. If late rows arrive for a day already trained on, that
    day and all later days are retrained from the preceding weights, so the result is independent of
    arrival order. Each day's predictions and updated weights are committed atomically as one version.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        learning_rate: float = 0.1,
        initial_squares: float = 0.1,
    ):
        self.spark = spark
        self.rate = learning_rate
        self.initial_squares = initial_squares
        empty_df = runtime.create_small_dataframe(spark, [], schema)
        self.key, self.day, self.label, *self.features = empty_df.columns
        self._predicted = (
            f"{empty_df.select(self.key, self.day).schema.toDDL()}, pred double"
        )
        self._arrived = BatchTable(
            spark, f"{folder}/arrived", schema, partition=sql.name(self.day)
        )
        self._folder, self._lessons = f"{folder}/days", []
        for version in outputs.list_versions(spark, self._folder):
            manifest = version.manifest(spark)
            self._forget_from(manifest["day"])
            self._lessons.append(
                _DailyUpdate(manifest["day"], manifest["rows"], version)
            )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Ingest a batch and train on every new or changed day; usable as a ``foreachBatch`` callback."""
        self._arrived.write(batch_df.distinct(), batch_id)
        trained_counts = {update.day: update.rows for update in self._lessons}
        current_counts = self._sizes(
            self._arrived.partitions_of(batch_df) & trained_counts.keys()
        )
        if changed_days := [
            day for day, size in current_counts.items() if size != trained_counts[day]
        ]:
            self._forget_from(min(changed_days))
        days = self._arrived.partitions()
        if pending_days := days - {update.day for update in self._lessons}:
            self._forget_from(min(pending_days))
            for day, size in sorted(
                self._sizes({day for day in days if day >= min(pending_days)}).items()
            ):
                self._learn(day, size)

    def weights(self) -> DataFrame:
        """Return the latest ``weight`` and sum of squared gradients (``squares``) per ``feature`` and ``token``."""
        updates_df = runtime.read_parquet_folders(
            self.spark,
            [f"{update.version.path}/weights" for update in self._lessons],
            _WEIGHTS_SCHEMA,
        )
        return updates_df.groupBy("feature", "token").agg(
            *(F.max_by(column, "age").alias(column) for column in ("weight", "squares"))
        )

    def predictions(self) -> DataFrame:
        """Return the key, day and ``pred`` of every row from the days trained on so far."""
        paths = [f"{update.version.path}/predictions" for update in self._lessons]
        return runtime.read_parquet_folders(self.spark, paths, self._predicted)

    def _forget_from(self, day: str) -> None:
        self._lessons = [update for update in self._lessons if update.day < day]

    def _sizes(self, days: set[str]) -> dict[str, int]:
        keys_df = (
            self._arrived.read(partitions=days).select(self.day, self.key).distinct()
        )
        return dict(keys_df.groupBy(self.day).count().collect()) if days else {}

    def _learn(self, day: str, size: int) -> None:
        day_df = (
            self._arrived.read(partitions=[day])
            .distinct()
            .selectExpr("*", f"'' AS {_BIAS}")
        )
        fields = [*self.features, _BIAS]
        weights_df = self.weights()
        weight_lookup = Lookup(weights_df.drop("squares"), "feature", "token")
        pred_expr = scalars.sigmoid(interactions.linear_term("weight"))
        pending_version = outputs.PendingVersion(self.spark, self._folder)
        scored_df = aggregate_fields(
            day_df, [self.key, self.day], fields, "", weight_lookup, pred=pred_expr
        )
        predictions_df = pending_version.add(scored_df, "predictions")

        errors_df = day_df.join(predictions_df.drop(self.day), self.key).withColumn(
            "error", F.col("pred") - day_df[self.label]
        )
        gradients_df = (
            stack(errors_df, fields, "error")
            .groupBy("feature", "token")
            .agg(F.sum("error").alias("slope"))
        )
        accumulator_expr = "coalesce(squares, 0D) + slope * slope"
        step_expr = f"{sql.number(self.rate)} * slope / sqrt({sql.number(self.initial_squares)} + {accumulator_expr})"
        updated_weights_df = gradients_df.join(
            weights_df, ["feature", "token"], "left"
        ).selectExpr(
            "feature",
            "token",
            f"coalesce(weight, 0D) - {step_expr} AS weight",
            f"{accumulator_expr} AS squares",
            f"{len(self._lessons)} AS age",
        )
        pending_version.add(updated_weights_df, "weights")
        self._lessons.append(
            _DailyUpdate(day, size, pending_version.commit(day=day, rows=size))
        )
