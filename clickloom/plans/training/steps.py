"""Steps shared by all training jobs: fit, save, predict and report."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame

from clickloom import runtime, training
from clickloom.features import Dense
from clickloom.functions import sql
from clickloom.model import Model, Task
from clickloom.operators import metrics, sampling, scaling
from clickloom.operators.scoring import Predictor
from clickloom.sources.outputs import Output
from clickloom.sources.weights import save_model
from clickloom.training import Settings, TrainingSet

HOLDOUT_FRACTION = 0.2
IS_TEST = f"subset = {sql.text(sampling.TEST)} AS is_test"
IS_VALIDATION = f"subset = {sql.text(sampling.VALIDATION)} AS is_validation"


def scaled_features(df: DataFrame, columns: Sequence[str]) -> list[Dense]:
    """Return dense features with min-max scaling ranges fitted on ``df``."""
    return [
        Dense(column, range=bounds)
        for column, bounds in scaling.fit_ranges(df, columns).items()
    ]


def fit(
    output: Output, model: Model, dataset: TrainingSet, settings: Settings, **start
) -> Predictor:
    """Train a model, writing checkpoints, settings and per-epoch losses to ``output``."""
    output.report("settings", asdict(settings))
    fit_result = training.fit(
        model, dataset, settings, output.path("checkpoints"), **start
    )
    output.report("losses", [asdict(epoch) for epoch in fit_result.history])
    return fit_result.predictor


def write_predictions_and_metrics(
    output: Output,
    scored_df: DataFrame,
    tasks: Sequence[Task],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Write predictions and report metrics for each task on each held-out subset."""
    with runtime.wide_rows(output.spark):
        predictions_df = output.table("predictions", scored_df)
    metrics_df = metrics.evaluate(
        predictions_df.filter(f"subset != {sql.text(sampling.TRAIN)}"),
        tasks,
        [*group_by, "subset"],
    )
    output.report("metrics", [row.asDict() for row in sorted(metrics_df.collect())])
    return predictions_df


def train(
    output: Output,
    model: Model,
    dataset: TrainingSet,
    settings: Settings,
    output_columns: Sequence[str] = (),
) -> DataFrame:
    """Train and save one model, and return its ``output_columns`` for the rows of all subsets."""
    predictor = fit(output, model, dataset, settings)
    predictions_df, _ = runtime.run_concurrently(
        output.spark,
        lambda: write_predictions_and_metrics(
            output,
            predictor.score(dataset.examples, dataset.carried, output_columns),
            model.tasks,
        ),
        lambda: save_model(predictor, output.path("model")),
    )
    return predictions_df


def train_models(
    output: Output, models: Sequence[Model], dataset: TrainingSet, settings: Settings
) -> DataFrame:
    """Like ``train``, for models that share inputs and tasks; each gets its own folder and ``model`` column value."""

    def train_and_score(model: Model) -> DataFrame:
        model_output = output.within(model.scope)
        predictor = fit(model_output, model, dataset, settings)
        save_model(predictor, model_output.path("model"))
        return predictor.score(dataset.examples, dataset.carried).selectExpr(
            "*", f"{sql.text(model.scope)} AS model"
        )

    scored_dfs = runtime.run_concurrently(
        output.spark, *(partial(train_and_score, model) for model in models)
    )
    return write_predictions_and_metrics(
        output, reduce(DataFrame.union, scored_dfs), models[0].tasks, ["model"]
    )
