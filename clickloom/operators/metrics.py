"""Loss, calibration and AUC of predictions, per group or overall."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions import losses, sql
from clickloom.model import BINARY, Task

_SUM_COLUMNS = (
    "n",
    "weight_sum",
    "labels",
    "preds",
    "losses",
    "errors",
    "positive",
    "negative",
)
_MEAN_EXPRESSIONS = (
    "coalesce(n, 0) AS n",
    "weight_sum",
    "try_divide(labels, weight_sum) AS label_mean",
    "try_divide(preds, weight_sum) AS prediction_mean",
    "try_divide(losses, weight_sum) AS loss",
    "try_divide(errors, weight_sum) AS mae",
)


def _aggregate_sums(
    df: DataFrame, group_cols: Sequence[str], loss: str, weight: str
) -> DataFrame:
    terms = (
        "1",
        "label",
        "pred",
        loss,
        "abs(pred - label)",
        "int(label = 1)",
        "int(label = 0)",
    )
    weighted_sums = (
        F.expr(f"sum(double({weight}) * ({term})) AS {name}")
        for term, name in zip(terms, _SUM_COLUMNS[1:])
    )
    return df.groupBy(*group_cols).agg(F.expr("count(*) AS n"), *weighted_sums)


def _merge_ordered_partials(
    partials: DataFrame, group_cols: Sequence[str], order_by: str
) -> DataFrame:
    """Merge partial aggregates over disjoint score ranges. Each positive outranks all negatives in lower ranges."""
    preceding_window = f"PARTITION BY {sql.names(group_cols)} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    cumulative = partials.selectExpr(
        "*", f"coalesce(sum(negative) OVER ({preceding_window}), 0D) AS below"
    )
    return cumulative.groupBy(*group_cols).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in _SUM_COLUMNS),
        F.expr("sum(wins + positive * below) AS wins"),
    )


def compute_means(
    df: DataFrame, group_cols: Sequence[str], loss: str, weight: str = "1"
) -> DataFrame:
    """Compute ``n``, ``weight_sum`` and the weighted ``label_mean``, ``prediction_mean``, ``loss`` and ``mae``.

    ``df`` must have ``label`` and ``pred`` columns; ``loss`` and ``weight`` are expressions over it.
    This is a single aggregation, so it also supports streaming DataFrames.
    """
    return _aggregate_sums(df, group_cols, loss, weight).selectExpr(
        *map(sql.name, group_cols), *_MEAN_EXPRESSIONS
    )


def compute_means_and_auc(
    df: DataFrame,
    group_cols: Sequence[str],
    loss: str,
    weight: str = "1",
    score: str = "pred",
) -> DataFrame:
    """Like ``compute_means``, plus the weighted count of ``positives`` and the exact ``auc`` (ties count as half).

    Rows are aggregated per distinct score and then range-partitioned, so a large group spans many
    partitions. Concordant pairs are counted within each partition and then across partitions.
    ``auc`` is null for a group that is missing either class.
    """
    group_keys = [*group_cols, "_all"]
    score_sums = _aggregate_sums(
        df.selectExpr("*", "0 AS _all", f"{score} AS _score"),
        [*group_keys, "_score"],
        loss,
        weight,
    )
    partitioned = score_sums.repartitionByRange(*group_keys, "_score").selectExpr(
        "*", "spark_partition_id() AS _slice", "positive * negative / 2 AS wins"
    )
    merged = _merge_ordered_partials(
        _merge_ordered_partials(partitioned, [*group_keys, "_slice"], "_score"),
        group_keys,
        "_slice",
    )
    if not group_cols:
        merged = merged.selectExpr(
            *(f"sum({name}) AS {name}" for name in (*_SUM_COLUMNS, "wins"))
        )
    return merged.selectExpr(
        *map(sql.name, group_cols),
        *_MEAN_EXPRESSIONS,
        "positive AS positives",
        "try_divide(wins, positive * negative) AS auc",
    )


def evaluate(
    predictions: DataFrame,
    tasks: Sequence[Task],
    group_cols: Sequence[str] = (),
    weight: str = "1",
) -> DataFrame:
    """Compute ``n``, ``loss`` (the training objective), ``mae``, ``auc`` and calibration per group and ``task``.

    ``predictions`` must have each task's label and prediction columns. ``auc`` is null for regression tasks.
    """

    def build_task_struct(task: Task) -> str:
        label = f"double({sql.name(task.label)})"
        pred = sql.name(task.output("pred"))
        return (
            f"struct({sql.text(task.name or task.label)} AS task, {task.kind == BINARY} AS _ranked, "
            f"{label} AS label, {pred} AS pred, {losses.loss_for_task(task.kind, label, pred)} AS _loss)"
        )

    inline_expr = f"inline({sql.array(map(build_task_struct, tasks))})"
    task_rows = predictions.selectExpr(
        *map(sql.name, group_cols), f"{weight} AS _weight", inline_expr
    )
    group_keys = [*group_cols, "task", "_ranked"]
    if any(task.kind == BINARY for task in tasks):
        metrics = compute_means_and_auc(
            task_rows, group_keys, "_loss", "_weight", "if(_ranked, pred, NULL)"
        )
    else:
        metrics = compute_means(task_rows, group_keys, "_loss", "_weight").selectExpr(
            "*", "double(NULL) AS auc"
        )
    return metrics.selectExpr(
        *map(sql.name, group_cols),
        "task",
        "n",
        "loss",
        "mae",
        "if(_ranked, auc, NULL) AS auc",
        "label_mean",
        "prediction_mean",
    )


def compute_threshold_auc(
    df: DataFrame, group_cols: Sequence[str], num_thresholds: int = 200
) -> DataFrame:
    """Compute ``n``, ``true_positives``, ``false_positives`` and trapezoidal ``auc`` at evenly spaced thresholds.

    The first threshold is just below 0 and the last just above 1. A row is predicted positive when
    ``pred`` exceeds the threshold. To avoid a sort, rows are binned by how many thresholds they exceed.
    """
    if num_thresholds < 2:
        raise ValueError("at least two thresholds are needed")
    steps = num_thresholds - 1
    # Compare directly with the nearest threshold to avoid floating-point error at bin boundaries.
    nearest_index = f"rint(pred * {steps})"
    bin_expr = (
        f"int(greatest({nearest_index} + int(pred > {nearest_index} / {steps}), 1))"
    )
    histogram = df.groupBy(*group_cols, F.expr(f"{bin_expr} AS passed")).agg(
        F.expr("count_if(label = 1) AS positive"),
        F.expr("count_if(label = 0) AS negative"),
    )
    # The collected list is bounded: each group has fewer bins than thresholds.
    binned = histogram.groupBy(*group_cols).agg(
        F.expr("sum(positive + negative) AS n"),
        F.expr("collect_list(struct(passed, positive, negative)) AS bins"),
    )

    def count_above_thresholds(label: str) -> str:
        count_expr = f"aggregate(bins, 0L, (total, bin) -> total + if(bin.passed > k, bin.{label}, 0))"
        return f"transform(sequence(0, {steps}), k -> {count_expr})"

    roc_curve = binned.selectExpr(
        "* EXCEPT (bins)",
        f"{count_above_thresholds('positive')} AS true_positives",
        f"{count_above_thresholds('negative')} AS false_positives",
    )
    trapezoid_area = "double(false_positives[k - 1] - false_positives[k]) * (true_positives[k - 1] + true_positives[k]) / 2"
    area = f"aggregate(sequence(1, {steps}), 0D, (area, k) -> area + {trapezoid_area})"
    return roc_curve.selectExpr(
        "*",
        f"try_divide({area}, double(true_positives[0]) * false_positives[0]) AS auc",
    )
