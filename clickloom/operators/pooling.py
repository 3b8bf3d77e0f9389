"""Pooling operators for sequences of vectors.

The input has one row per slot, with a ``vector`` column. Sum and max are plain aggregates, so each
sequence is pooled in the task that exploded it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from clickloom.features import EMPTY_MAX_VALUE, MEAN_EPSILON
from clickloom.functions import sequences, sql, vectors
from clickloom.operators.lookup import aggregate_slots


def _mean(sum_expr: str, count_expr: str, dim: int) -> str:
    return vectors.divide(sum_expr, f"{count_expr} + {sql.number(MEAN_EPSILON)}", dim)


def pool(slots: DataFrame, key: str, dim: int, masks: Mapping[str, str]) -> DataFrame:
    """Compute ``slots``, ``sum_vec``, ``mean_vec`` and ``max_vec`` per key and ``mask_rule``.

    ``masks`` maps rule names to predicates selecting the slots to include. All rules share one aggregation.
    """
    rule_structs = []
    for rule, predicate in masks.items():
        masked_values = [
            f"if({predicate}, {value}, NULL)"
            for value in vectors.components("vector", dim)
        ]
        sums = sql.array(f"coalesce(sum({value}), 0D)" for value in masked_values)
        maxima = sql.array(
            f"coalesce(max({value}), {sql.number(EMPTY_MAX_VALUE)})"
            for value in masked_values
        )
        rule_structs.append(
            f"struct({sql.text(rule)} AS mask_rule, int(count_if({predicate})) AS slots, "
            f"{sums} AS sum_vec, {maxima} AS max_vec)"
        )
    grouped = aggregate_slots(slots, [key], pooled=sql.array(rule_structs))
    return grouped.selectExpr(sql.name(key), "inline(pooled)").selectExpr(
        "* EXCEPT (max_vec)", f"{_mean('sum_vec', 'slots', dim)} AS mean_vec", "max_vec"
    )


def pool_weighted(slots: DataFrame, key: str, dim: int) -> DataFrame:
    """Compute ``sum_vec`` and ``mean_vec`` per key for both raw and softmax weights, flagged by ``normalized``.

    Each slot has a ``weight`` and its sequence's maximum weight, ``peak``, which keeps the softmax
    numerically stable. A row with a null weight represents an empty sequence. The mean divides by
    the number of slots in both cases.
    """
    exp_weight = "exp(weight - peak)"
    grouped = aggregate_slots(
        slots,
        [key],
        used="count(weight)",
        raw=vectors.summed("vector", dim, "weight"),
        soft=vectors.summed("vector", dim, exp_weight),
        shares=f"coalesce(sum({exp_weight}), 1D)",
    )
    sums = {"false": "raw", "true": vectors.divide("soft", "shares", dim)}
    variants = sql.array(
        f"struct({flag} AS normalized, {sum_expr} AS sum_vec)"
        for flag, sum_expr in sums.items()
    )
    return grouped.selectExpr(sql.name(key), "used", f"inline({variants})").selectExpr(
        "* EXCEPT (used)", f"{_mean('sum_vec', 'used', dim)} AS mean_vec"
    )


def pool_k_max(
    slots: DataFrame, key: str, dim: int, k: int, padded_length: int
) -> DataFrame:
    """Apply k-max pooling per key. ``top_vec`` holds each component's value at rank ``place`` (1..k)."""
    if not 1 <= k <= padded_length:
        raise ValueError(
            f"k must lie between 1 and the padded length {padded_length}, not {k}"
        )
    # The collected lists are bounded: each group holds the slots of one input row.
    top_k_exprs = {
        f"top{index}": sequences.k_max(f"collect_list(vector[{index}])", k)
        for index in range(dim)
    }
    top_k_df = aggregate_slots(slots, [key], **top_k_exprs)
    return top_k_df.selectExpr(
        "*", "explode(sequence(1, size(top0))) AS place"
    ).selectExpr(
        sql.name(key),
        "place",
        f"{sql.array(f'top{index}[place - 1]' for index in range(dim))} AS top_vec",
    )
