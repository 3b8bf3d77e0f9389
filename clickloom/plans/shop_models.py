"""Feature and model definitions shared by the shop scoring and training jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickloom.features import Category, CategoryList, Dense, Feature
from clickloom.functions import sql
from clickloom.model import Model, Task
from clickloom.operators import histories
from clickloom.operators.histories import SessionConfig
from clickloom.plans import datasets
from clickloom.plans.datasets import SHOP_DIMS

CLICK_AND_CONVERSION = (Task("click", name="ctr"), Task("converted", name="ctcvr"))


def shop_features(
    names: Sequence[str] = tuple(SHOP_DIMS), missing: str | None = None
) -> list[Feature]:
    """Return categorical features for the given ID columns of a shop event or sample."""
    return [
        Category(name, SHOP_DIMS[name], table=f"shop/{name}", missing=missing)
        for name in names
    ]


def _lists(names: Sequence[str], missing: str | None, **options) -> list[Feature]:
    return [
        CategoryList(
            f"hist_{name}",
            SHOP_DIMS[name],
            table=f"shop/{name}",
            missing=missing,
            combiner=None,
            **options,
        )
        for name in names
    ]


def history_list_features(
    names: Sequence[str], length_column: str | None, missing: str | None = None
) -> list[Feature]:
    """Return unpooled sequence features that share embeddings with the named features.

    ``length_column`` determines the valid positions. Without it, a position is masked if any
    sequence has null or 0 there.
    """
    mask_options = (
        {"length": length_column}
        if length_column
        else {"masked_by": tuple(f"hist_{name}" for name in names)}
    )
    return _lists(names, missing, **mask_options)


def history_model(
    family: str,
    history_features: Sequence[str],
    length_column: str | None,
    missing: str | None = None,
    **options,
) -> Model:
    """Build a model over all ID features, the pay score and the sequences of ``history_features``."""
    features = [
        *shop_features(missing=missing),
        Dense("pay_score"),
        *history_list_features(history_features, length_column, missing),
    ]
    return Model(family, features, options={"history": history_features, **options})


def two_task_model(family: str, scope: str = "") -> Model:
    """Build a multi-task CTR and CTCVR model over all ID features and the pay score."""
    return Model(
        family,
        [*shop_features(), Dense("pay_score")],
        CLICK_AND_CONVERSION,
        scope=scope,
    )


def session_model(
    family: str, base_features: Sequence[Feature], sessions: SessionConfig, per_row: int
) -> Model:
    """Build a model over ``base_features`` and ``per_row`` sessions of items; see ``sequential.session_interests``."""
    item_features = _lists(
        ["item_id"], None, padding=None, maxlen=per_row * sessions.length
    )
    layout_features = [
        Dense(name, per_row, linear=False, deep=False)
        for name in ("session_sizes", "session_ranks")
    ]
    options = {
        "history": ["item_id"],
        "sessions": sessions.count,
        "session_length": sessions.length,
    }
    return Model(
        family, [*base_features, *item_features, *layout_features], options=options
    )


def build_session_samples(
    spark: SparkSession, data_dir: str, sessions: SessionConfig
) -> DataFrame:
    """Return each shop event with its user's preceding sessions in the ``session_model`` input format."""
    events_df = datasets.read_shop_events(
        spark, data_dir, "cate_id", "gender", "pay_score"
    )
    samples_df = histories.with_sessions(
        events_df, datasets.CLICK_TIMELINE, ["item_id"], sessions
    )
    session_columns = [f"sess_{rank}_item_id" for rank in range(sessions.count)]

    def to_array_or_scalar(exprs: list[str]) -> str:
        return sql.array(exprs) if len(exprs) > 1 else exprs[0]

    # Item 0 is never part of a session, so it can only be padding.
    return samples_df.selectExpr(
        *events_df.columns,
        f"transform(concat({', '.join(session_columns)}), item -> nullif(item, 0)) AS hist_item_id",
        f"{to_array_or_scalar([f'size(array_remove({column}, 0))' for column in session_columns])} AS session_sizes",
        f"{to_array_or_scalar(list(map(str, range(sessions.count))))} AS session_ranks",
    )
