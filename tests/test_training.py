"""Minibatch training: held-out accuracy, label leakage, reproducibility and recovery."""

from dataclasses import replace

import numpy as np
import pytest

from clickloom import Category, CategoryList, Dense, Model, training
from clickloom.sources import outputs
from clickloom.training import Settings
from tests.support import formulas, odd_tables
from tests.support.odd_tables import read
from tests.support.results import JOBS, auc, collect_rows, run_selected

CLICK = [("click", "pred")]
LABEL = [("label", "pred")]
LABEL_PREDICTION_COLUMNS = [("click", "pred_ctr"), ("converted", "pred_ctcvr")]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("trained")


@pytest.fixture(scope="module")
def trained(request, spark, small_dir, folder):
    return run_selected(
        request,
        "trained",
        lambda name: JOBS[name](spark, small_dir, str(folder / name)).toPandas(),
    )


def held_out(result):
    mask = (
        result.file_set == "test"
        if "file_set" in result
        else result.filter(like="is_").iloc[:, 0]
    )
    return result[mask]


@pytest.mark.parametrize("name", ["interaction_features_train"])
def test_interaction_features_are_computed_from_saved_embeddings(
    name, trained, small_dir
):
    saved = formulas.SavedWeights(small_dir)
    rows_by_id = {row["impression_id"]: row for row in read(small_dir, "ad_log")}
    for row in trained[name].result().itertuples():
        ad = formulas.AdImpression(saved, rows_by_id[row.impression_id])
        dense_values = [
            formulas.finite_or_zero(rows_by_id[row.impression_id][f"i{number}"])
            for number in range(1, 14)
        ]
        assert np.allclose(
            row.features, [ad.w.sum(), *ad.products.sum(0), *dense_values]
        )


@pytest.mark.parametrize(
    ("job", "table", "key", "label"),
    [
        ("interaction_features_train", "ad_log", "impression_id", "label"),
    ],
)
def test_held_out_labels_and_row_order_do_not_affect_predictions(
    spark, odd_dir, tmp_path, job, table, key, label
):
    baseline_pdf = JOBS[job](spark, odd_dir).toPandas().sort_values(key)
    rows = read(odd_dir, table)
    held_out_keys = set(held_out(baseline_pdf)[key])
    assert list(baseline_pdf[key]) == sorted(
        {row[key] for row in rows if row[label] in (0, 1)}
    )
    flipped = [
        {**row, label: 1 - row[label]} if row[key] in held_out_keys else row
        for row in reversed(rows)
    ]
    retrained_pdf = (
        JOBS[job](
            spark, odd_tables.copy_with_overrides(odd_dir, tmp_path, **{table: flipped})
        )
        .toPandas()
        .sort_values(key)
    )
    assert np.allclose(baseline_pdf.pred, retrained_pdf.pred, rtol=0, atol=1e-7)


FEATURES = [Category("a"), Category("b"), CategoryList("tags"), Dense("x")]
MODEL = Model("deepfm", FEATURES, options={"hidden": (8,)})
SETTINGS = Settings(
    epochs=2, batch_size=600, embedding_rate=0.5, initial_squares=1, initial_spread=0.1
)


def make_interaction_dataset(session, num_rows=1500, num_partitions=3):
    """Stage a dataset whose label depends on the interaction of `a` and `b`, with `a` skewed toward 0 and 1."""
    df = session.range(0, num_rows, 1, num_partitions).selectExpr(
        "id",
        "if(id % 3 = 0, id % 2, pmod(xxhash64(id, 1), 6)) AS a",
        "pmod(xxhash64(id, 2), 4) AS b",
        "if(id % 5 = 0, NULL, sequence(0, id % 7)) AS tags",
        "if(id % 7 = 0, double('nan'), id % 2) AS x",
        "int((a + b) % 2) AS label",
        f"if(id < {num_rows} * 0.8, 'train', 'validation') AS subset",
    )
    return training.stage(df, "id", MODEL)


def predictions(predictor, data):
    return collect_rows(predictor.score(data.examples, ["id", "label"]))


def compute_auc(scored_rows):
    return auc(
        [row["label"] for row in scored_rows], [row["pred"] for row in scored_rows]
    )
