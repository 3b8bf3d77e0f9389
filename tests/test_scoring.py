"""Scores from saved models match the row-by-row reference implementations."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from clickloom import Category, CategoryList
from clickloom.operators.assembly import assemble_features
from clickloom.sources import tables
from clickloom.sources.weights import build_feature_tables
from tests.support import formulas, odd_tables
from tests.support.odd_tables import read
from tests.support.results import (
    JOBS,
    assert_same_rows,
    auc,
    collect_rows,
    run_selected,
)

AD_MODELS = "deepfm wide_deep nfm afm dcn dcn_mix xdeepfm autoint fibinet fwfm deepfefm pnn ifm difm edcn ccpm fgcnn"
HISTORY_LAYERS = [
    "history_attention_pooling",
    "history_transformer_encode",
    "history_interest_evolution",
]
INPUTS = {
    **dict.fromkeys(
        [f"score_{model}" for model in AD_MODELS.split()], ("ad_log", "impression_id")
    ),
    **dict.fromkeys(
        ["score_flen", "score_onn", "score_grouped_fm", "pair_interaction_features"],
        ("mobile_log", "id"),
    ),
    "generated_field_features": ("ad_log", "impression_id"),
    "score_pooled_lists": ("history_samples", "sample_id"),
    **dict.fromkeys(
        ["score_shared_bottom", "score_esmm", "score_mmoe", "score_ple"],
        ("behavior_log", "event_id"),
    ),
    **dict.fromkeys(
        ["score_din", "score_bst", "score_dien", *HISTORY_LAYERS],
        ("history_samples", "sample_id"),
    ),
}


@pytest.fixture(scope="module")
def saved(odd_dir):
    return formulas.SavedWeights(odd_dir)


@pytest.fixture(scope="module")
def broadcast(request, spark, odd_dir):
    return run_selected(
        request, "broadcast", lambda name: collect_rows(JOBS[name](spark, odd_dir))
    )


@pytest.fixture(scope="module")
def shuffled(request, strained, odd_dir):
    return run_selected(
        request, "shuffled", lambda name: collect_rows(JOBS[name](strained, odd_dir))
    )


def compute_expected_scores(name, saved, data_dir):
    table, key = INPUTS[name]
    expected = []
    for row in formulas.distinct(read(data_dir, table), key):
        result = getattr(formulas, name)(
            saved, formulas.AdImpression(saved, row) if table == "ad_log" else row
        )
        expected += [
            {key: row[key], **columns}
            for columns in (result if isinstance(result, list) else [result])
        ]
    return expected


@pytest.mark.parametrize("name", INPUTS)
def test_matches_reference(name, broadcast, saved, odd_dir):
    assert_same_rows(
        broadcast[name].result(), compute_expected_scores(name, saved, odd_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "score_dcn",
        "score_onn",
        "pair_interaction_features",
        "score_ple",
        "score_din",
        "score_pooled_lists",
    ],
)
def test_matches_with_embeddings_too_large_to_broadcast(name, shuffled, saved, odd_dir):
    assert_same_rows(
        shuffled[name].result(), compute_expected_scores(name, saved, odd_dir)
    )


@pytest.mark.parametrize("name", ["behavior_history_score"])
def test_scores_raw_events_with_click_history(
    name, broadcast, shuffled, saved, odd_dir
):
    expected = []
    for row, clicks in formulas.with_click_history(
        read(odd_dir, "behavior_log"), "item_id", "cate_id"
    ):
        history = {
            f"hist_{feature}": [click[feature] for click in clicks]
            for feature in ("item_id", "cate_id")
        }
        pred = formulas.score_din(saved, row | history)["pred"]
        expected.append(
            {"event_id": row["event_id"], "seq_length": len(clicks), "pred": pred}
        )
    assert_same_rows(broadcast[name].result(), expected)
    assert_same_rows(shuffled[name].result(), expected)


def test_attention_report_averages_over_all_rows(spark, saved, odd_dir):
    attention = np.array(
        [
            formulas.pair_attention(saved, formulas.AdImpression(saved, row))
            for row in read(odd_dir, "ad_log")
        ]
    )
    expected = [
        {
            "left_feature": left,
            "right_feature": right,
            "mean_attention": weights.mean(),
            "max_attention": weights.max(),
        }
        for (left, right), weights in zip(
            combinations(formulas.AD_FIELDS, 2), attention.T
        )
    ]
    assert_same_rows(
        collect_rows(JOBS["pair_attention_report"](spark, odd_dir)), expected
    )


def test_saved_model_is_evaluated_on_labelled_rows(spark, saved, odd_dir):
    rows = [row for row in read(odd_dir, "ad_log") if row["label"] in (0, 1)]
    labels = np.array([row["label"] for row in rows])
    logits = np.array(
        [
            formulas.score_deepfm(saved, formulas.AdImpression(saved, row))["logit"]
            for row in rows
        ]
    )
    expected = {
        "n": len(rows),
        "label_mean": labels.mean(),
        "prediction_mean": formulas.sigmoid(logits).mean(),
        "log_loss": (np.logaddexp(0, logits) - labels * logits).mean(),
        "auc": auc(labels, logits),
    }
    assert_same_rows(
        collect_rows(JOBS["saved_model_evaluate"](spark, odd_dir)), [expected]
    )


def test_identical_rows_score_equally_regardless_of_batch_position(
    spark, tiny_dir, tmp_path
):
    row = read(tiny_dir, "ad_log")[0]
    copies = [{**row, "impression_id": i, "label": i % 3 % 2} for i in range(1003)]
    (metrics,) = collect_rows(
        JOBS["saved_model_evaluate"](
            spark, odd_tables.copy_with_overrides(tiny_dir, tmp_path, ad_log=copies)
        )
    )
    assert metrics["auc"] == 0.5


def test_evaluation_of_empty_input_returns_null_metrics(spark, empty_dir):
    (metrics,) = collect_rows(JOBS["saved_model_evaluate"](spark, empty_dir))
    assert list(metrics.values()) == [0, None, None, None, None]


@pytest.mark.parametrize("name", ["score_din", "score_pooled_lists"])
def test_matches_with_mixed_broadcast_and_shuffled_tables(
    name, configured, saved, odd_dir
):
    session = configured({"spark.clickloom.broadcastBytes": 4000})
    assert_same_rows(
        collect_rows(JOBS[name](session, odd_dir)),
        compute_expected_scores(name, saved, odd_dir),
    )


@pytest.mark.parametrize("name", ["score_fgcnn"])
def test_labels_do_not_affect_scores(name, broadcast, spark, odd_dir, tmp_path):
    flipped = [
        {**row, "label": int(not row["label"])} for row in read(odd_dir, "ad_log")
    ]
    scored_df = JOBS[name](
        spark, odd_tables.copy_with_overrides(odd_dir, tmp_path, ad_log=flipped)
    )
    assert_same_rows(collect_rows(scored_df), broadcast[name].result())


@pytest.mark.parametrize("name", ["score_dsin"])
def test_session_model_matches_reference(name, broadcast, saved, odd_dir):
    expected = [
        {"event_id": row["event_id"], **formulas.score_dsin(saved, row, clicks)}
        for row, clicks in formulas.with_click_history(
            read(odd_dir, "behavior_log"), "item_id", most=10**6
        )
    ]
    assert_same_rows(broadcast[name].result(), expected)


def events_by_user(data_dir, *required_columns):
    user_events = defaultdict(list)
    for row, _ in formulas.with_click_history(read(data_dir, "behavior_log")):
        if all(row[name] for name in required_columns):
            user_events[row["user_id"]].append(row)
    return {
        user: (events, [row for row in events if row["click"] == 1])
        for user, events in user_events.items()
    }


@pytest.mark.parametrize("name", ["session_interest_extract"])
def test_extracts_one_interest_vector_per_recent_session(
    name, broadcast, saved, odd_dir
):
    expected = [
        dict(
            user_id=user,
            session_rank=rank,
            clicks=len(items),
            interest=formulas.session_interest(saved, rank, items),
        )
        for user, (_, clicks) in events_by_user(odd_dir, "item_id").items()
        for rank, items in enumerate(formulas.latest_sessions(clicks))
    ]
    assert_same_rows(broadcast[name].result(), expected)


@pytest.mark.parametrize("name", ["user_top_items"])
def test_ranks_unclicked_items_using_current_history(
    name, broadcast, shuffled, saved, odd_dir
):
    expected = []
    for user, (events, clicks) in events_by_user(odd_dir, "item_id", "cate_id").items():
        history = {
            f"hist_{feature}": [click[feature] for click in clicks[-20:]]
            for feature in ("item_id", "cate_id")
        }
        latest_by_item = {row["item_id"]: row for row in events}
        unclicked = latest_by_item.keys() - {click["item_id"] for click in clicks}
        preds = {
            item: formulas.score_din(saved, latest_by_item[item] | history)["pred"]
            for item in unclicked
        }
        top_items = sorted(preds, key=lambda item: (-round(preds[item], 9), item))[:10]
        expected += [
            dict(user_id=user, item_id=item, place=rank, pred=preds[item])
            for rank, item in enumerate(top_items, 1)
        ]
    assert_same_rows(broadcast[name].result(), expected)
    assert_same_rows(shuffled[name].result(), expected)


@pytest.mark.parametrize("name", ["saved_multitask_evaluate"])
def test_each_task_is_evaluated_even_without_events(
    name, broadcast, spark, saved, odd_dir, empty_dir
):
    events = formulas.distinct(read(odd_dir, "behavior_log"), "event_id")
    events, expected = [
        row for row in events if {row["click"], row["conversion"]} <= {0, 1}
    ], []
    for task in ("ctr", "ctcvr"):
        labels = np.array(
            [row["click"] * (task == "ctr" or row["conversion"]) for row in events]
        )
        preds = np.array(
            [formulas.score_mmoe(saved, row)[f"pred_{task}"] for row in events]
        )
        means = {"label_mean": labels.mean(), "prediction_mean": preds.mean()}
        metrics = {
            "log_loss": -np.log(np.where(labels, preds, 1 - preds)).mean(),
            "auc": auc(labels, preds),
        }
        expected.append(
            {
                "task": task,
                "n": len(events),
                "positives": labels.sum(),
                **means,
                **metrics,
            }
        )
    assert_same_rows(broadcast[name].result(), expected)
    assert sorted(JOBS[name](spark, empty_dir).collect()) == [
        (task, 0, 0, *[None] * 4) for task in ("ctcvr", "ctr")
    ]


@pytest.mark.parametrize("name", ["declared_input_assemble"])
def test_assembles_declared_features_for_each_source_table(
    name, broadcast, shuffled, saved, odd_dir
):
    def build_ad_features(row):
        return formulas.join(
            formulas.AdImpression(saved, row).v,
            [formulas.finite_or_zero(row[name]) for name in tables.AD_DENSE],
        )

    def build_mobile_features(row):
        names = sum(formulas.MOBILE_GROUPS, [])
        return formulas.join(
            *(
                saved.vector(f"mobile/{name}", formulas.mobile_token(row, name), 16)
                for name in names
            )
        )

    def build_history_features(row):
        items = [saved.item(item) for item in row["hist_item_id"] or [] if item]
        categories = [
            saved.vector("shop/cate_id", category, 4)
            for category in row["hist_cate_id"] or []
            if category
        ]
        pooled = sum(items, np.zeros(8)) / (len(items) + 1e-8), sum(
            categories, np.zeros(4)
        )
        return formulas.join(
            saved.shop_fields(row), *pooled, formulas.finite_or_zero(row["pay_score"])
        )

    builders = {
        tables.AD_LOG: build_ad_features,
        tables.MOBILE_LOG: build_mobile_features,
        tables.HISTORY_SAMPLES: build_history_features,
    }
    expected = [
        {
            "source": table.name,
            "row_id": str(row[table.key]),
            "features": build_features(row),
        }
        for table, build_features in builders.items()
        for row in formulas.distinct(read(odd_dir, table.name), table.key)
    ]
    assert_same_rows(broadcast[name].result(), expected)
    assert_same_rows(shuffled[name].result(), expected)


@pytest.mark.parametrize(
    ("features", "error"),
    [
        ([], ValueError),
        (["gender"], TypeError),
        ([Category("gender", 5, table="shop/gender")], ValueError),
        (
            [CategoryList("hist_cate_id", table="shop/cate_id", combiner=None)],
            ValueError,
        ),
    ],
)
def test_assembly_rejects_invalid_feature_declarations(
    spark, tiny_dir, features, error
):
    samples_df, embeddings_df = (
        table.read(spark, tiny_dir)
        for table in (tables.HISTORY_SAMPLES, tables.EMBEDDING_WEIGHTS)
    )
    with pytest.raises(error):
        assemble_features(
            samples_df,
            ["sample_id"],
            features,
            build_feature_tables(embeddings_df, features),
        )


@pytest.mark.parametrize(
    ("table", "damage", "message"),
    [
        (
            "layer_weights",
            lambda row: None if row["layer"] == "deepfm/head" else row,
            "lacks layer deepfm/head",
        ),
        ("layer_weights", lambda row: {**row, "bias": row["bias"][1:]}, "has shape"),
        (
            "embedding_weights",
            lambda row: {**row, "embedding": row["embedding"][1:]},
            "whose length is not 4",
        ),
    ],
)
def test_rejects_model_with_missing_layer_or_wrong_shape(
    spark, tiny_dir, tmp_path, table, damage, message
):
    model_rows = [
        row
        for row in read(tiny_dir, table)
        if row.get("layer", "ad/").startswith(("ad/", "deepfm/"))
    ]
    corrupted_dir = odd_tables.copy_with_overrides(
        tiny_dir, tmp_path, **{table: list(filter(None, map(damage, model_rows)))}
    )
    with pytest.raises(ValueError, match=message):
        JOBS["score_deepfm"](spark, corrupted_dir)
