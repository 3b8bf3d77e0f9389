"""Compare job output on small synthetic tables with hand-computed results."""

from datetime import timedelta
from math import exp, log, nan

import pytest

from clickloom.plans.datasets import CENSUS_FIELDS
from tests.support import odd_tables
from tests.support.odd_tables import START
from tests.support.results import JOBS, assert_same_rows, collect_rows, run_selected


def table(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def padded(size, *values, fill=0.0):
    return [*values, *[fill] * (size - len(values))]


def item(*values):
    return padded(8, *values)


def make_census_line(**field_values):
    return ",".join(["0", *(field_values.get(name, "") for name in CENSUS_FIELDS)])


TABLES = {
    "served_predictions": table(
        "prediction_id model_name task label pred sample_weight",
        *[(1, "m", "ctr", 1, 0.8, 3)] * 2,
        (2, "m", "ctr", 1, 0.5, None),
        (3, "m", "ctr", 0, 0.5, 2),
        (4, "m", "ctr", 0, 0.2, 0),
        (5, "m", "ctr", 1, 1.5, 1),
        (6, "m", "rating", 4, 3, 1),
        (7, "m", "rating", 2, 5, 3),
    ),
    "item_catalog": table(
        "item_id item_vec pic_vec",
        (1, item(1, 2), [1, 2, 3, 4, 5]),
        (2, item(3, 4), [1]),
    ),
    "history_samples": table(
        "sample_id item_id cate_id hist_item_id hist_cate_id hist_weight seq_length",
        (1, 2, 7, [1, 2, 0, 2], [7], [1, 2, 3], 2),
        (2, None, None, None, None, None, 5),
    ),
    "behavior_log": table(
        "event_id user_id gender item_id cate_id pay_score click event_time",
        *[(1, 5, 1, 1, 7, 0.25, 1, START)] * 2,
        (2, 5, None, 2, None, nan, 1, START + timedelta(minutes=30)),
        (3, 5, None, 9, None, None, 1, START + timedelta(minutes=61)),
    ),
    "ad_log": table(
        "impression_id label i1 i2 c1 c2 c3",
        (1, 1, 2, 5, "a", "b", "c"),
        (2, 0, None, 5, "B"),
        (3, 0, 8, 5, "a"),
    ),
    "mobile_log": table(
        "id click hour_code site_id c1 app_id",
        *[("1", 1, "24030509", "s", 10, "x")] * 2,
        ("2", 0, None, None, 9, "X"),
    ),
    "movie_ratings": table(
        "rating_id rating movie_id zip genres",
        (1, 5, 10, "10", "b|a|b"),
        (2, 3, 9, "9", None),
    ),
    "census_lines": table(
        "line_no line",
        (
            1,
            make_census_line(
                age="20",
                class_worker=" b",
                income_50k=" 50000+.",
                marital_stat=" Never married",
            ),
        ),
        (
            2,
            make_census_line(
                age="60", class_worker=" a", det_ind_code="3", income_50k=" - 50000."
            ),
        ),
        (3, make_census_line(age="30", class_worker=" a", income_50k="50000+.")),
        (4, make_census_line(age="old")),
    ),
    "embedding_weights": table(
        "table_name token linear_weight embedding",
        ("ad/c1", "a", 0.5, [1, 2, 0, 0]),
        ("ad/c1", "unused", 1, [0, 0, 2, 0]),
        ("ad/c2", "b", -1, [3, 4, 0, 0]),
        ("ad/c3", "c", -66, [5, 6, 0, 0]),
        ("shop/cate_id", "7", 0.5, [7, 0, 0, 0]),
        ("shop/gender", "1", 0, [0, 1, 0, 0]),
        ("shop/user_id", "5", 0, padded(10, 5)),
        ("mixture/site_id", "s", log(3), [log(5), 0, 0, 0, log(3), 0, 0, 0]),
        ("mixture/app_id", "x", 0, [0, 0, 0, 0, log(3), 0, 0, 0]),
    ),
    "layer_weights": table(
        "layer kernel bias",
        (
            "ad/scale",
            [[0.5 * (row == column) for column in range(13)] for row in range(13)],
            [0] * 13,
        ),
        ("ad/linear", padded(13, [1], fill=[0]), [-1.5]),
        ("session/rank", [], [100, 200, 300, 400, 500]),
        ("session/slot", [], [10 * slot for slot in range(10)]),
        ("session/component", [], item(0.5)),
    ),
}
LOSSES = -log(0.8), -log(0.5)
# First component of the sum of the vectors (1, 2) and (3, 4), weighted by softmax(1, 2).
SOFT_WEIGHTED_SUM = 1 + 2 / (1 + exp(-1))

# Maps each job name to (filter condition, expected rows after filtering).
EXPECTED_RESULTS = {
    "binary_metrics": (
        "true",
        [("m", "ctr", 4, 2, 0.5, 0.5, sum(LOSSES) / 2, 3.5 / 4)],
    ),
    "auc_thresholds": (
        "true",
        [
            (
                "m",
                "ctr",
                4,
                [2] * 100 + [1] * 60 + [0] * 40,
                [2] * 40 + [1] * 60 + [0] * 100,
                3.5 / 4,
            )
        ],
    ),
    "regression_metrics": ("true", [("m", 2, 5.0, 2.0, 3.0, 4.0)]),
    "weighted_task_metrics": (
        "true",
        [
            ("m", "ctr", 6.0, 4 / 6, 0.65, sum(LOSSES) / 2, 7 / 8),
            ("m", "rating", 4.0, 2.5, 4.5, 7.0, None),
        ],
    ),
    "history_pooling": (
        "true",
        [
            (1, "length", 2, item(4, 6), item(2, 3), item(3, 4)),
            (1, "nonzero", 3, item(7, 10), item(7 / 3, 10 / 3), item(3, 4)),
            *(
                (2, rule, 0, item(), item(), [-1e9] * 8)
                for rule in ("length", "nonzero")
            ),
        ],
    ),
    "history_weighted_pooling": (
        "true",
        [
            (1, False, item(7, 10), item(3.5, 5)),
            (
                1,
                True,
                item(SOFT_WEIGHTED_SUM, SOFT_WEIGHTED_SUM + 1),
                item(1.231059, 1.731059),
            ),
            *((2, normalized, item(), item()) for normalized in (False, True)),
        ],
    ),
    "history_embedding_lookup": (
        "true",
        [
            (
                1,
                item(3, 4) + [7, 0, 0, 0],
                [item(1, 2) + [7, 0, 0, 0], padded(12, 3, 4)],
            ),
            (2, padded(12), []),
        ],
    ),
    "deep_input_assemble": (
        "event_id < 3",
        [
            (
                1,
                [
                    *padded(10, 5),
                    0,
                    1,
                    0,
                    0,
                    *item(1, 2),
                    7,
                    0,
                    0,
                    0,
                    0.25,
                    1,
                    2,
                    3,
                    4,
                    5,
                ],
                True,
            ),
            (2, padded(32, *padded(14, 5), 3, 4), False),
        ],
    ),
    "session_bias_encoding": (
        "true",
        [
            (1, 5, 1, 0, padded(8, 201.5, 202, fill=200)),
            (2, 5, 1, 1, padded(8, 213.5, 214, fill=210)),
            (3, 5, 0, 0, padded(8, 100.5, fill=100)),
        ],
    ),
    "score_fm": (
        "true",
        [
            (1, -67.0, 67.0, 0.0, 0.5),
            (2, -1.5, 0.0, -1.5, 0.182426),
            (3, 3.0, 0.0, 3.0, 0.952574),
        ],
    ),
    "score_region_mixture": (
        "true",
        [
            ("1", [5 / 8, 1 / 8, 1 / 8, 1 / 8], [0.9, 0.5, 0.5, 0.5], 0.75 * 0.75),
            ("2", [0.25] * 4, [0.5] * 4, 0.25),
        ],
    ),
    "embedding_export": (
        "feature = 'c1'",
        [("c1", "B", 0, [0] * 4, 0.0, False), ("c1", "a", 1, [1, 2, 0, 0], 0.5, True)],
    ),
    "embedding_l2_penalty": (
        "feature IN ('c1', 'c4')",
        [("c1", 2, 9e-5, 1.25e-5, 5e-5), ("c4", 0, 0.0, 0.0, 0.0)],
    ),
    "linear_input_one_hot": (
        "true",
        [
            (1, 10, [1, 2, 3, 4, 5, 6, 8, 9], [1] * 6 + [1 / 3, 2 / 3]),
            (2, 10, [0, 2, 3, 4, 5, 7], [1] * 6),
        ],
    ),
    "ad_features_prepare": (
        "true",
        [
            (1, 1, padded(26, 1, 1, 1), padded(13, 0.25)),
            (2, 0, padded(26), padded(13)),
            (3, 0, padded(26, 1), padded(13, 1)),
        ],
    ),
    "mobile_features_prepare": (
        "true",
        [
            ("1", 1, "05", "09", padded(6, 1, 0, 1), padded(12, 1), [1, 0, 0]),
            ("2", 0, None, None, padded(6), padded(12), [0, 0, 0]),
        ],
    ),
    "census_features_prepare": (
        "true",
        [
            (1, 1, 1, padded(29, 1), padded(11)),
            (2, 0, 0, padded(29, 0, 1), padded(11, 1)),
            (3, None, 0, padded(29), padded(11, 0.25)),
        ],
    ),
    "rating_features_prepare": (
        "true",
        [(1, 5, padded(6, 1), [1, 2, 1], 3), (2, 3, [0] * 5 + [1], [0, 0, 0], 0)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tiny_dir, tmp_path_factory):
    data_dir = odd_tables.copy_with_overrides(
        tiny_dir, tmp_path_factory.mktemp("worked"), **TABLES
    )
    return run_selected(
        request,
        "results",
        lambda name: collect_rows(
            JOBS[name](spark, data_dir).filter(EXPECTED_RESULTS[name][0])
        ),
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_matches_hand_computed_result(name, results):
    actual = results[name].result()
    assert_same_rows(
        actual,
        [dict(zip(actual[0], row, strict=True)) for row in EXPECTED_RESULTS[name][1]],
        tolerance=1e-6,
    )
