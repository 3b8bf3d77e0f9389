"""Tests for feature declarations and their underlying row-level expressions."""

import pytest

from clickloom import Category, CategoryList, Dense
from clickloom.features import declare
from clickloom.functions import losses, scalars, sequences, sql, vectors
from clickloom.operators import scoring, validation

SPECIAL_CHARS_TEXT = "it's a \\ `b` {c} ${d}\n"
EXPRESSION_CASES = [
    (sql.text(SPECIAL_CHARS_TEXT), SPECIAL_CHARS_TEXT),
    (sql.number(0.1 + 0.2), 0.1 + 0.2),
    (sequences.padded("array(7, 8)", 4), [7, 8, 0, 0]),
    (sequences.padded("array(1, 2, 3, 4, 5)", 3), [3, 4, 5]),
    (sequences.k_max("array(3, 1, 2)", 2), [3, 2]),
    (sequences.pieces("'a.b..'", "."), ["a", "b", "", ""]),
    (scalars.min_max_scale("2", 1, 3), 0.5),
    (scalars.min_max_scale("2", 1, 3, target=(-1.0, 5.0)), 2.0),
    (scalars.min_max_scale("5", 5, 5), 0.0),
    (scalars.min_max_scale("0", -1.5e308, 1.5e308), 0.5),
    (scalars.hash_bucket("'0'", 2, keep_padding=True), 0),
    (scalars.hash_bucket("'00'", 2, keep_padding=True), 1),
    (sql.array(map(scalars.auto_dim, ["10000", "9999", "120", "0"])), [60, 54, 18, 0]),
    (sql.array(vectors.softmax(["900D", "900D", "-900D"])), [0.5, 0.5, 0.0]),
    (sql.array(map(scalars.sigmoid, ["-900D", "0D", "900D"])), [0.0, 0.5, 1.0]),
    (losses.log_loss_from_logit("0", "900D"), 900.0),
]


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_expressions_return_expected_values(request, session):
    row = (
        request.getfixturevalue(session)
        .range(1)
        .selectExpr(*(expression for expression, _ in EXPRESSION_CASES))
        .first()
    )
    assert list(row) == [expected for _, expected in EXPRESSION_CASES]


def test_encodes_rows_as_model_inputs(spark):
    df = spark.sql("""SELECT * FROM VALUES
        (1, 7, array(5, 0, NULL, 6), array(1D, 2D, 3D, double('nan')), 2, 15D, array(1D, 2D)),
        (2, NULL, NULL, NULL, NULL, double('inf'), array(1D))
        AS rows(id, `odd name`, ids, weight, used, x, picture)""").selectExpr(
        "*", "ids AS counted"
    )
    features = [
        Category("odd name"),
        CategoryList("ids", weights="weight"),
        CategoryList("counted", length="used"),
        Dense("x", range=(10, 20), transform="{x} * 2"),
        Dense("picture", 2),
    ]
    assert sorted(map(tuple, scoring.encode(df, features, ["id"]).collect())) == [
        (1, "7", ["5", "6"], [1.0, 0.0], ["5", "0"], 1.0, [1.0, 2.0]),
        (2, "-1", [], [], [], -2.0, [0.0, 0.0]),
    ]


def test_hashed_candidate_and_history_share_buckets(spark):
    hash_options = {"table": "item", "size": 50, "hashed": True}
    features = [
        Category("item", **hash_options),
        CategoryList("history", **hash_options),
    ]
    df = spark.range(1, 200).selectExpr("id AS item", "array(id, 0) AS history")
    for candidate, history in scoring.encode(df, features, []).collect():
        assert history == [candidate] and 1 <= int(candidate) < 50


def test_auto_embedding_dim_scales_with_vocabulary_size():
    assert [Category("a", "auto", size=size).dim for size in (120, 10_000)] == [18, 60]


def test_declare_deduplicates_features():
    assert declare([Category("a"), Dense("x"), Category("a")]) == (
        Category("a"),
        Dense("x"),
    )


@pytest.mark.parametrize(
    ("features", "error"),
    [
        (lambda: ["a"], TypeError),
        (lambda: [Category("a"), Dense("a")], ValueError),
        (
            lambda: [
                Category("a", size=4),
                CategoryList("b", table="a", size=5, maxlen=3),
            ],
            ValueError,
        ),
        (lambda: [Category("a", hashed=True)], ValueError),
        (lambda: [CategoryList("a", combiner="median")], ValueError),
    ],
)
def test_rejects_invalid_declarations(spark, features, error):
    with pytest.raises(error):
        validation.validate(spark.range(1), "id", features())
