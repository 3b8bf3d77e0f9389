"""Sharded training for long epochs: multi-step runs match step-by-step training with far less data transfer."""

import gc
import pickle
from dataclasses import replace

import pytest

from clickloom import Category, CategoryList, Dense, Model, runtime, training
from clickloom.operators import scoring
from clickloom.sources import files, outputs
from clickloom.training import Settings, pieces, shards
from tests.support.results import assert_same_rows, collect_rows

FEATURES = [
    Category("a", 3),
    Category("b", 2, trainable=False),
    CategoryList("tags"),
    Dense("x"),
]
MODEL = Model("wdl", FEATURES, options={"hidden": (128,)})
SETTINGS = Settings(
    epochs=2, batch_size=160, initial_squares=1, l2=1e-3, layer_l2=1e-3, patience=None
)


def staged_data(session):
    df = session.range(1000).selectExpr(
        "id",
        "if(id % 3 = 0, 0, pmod(xxhash64(id), 300)) AS a",
        "nullif(id % 4, 0) AS b",
        "if(id % 5 = 0, NULL, sequence(0, id % 7)) AS tags",
        "id % 3 AS x",
        "1 + id % 2 AS weight",
        "int(a % 2) AS label",
        "if(id < 800, 'train', 'validation') AS subset",
    )
    return training.stage(df, "id", MODEL, weight="weight")


def assert_same_fit(data, actual, expected):
    assert_same_rows(
        *(
            collect_rows(fitted.predictor.score(data.examples, ["id"]))
            for fitted in (actual, expected)
        ),
        1e-6
    )
    assert_same_rows(
        *(list(map(vars, fitted.history)) for fitted in (actual, expected)), 1e-6
    )


@pytest.fixture(scope="module")
def data(configured):
    return staged_data(configured({"spark.clickloom.blockRows": 60}))


def test_workers_exclude_loaded_modules_from_gc(spark):
    def measure_unfrozen_fraction(partition):
        pieces.group_messages(partition)
        yield len(gc.get_objects()) / (len(gc.get_objects()) + gc.get_freeze_count())

    runtime.ship_package(spark)
    assert (
        spark.sparkContext.parallelize([(0, 0)], 1)
        .mapPartitions(measure_unfrozen_fraction)
        .sum()
        < 0.5
    )


def test_block_deduplicates_token_strings(spark):
    features = [Category("a")]
    df = spark.range(0, 500, 1, 1).selectExpr(
        "id", "0 AS _batch", "'frequent' || id % 2 AS a"
    )
    runtime.ship_package(spark)
    batch = shards.Batch.of(
        [0], scoring.encode(df, features, ["id", "_batch"]), features, None, 1, 1
    )
    assert pickle.dumps(batch.blocks.collect()).count(b"frequent") == 2


def test_staging_materializes_encoded_list_features(spark):
    model = Model("linear", [CategoryList("tags", size=10, hashed=True)])
    df = spark.range(6).selectExpr(
        "id", "id % 2 AS label", "sequence(0, id) AS tags", "'train' AS subset"
    )
    data = training.stage(df, "id", model)
    assert data.examples.inputFiles()
    assert (
        sorted(data.examples.collect())
        == scoring.encode(df, model.features, data.carried).collect()
    )


def test_many_small_batches_are_written_by_few_tasks(spark):
    batches_df = staged_data(spark).batches(range(30), 30)
    task_ids = {
        path.rpartition("/")[2].split("-")[1] for path in batches_df.inputFiles()
    }
    assert (
        len(batches_df.inputFiles()) == 30
        and len(task_ids) <= spark.sparkContext.defaultParallelism
    )
    assert batches_df.filter("_batch = pmod(xxhash64(id, 'deal'), 30)").count() == 800


@pytest.mark.parametrize("own", [None, "20000"])
def test_encoding_caps_codegen_method_size_at_jit_limit_unless_configured(
    configured, monkeypatch, own
):
    def spy_materialize(df, *args):
        limits.add(session.conf.get(key))
        return materialize(df, *args)

    key = "spark.sql.codegen.hugeMethodLimit"
    limits = set()
    materialize = files.materialize
    session = configured({key: own} if own else {})
    monkeypatch.setattr(files, "materialize", spy_materialize)
    staged_data(session).batch(0, 2)
    assert limits == {own or "8000"} and session.conf.get(key, None) == own
