"""Spark session and input table fixtures. ``TEST_DATA_DIR`` is the directory containing sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import odd_tables

# Forces small tables through the large-table code paths: no broadcasts, and many blocks and slices.
STRESS_CONFIG = {
    "spark.clickloom.broadcastBytes": 0,
    "spark.clickloom.blockRows": 200,
    "spark.clickloom.taskBytes": 1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 11,
    "spark.sql.ansi.enabled": False,
    "spark.sql.session.timeZone": "Asia/Kolkata",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", 8)
        .config("spark.driver.memory", "4g")
        # The suite runs thousands of plans on tiny tables, so keep parallelism low and cache generated code.
        .config("spark.default.parallelism", 3)
        .config("spark.sql.codegen.cache.maxEntries", 5000)
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def configured(spark):
    """Return a factory that creates sessions with config overrides."""

    def create_session(overrides):
        session = spark.newSession()
        for key, value in overrides.items():
            session.conf.set(key, value)
        return session

    return create_session


@pytest.fixture(scope="session")
def strained(configured):
    return configured(STRESS_CONFIG)


@pytest.fixture(scope="session")
def tiny_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, tiny_dir):
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.with_edge_case_rows(tiny_dir)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, tiny_dir):
    return odd_tables.write(
        tmp_path_factory.mktemp("empty"), odd_tables.empty_tables(tiny_dir)
    )
