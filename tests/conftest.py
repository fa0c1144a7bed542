"""Shared fixtures: one Spark session, and data directories with sample, edge-case and empty tables."""

import os

import pytest
from pyspark.sql import SparkSession

from tests import made_up

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def cluster_plans(spark, monkeypatch):
    """Force large-scale code paths on small inputs: many range partitions, salted joins and no broadcasts."""
    monkeypatch.setattr("adscreen.operators.distributed.BROADCAST_ROWS", -1)
    monkeypatch.setattr("adscreen.operators.distributed.HOT_KEY_ROWS", 5)
    monkeypatch.setattr("adscreen.operators.indexing.MAX_INLINE_VALUES", 1)
    monkeypatch.setattr("adscreen.operators.phrases.TEXTS_PER_STEP", 7)
    monkeypatch.setattr("adscreen.operators.sampling.COPIES_PER_TASK", 2)
    monkeypatch.setattr("adscreen.operators.words.BROADCAST_BYTES", -1)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
