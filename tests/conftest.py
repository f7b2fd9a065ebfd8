from __future__ import annotations

import pytest

from staycast import BoostedTrees, ChurnModel
from staycast.learning.learners import fit
from staycast.learning.training import Holdout
from staycast.plans.inputs import load_training_data
from staycast.session import build_session
from tests.comparison import data_dir
from tests.odd_tables import write_edge_case_tables

SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    # Thousands of tiny jobs can fill the JVM's default code cache, which disables JIT compilation.
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))}
    session = build_session("local[*]", SETTINGS | checkpoint_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session options for the duration of a test."""
    original_conf = {}

    def set_options(options):
        for name, value in options.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_options
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def large_table_plans(configure):
    """Disable automatic broadcast joins and partition coalescing to mimic large-table plans."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return data_dir("sf0.1")


@pytest.fixture(scope="session")
def labelled(spark, medium_dir):
    return load_training_data(spark, medium_dir)


@pytest.fixture(scope="session")
def holdout(labelled):
    return Holdout.of(labelled.rows)


@pytest.fixture(scope="session")
def model(labelled, holdout):
    return ChurnModel(labelled.schema, fit(holdout.train, BoostedTrees(8, 3, 0.4)))


@pytest.fixture(scope="session")
def model_location(spark, model, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("model"))
    model.save(spark, location)
    return location
