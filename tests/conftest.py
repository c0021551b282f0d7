"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.deliveries import DeliveryBuilder, build_edge_case_delivery

# The tests compile thousands of small query plans, which need a larger JVM code cache than the default.
_JVM_OPTIONS = "-XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms4g"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.ui.enabled": False,
        "spark.ui.showConsoleProgress": False,
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": 8,
        "spark.sql.codegen.cache.maxEntries": 4000,
        "spark.sql.artifact.isolation.enabled": False,
        "spark.sql.ui.retainedExecutions": 10,
        "spark.python.sql.dataFrameDebugging.enabled": False,
        # Use a time zone with daylight saving time; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = (
        SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configured(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Path to a sample export with about 6,000 order lines."""
    return _sample_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Path to a sample export large enough for model training."""
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Path to a sample export large enough to measure classifier error rates."""
    return _sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return build_edge_case_delivery(tmp_path_factory.mktemp("awkward")).write()


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return DeliveryBuilder(tmp_path_factory.mktemp("empty")).write()


@pytest.fixture
def chain(tmp_path) -> DeliveryBuilder:
    """A delivery builder pre-populated with store 1, product 1 and customer 1, for tests to extend."""
    builder = DeliveryBuilder(tmp_path / "delivery")
    builder.store(1)
    builder.product(1)
    builder.customer(1)
    return builder


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")
