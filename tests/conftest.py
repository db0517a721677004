"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from dataclasses import replace

import pytest
from pyspark.sql import SparkSession

from riskloom.plans.settings import DEFAULTS, Settings
from riskloom.sources.tables import Tables, read_tables
from tests.awkward import write_edge_case_tables
from tests.planted import write_synthetic_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Override session config for one test."""
    original_settings = {}

    def set_conf(name: str, value: str) -> None:
        original_settings.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure) -> None:
    """Disable broadcast joins and partition coalescing so that small tables exercise the large-table code paths."""
    configure("spark.riskloom.broadcastLimitBytes", "0")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """The sample tables with 200 profiles."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """The sample tables with 2,000 profiles, enough to train a model."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Small tables of dirty, edge-case data that still conforms to the schemas."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory) -> str:
    """Narrow synthetic tables with edge-case rows and a known signal for models to learn."""
    folder = tmp_path_factory.mktemp("planted")
    write_synthetic_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def tables(spark, planted_dir) -> Tables:
    return read_tables(spark, planted_dir)


@pytest.fixture(scope="session")
def quick() -> Settings:
    """Lightweight settings that run every step of a job in seconds."""
    return replace(DEFAULTS.with_trees(5), max_passes=2)
