"""Shared Spark session and dataset fixtures."""

import os

import pytest
from pyspark.sql import SparkSession

from tests.datasets import make_edge_case_tables, write_tables

FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Compilation and call-site capture dominate the runtime of thousands of tiny queries.
        .config("spark.driver.extraJavaOptions", FAST_JIT_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a large UTC offset to catch results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_sample_dir(name):
    """Return the path of a sample dataset under `TEST_DATA_DIR`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir():
    """Sample tables with 100 cells."""
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    """Sample tables with 1,000 cells."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Sample tables with 10,000 cells."""
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Small tables covering many edge cases."""
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Tables with no cells, log rows or models."""
    tables = make_edge_case_tables()
    reference_tables = {name: tables[name] for name in ("genes", "target_basis")}
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(tables, []) | reference_tables
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def out_dir(tmp_path):
    """An output directory that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def uncoalesced(settings):
    """Disable AQE partition coalescing so small shuffles keep many partitions, like large ones."""
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
