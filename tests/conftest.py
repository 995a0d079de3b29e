"""Fixtures for the shared Spark session and test data directories."""

import os
from contextlib import chdir

import pytest

from gablecast.session import build_session
from tests.made_up import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start Spark outside the repository so tasks cannot import the package, as on a cluster."""
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Disable the optimising JIT compiler, which only slows down thousands of tiny test jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    with chdir(tmp_path_factory.mktemp("session")):
        session = build_session("gablecast-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so small tables keep multiple shuffle partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to the dataset with 2,000 sold homes."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path to the dataset with 20,000 sold homes."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a small dataset of mostly edge-case rows and return its path."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the small and edge-case datasets."""
    return request.getfixturevalue(request.param)
