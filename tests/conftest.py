"""Shared fixtures for the Spark session and test data folders."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.builders import write_tables
from tests.networks import generate_edge_case_network


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session that is tuned for many small jobs and retries failed tasks once to mimic a cluster.

    The session time zone is deliberately not UTC, to expose results that depend on it.
    """
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.session.timeZone", "America/Punta_Arenas")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the folder that holds the sample tables at each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_network(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
