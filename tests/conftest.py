"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from claimloom.session import build_session
from tests.awkward import generate_edge_case_rows, write_folder

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            # The optimizing JIT compiler is not worth its overhead for thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC"
            " -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m -Xms1g -Xmn400m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Realistic tables, large enough to train the models."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.01")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Small edge-case tables with hot keys, ties, nulls, orphan records and malformed values."""
    return write_folder(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_rows(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("empty"), {})
