"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from matchlake.operators.skew import HOT_GROUP_CONF_KEY
from matchlake.runtime import build_session
from tests import awkward_data
from tests.support import settings, write_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the generated 50-match dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the path to the generated 500-match dataset, which is large enough for model evaluation."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write small tables with many nulls, ties, duplicates and malformed files, and return their directory."""
    return write_data(
        tmp_path_factory.mktemp("awkward"), **awkward_data.build_datasets(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def hot_groups(spark):
    """Simulate large data by lowering the hot-group threshold and disabling AQE partition coalescing."""
    with settings(
        spark,
        {
            HOT_GROUP_CONF_KEY: "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield
