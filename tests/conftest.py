"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from flightlens.plans.joins import BROADCAST_LIMIT_SETTING
from flightlens.session import build_session
from tests.awkward_fleet import write_edge_case_fleet
from tests.builders import configured


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a local SparkSession in a time zone far from UTC, since results must not depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("flightlens-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample fleet datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_fleet(data_root: Path) -> str:
    """Return the directory of the mid-sized sample fleet."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_fleet(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the smallest sample fleet plus synthetic edge-case drones."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_fleet(data_root / "sf0.001", data_dir)
    return str(data_dir)


@pytest.fixture
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins by treating every table as too large to broadcast."""
    with configured(
        spark,
        {BROADCAST_LIMIT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield
