"""Shared fixtures for the Spark session and the test databases."""

import os
from pathlib import Path

import pytest

from tableshift.session import build_session
from tests.awkward import write_edge_case_database
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with daylight saving, to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # The optimising JIT compiler costs more than it saves on thousands of tiny queries.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path of the synthetic sample database."""
    return str(Path(os.environ["TEST_DATA_DIR"]).absolute() / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write a small database consisting mostly of edge cases, and return its path."""
    return write_edge_case_database(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def out(tmp_path) -> str:
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable automatic broadcast joins and partition coalescing to mimic large-table plans."""
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_table_conf):
        yield
