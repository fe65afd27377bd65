"""Shared Spark session and warehouse fixtures."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables, write_warehouse
from wattledger.session import build_session
from wattledger.sinks.store import ResultStore

settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST, since results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def warehouse(tmp_path_factory: pytest.TempPathFactory) -> Callable[[str], str]:
    """Return a path lookup for ``awkward``, ``empty`` or a warehouse under ``TEST_DATA_DIR``."""
    generated_paths = {
        "awkward": write_warehouse(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
        ),
        "empty": write_warehouse(tmp_path_factory.mktemp("empty"), {}),
    }
    return lambda name: generated_paths.get(name) or str(
        Path(os.environ["TEST_DATA_DIR"], name)
    )


@pytest.fixture
def open_store(spark: SparkSession, tmp_path: Path) -> Callable[[], ResultStore]:
    """Return a factory that reopens the test's result store, simulating a job restart."""
    return lambda: ResultStore(spark, str(tmp_path / "output [1]"))
