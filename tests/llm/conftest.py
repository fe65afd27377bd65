"""Spark session fixtures for the corpus tests."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.llm.corpus import LARGE_INPUT_CONF
from wattledger.session import settings


@pytest.fixture(params=["small", "as if large"])
def any_size(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Iterator[SparkSession]:
    """Run a test twice: once with broadcast lookups and once with shuffle joins only."""
    with settings(spark, LARGE_INPUT_CONF if request.param == "as if large" else {}):
        yield spark
