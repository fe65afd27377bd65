"""Check that every query with a SQL specification returns exactly the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from wattledger.operators.joins import BROADCAST_LIMIT_CONFIG_KEY
from wattledger.registry import QUERIES
from wattledger.specs import load_spec_sql

QUERIES_WITH_SPECS = [name for name, query in QUERIES.items() if load_spec_sql(query)]

# Force the large-input code paths on small data: shuffle joins, salting and many partitions.
LARGE_INPUT_CONF = {
    BROADCAST_LIMIT_CONFIG_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
SCENARIOS = {
    "sample": ("sf0.01", {}),
    "empty": ("empty", {}),
    "awkward": ("awkward", {}),
    "awkward as if large": ("awkward", LARGE_INPUT_CONF),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def comparisons(spark, warehouse, request):
    """Return one scenario's comparison futures, keyed by query name.

    The comparisons run concurrently because small jobs leave cores idle.
    """
    dataset, conf = SCENARIOS[request.param]
    session = spark.newSession()
    location = warehouse(dataset)
    for key, value in conf.items():
        session.conf.set(key, value)

    def assert_matches_spec(query) -> None:
        assert_matches_sql(query(session, location), load_spec_sql(query), location)

    tests = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    selected = {item.callspec.params["name"] for item in tests}
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(assert_matches_spec, QUERIES[name])
            for name in sorted(selected)
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_query_matches_sql_spec(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - set(QUERIES_WITH_SPECS)))
def test_query_without_spec_returns_no_rows_for_empty_tables(spark, warehouse, name):
    assert QUERIES[name](spark, warehouse("empty")).isEmpty()
