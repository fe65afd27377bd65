"""Tests comparing root finding and connected components with pure-Python references."""

import random
from collections import defaultdict
from unittest.mock import patch

import pytest

from tests.support import collect_rows, table
from wattledger.operators import chains


def random_links(seed: int) -> dict[int, int | None]:
    rng = random.Random(seed)
    nodes = rng.sample(range(1000), 300)
    links = {
        node: rng.choice([rng.choice(nodes)] * 6 + [None, node, 1000 + node % 3])
        for node in nodes
    }
    cycle, tail = nodes[:37], nodes[36:120]
    links.update(zip(cycle, cycle[1:] + cycle[:1], strict=True))
    links.update(zip(tail[1:], tail, strict=False))
    return links


CASES = {
    "random": random_links(1),
    "other random": random_links(2),
    "only a cycle": {node: (node + 1) % 16 for node in range(16)},
    "rising tail into a cycle": {node: node + 1 for node in range(40)} | {40: 38},
    "falling tail into a cycle": {node: node - 1 for node in range(1, 40)} | {0: 1},
}


@pytest.mark.parametrize("links", CASES.values(), ids=CASES)
def test_roots_match_reference(spark, links):
    expected = []
    for node in links:
        path = [node]
        while (parent := links.get(path[-1])) is not None and parent not in path:
            path.append(parent)
        if parent in (None, path[-1]):
            expected.append((node, path[-1], len(path) - 1))
    df = table(spark, "node int, parent int", links.items())
    assert collect_rows(chains.find_roots(df)) == sorted(expected)


@pytest.mark.parametrize("links", CASES.values(), ids=CASES)
def test_connected_components_match_reference(spark, links):
    expected_components = {node: {node} for node in {*links, *links.values()} - {None}}
    for node, parent in links.items():
        merged = expected_components[node] | expected_components.get(parent, set())
        expected_components.update(dict.fromkeys(merged, merged))
    actual_components = defaultdict(list)
    for node, label in collect_rows(
        chains.find_connected_components(
            table(spark, "node int, parent int", links.items())
        )
    ):
        actual_components[label].append(node)
    assert sorted(map(tuple, actual_components.values())) == sorted(
        {tuple(sorted(c)) for c in expected_components.values()}
    )


def test_iteration_count_is_logarithmic_in_chain_depth(spark):
    chain_df = spark.range(1000).selectExpr("id AS node", "id + 1 AS parent")
    with patch.object(
        chains, "materialize", wraps=chains.materialize
    ) as materialize_spy:
        assert collect_rows(chains.find_roots(chain_df).where("node = 0")) == [
            (0, 1000, 1000)
        ]
    assert materialize_spy.call_count <= 12
