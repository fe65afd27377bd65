"""Tests for the fuzzy joins, validated against brute-force pairwise comparison."""

import random
from itertools import product
from string import ascii_lowercase
from unittest.mock import patch

import pytest

from tests.brute_force import edit_distance, trigram_similarity
from tests.support import (
    assert_same_rows,
    get_final_plan,
    collect_rows,
    run_sql,
    get_shuffle_row_counts,
    table,
)
from wattledger.operators import matching
from wattledger.operators.matching import (
    containment_join,
    edit_distance_join,
    jaccard_join,
)
from wattledger.registry import QUERIES
from wattledger.session import settings
from wattledger.specs import load_spec_sql

ALPHABET = "abcdé😀"


def mutate(rng: random.Random, text: str) -> str:
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *ALPHABET]) + text[pos + rng.randrange(2) :]
    return text


@pytest.fixture(params=[1, 2])
def sides(spark, request):
    rng = random.Random(request.param)
    lengths = [*range(14), 20, 30, 45, 150]
    base_texts = ["".join(rng.choices(ALPHABET, k=length)) for length in lengths] + [
        "a" * 9,
        "ab" * 9,
    ]
    left, right = ([mutate(rng, text) for text in base_texts * 5] for _ in range(2))
    left += [a + b for a, b in zip(right[::7], right[3::7], strict=False)]
    dfs = [
        table(spark, "id int, text string", enumerate([*texts, None]))
        for texts in (left, right)
    ]
    return *dfs, [
        (i, j, a, b) for (i, a), (j, b) in product(enumerate(left), enumerate(right))
    ]


def test_edit_distance_join(sides):
    left, right, pairs = sides
    candidates = [
        (i, j, edit_distance(a, b)) for i, j, a, b in pairs if abs(len(a) - len(b)) <= 3
    ]
    for max_distance in range(4):
        assert collect_rows(edit_distance_join(left, right, max_distance)) == [
            p for p in candidates if p[2] <= max_distance
        ]


def test_containment_join(sides):
    left, right, pairs = sides
    expected = [(i, j) for i, j, a, b in pairs if len(b) >= 3 and b in a]
    assert collect_rows(containment_join(left, right, min_length=3)) == expected


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1.0])
def test_jaccard_join(sides, threshold):
    left, right, pairs = sides
    scored_pairs = [(i, j, trigram_similarity(a, b)) for i, j, a, b in pairs]
    expected = [pair for pair in scored_pairs if pair[2] >= threshold]
    assert_same_rows(collect_rows(jaccard_join(left, right, threshold)), expected)


def test_fuzzy_joins_avoid_cartesian_product(sides):
    left, right, _ = sides
    for join_fn, threshold in (
        (edit_distance_join, 2),
        (containment_join, 3),
        (jaccard_join, 0.6),
    ):
        plan = get_final_plan(join_fn(left, right, threshold))
        assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_approx_similar_names_has_high_recall_and_linear_candidate_growth(
    spark, warehouse
):
    query = QUERIES["approx_similar_names"]
    candidate_counts = []
    for data_dir in map(warehouse, ("sf0.01", "sf0.1")):
        with patch.object(
            matching, "_verified", wraps=matching._verified
        ) as verify_spy:
            actual = set(collect_rows(query(spark, data_dir)))
        expected = set(collect_rows(run_sql(load_spec_sql(query), data_dir)))
        assert actual <= expected and len(actual) >= 0.98 * len(expected)
        candidate_counts.append(verify_spy.call_args.args[0].count())
    assert candidate_counts[1] < 20 * candidate_counts[0]


def test_minhash_join_does_not_shuffle_pairs_sharing_only_a_common_suffix(spark):
    rng, n_texts, n_bands = random.Random(3), 400, 49
    # Synthetic model names: any two share nearly half of their trigrams.
    names = [
        "".join(rng.choices(ascii_lowercase, k=7)) + "chat70bplus8bit"
        for _ in range(n_texts)
    ]
    left, right = (
        table(spark, "id int, text string", enumerate(names)) for _ in range(2)
    )
    pairs = product(range(n_texts), repeat=2)
    scored_pairs = [(i, j, trigram_similarity(names[i], names[j])) for i, j in pairs]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        matches = matching.minhash_join(left, right, 0.6)
        assert n_texts <= max(get_shuffle_row_counts(matches)) <= 2 * n_texts * n_bands
    actual = collect_rows(matches)
    expected = {pair for pair in scored_pairs if pair[2] >= 0.6}
    assert len(actual) == len(expected.intersection(actual)) >= 0.98 * len(expected)
