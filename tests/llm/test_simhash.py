"""Tests comparing SimHash grouping, the grid join and connected components with brute force."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import (
    LARGE_INPUT_CONF,
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
)
from tests.support import sort_rows, collect_rows, table
from wattledger.llm.components import connected_components
from wattledger.llm.joins import left_join_skewed
from wattledger.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    group_near_duplicates,
    segment_counts,
    simhash,
)
from wattledger.session import settings


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def reference_hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    majority_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in majority_bits))


def reference_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    return components


def build_near_duplicates() -> list[tuple]:
    """Build exact duplicates and a chain of incremental edits whose endpoints are dissimilar."""
    words = generate_text(1, 1500).split()
    edit_chain = []
    for step in range(60):
        words[step * 20] = f"edit{step}"
        edit_chain.append((500 - step, " ".join(words), "a"))
    duplicates = [
        (doc_id, generate_text(2, 50).upper(), "a") for doc_id in range(1000, 1400)
    ]
    return [
        *edit_chain,
        *duplicates,
        (999, generate_text(2, 50), "b"),
        (7, generate_text(3, 50), "b"),
        *EDGE_CASE_DOCUMENTS,
    ]


def expected_groups(docs: list[tuple]) -> list[tuple]:
    doc_fingerprints = [
        (doc_id, simhash((text or "").encode())) for doc_id, text, _ in docs
    ]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    groups = reference_connected_components(
        fingerprints,
        (
            p
            for p in combinations(fingerprints, 2)
            if reference_hamming_distance(*p) <= 2
        ),
    )
    min_id_by_group = {
        group: min(
            (
                i
                for i, fingerprint in doc_fingerprints
                if fingerprint in group and i is not None
            ),
            default=None,
        )
        for group in groups.values()
    }
    return sort_rows(
        (i, fingerprint, min_id_by_group[groups[fingerprint]])
        for i, fingerprint in doc_fingerprints
    )


@pytest.mark.parametrize("n_words", [0, 1, 2, 3, 4, 256, 257, 258, 2000])
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(n_words):
    for text in (generate_text(n_words, n_words).title(), "É\x1fa\u00a0B " * n_words):
        assert simhash(text.encode()) == reference_simhash(text)


def test_near_duplicate_groups_match_brute_force(any_size):
    docs = build_near_duplicates()
    result = collect_rows(group_near_duplicates(create_documents_df(any_size, docs)))
    assert result == expected_groups(docs)
    assert any(
        a[2] == b[2] and reference_hamming_distance(a[1], b[1]) > 2
        for a, b in combinations(result[:70], 2)
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    docs_df = create_documents_df(spark, build_near_duplicates())
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    # Two unrelated texts share doc_id 9008, and one of them is duplicated.
    expected_ids = [
        *{(group_id,) for _, _, group_id in expected_groups(build_near_duplicates())},
        (9008,),
    ]
    assert collect_rows(deduplicated_df, "doc_id") == sort_rows(expected_ids)


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "max_distance, segment_bits", [(0, 2), (1, 4), (2, 2), (3, 8), (4, 16)]
)
def test_grid_join_finds_all_near_duplicate_pairs_with_skewed_cell(
    spark, max_distance, segment_bits
):
    rng, values = random.Random(0), set()
    for center in [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(10))]:
        for _ in range(25):
            flipped_bits = rng.sample(range(64), rng.randint(0, 3))
            values.add(to_signed_int64(center ^ sum(1 << bit for bit in flipped_bits)))
    values |= {sum(1 << 2 * i + (n >> i & 1) for i in range(8)) for n in range(256)}
    fingerprints_df = table(spark, "fingerprint bigint", [(value,) for value in values])
    expected = {
        pair
        for pair in combinations(sorted(values), 2)
        if reference_hamming_distance(*pair) <= max_distance
    }
    assert (
        set(
            collect_rows(
                find_near_duplicate_pairs(fingerprints_df, max_distance, segment_bits)
            )
        )
        == expected
    )


def test_segment_counts_packs_popcount_of_each_segment(spark):
    packed_counts = segment_counts(F.lit(to_signed_int64(0xFF00_0000_0000_0731)), 4)
    assert spark.range(1).select(packed_counts).first()[0] == 0x4400_0000_0000_0321


def test_connected_components_handles_long_path_star_and_cycle(spark):
    edges = [
        *pairwise(range(200)),
        *((-1, n) for n in range(1000, 1300)),
        (500, 501),
        (501, 500),
    ]
    labels = dict(
        collect_rows(connected_components(table(spark, "a bigint, b bigint", edges)))
    )
    components = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert labels.keys() == components.keys() and len(set(labels.values())) == 3
    assert all(label in components[node] for node, label in labels.items())


def test_skewed_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(9000).withColumn(
        "key", F.when(F.col("id") < 10, F.col("id")).otherwise(0)
    )
    lookup_df = table(spark, "key bigint, value string", [(0, "hot"), (1, "cold")])
    with settings(spark, LARGE_INPUT_CONF):
        joined_df = left_join_skewed(skewed_df, lookup_df, ["key"], F.xxhash64("id"))
        result = collect_rows(joined_df.select("value", F.spark_partition_id()))
    assert Counter(value for value, _ in result) == {"hot": 8991, "cold": 1, None: 8}
    assert max(Counter(partition_id for _, partition_id in result).values()) < 9000 / 3
