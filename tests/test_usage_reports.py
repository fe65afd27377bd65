"""Tests for usage reports with no exact SQL equivalent, and for the generic freshness check."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.awkward import write_warehouse
from tests.brute_force import ascii_lower, edit_distance
from tests.support import (
    sort_rows,
    collect_rows,
    get_shuffle_row_counts,
    collect_sql_rows,
    table,
)
from wattledger.plans.aliases.rules import AliasRules
from wattledger.plans.usage import audience
from wattledger.plans.usage.freshness import check_freshness, compute_freshness
from wattledger.plans.usage.versions import summarize_versions
from wattledger.registry import QUERIES
from wattledger.sources.warehouse import SCHEMAS, Warehouse

parametrize_warehouses = pytest.mark.parametrize("data", ["sf0.01", "awkward"])


@pytest.mark.parametrize(
    ("kind", "value"),
    [
        ("string", "2025-12-31"),
        ("date", date(2025, 12, 31)),
        ("timestamp_ntz", datetime(2025, 12, 31)),
    ],
)
def test_freshness_accepts_string_date_and_timestamp_columns(spark, kind, value):
    df = table(spark, f"seen {kind}", [(value,), (None,)])
    expected = {
        date(2025, 12, 1): False,
        date(2026, 1, 1): True,
        date(2024, 12, 31): True,
    }
    assert (
        dict(
            collect_rows(
                check_freshness(df, "seen", list(expected)), "as_of", "is_stale"
            )
        )
        == expected
    )


def test_freshness_defaults_to_today_and_only_warns_on_stale_data(spark, caplog):
    assert (
        not compute_freshness(table(spark, "day date", [(date.today(),)]), "day")
        .first()
        .is_stale
    )
    report = check_freshness(table(spark, "day date", [(None,)]), "day").first()
    assert (report.as_of, report.is_stale) == (date.today(), True)
    assert "no records were found for the current month" in caplog.text


def test_month_with_only_unscored_usage_is_stale(spark, tmp_path):
    usage_dates = {"scored": "2025-12-05", "unscored": "2026-01-05"}
    tables = {
        "usage_log": [
            (1, day, model, *[None] * 7, datetime(2026, 1, 6))
            for model, day in usage_dates.items()
        ],
        "alias_rules": [(alias, None, f"hub/acme/{alias}") for alias in usage_dates],
        "model_scores": [(1, date(2026, 2, 1), "chat", "acme/scored", 1.0, None, None)],
    }
    warehouse_path = write_warehouse(tmp_path, tables)
    for as_of, is_stale in ((date(2025, 12, 15), False), (date(2026, 1, 15), True)):
        freshness_df = QUERIES["enrichment_freshness"](
            spark, warehouse_path, as_of=as_of
        )
        assert collect_rows(freshness_df, "is_stale") == [(is_stale,)]


def test_enriched_usage_is_fresh_only_in_months_with_records(spark, warehouse):
    for as_of, is_stale in ((date(2026, 1, 15), False), (date(2026, 2, 15), True)):
        freshness_df = QUERIES["enrichment_freshness"](
            spark, warehouse("sf0.001"), as_of=as_of
        )
        assert collect_rows(freshness_df, "is_stale") == [(is_stale,)]


@parametrize_warehouses
def test_unmapped_aliases_match_brute_force(spark, warehouse, data):
    known_aliases = [
        alias
        for (alias,) in collect_sql_rows("SELECT model FROM rules", warehouse(data))
    ]
    unmapped_usage = collect_sql_rows(
        """SELECT model, count(*), count(DISTINCT user_id),
        coalesce(sum(usable_requests), 0)::BIGINT, min(day), max(day)
        FROM usage WHERE model IS NOT NULL AND NOT has_rule GROUP BY 1""",
        warehouse(data),
    )
    expected = []
    for alias, *metrics in unmapped_usage:
        candidates = (
            other for other in known_aliases if abs(len(other) - len(alias)) <= 2
        )
        distances = (
            (edit_distance(ascii_lower(alias), ascii_lower(c)), c) for c in candidates
        )
        distance, nearest = min(
            (pair for pair in distances if pair[0] <= 2), default=(None, None)
        )
        expected.append((alias, *metrics, nearest, distance))
    assert collect_rows(
        QUERIES["unmapped_aliases"](spark, warehouse(data))
    ) == sort_rows(expected)


@parametrize_warehouses
def test_small_user_counts_are_exact(spark, warehouse, data):
    exact_sql = """SELECT month, aie_name, count(*), count(DISTINCT user_id) FROM usage
        WHERE day IS NOT NULL GROUP BY GROUPING SETS ((month, aie_name), (aie_name))"""
    estimated_df = QUERIES["approx_active_users"](spark, warehouse(data))
    assert collect_rows(estimated_df) == collect_sql_rows(exact_sql, warehouse(data))


def test_large_user_counts_are_within_tolerance_and_ignore_duplicates_and_order(spark):
    usage_df = spark.range(300_000).select(
        F.format_string("2026-01-%02d", F.col("id") % 7 + 1).alias("usage_date"),
        F.lit("gptoss20b").alias("model"),
        (F.col("id") % 100_000).alias("user_id"),
    )
    estimates = set()
    for input_df in (
        usage_df,
        usage_df.union(usage_df.where("user_id % 3 = 0")).repartition(5),
    ):
        sketches_df = audience.build_daily_user_sketches(
            input_df, AliasRules.starter(spark)
        )
        weekly_df = audience.estimate_active_users_between(
            sketches_df, date(2026, 1, 1), date(2026, 1, 7)
        )
        estimates.add(weekly_df.first().n_users)
    assert list(estimates) == [pytest.approx(100_000, rel=0.04)]


@parametrize_warehouses
def test_energy_quantile_rank_error_is_within_half_a_percent(spark, warehouse, data):
    values_sql = """SELECT month, task, list(wh ORDER BY wh) FROM usage
        WHERE day IS NOT NULL AND wh IS NOT NULL GROUP BY 1, 2"""
    groups = {
        (month, task): wh_values
        for month, task, wh_values in collect_sql_rows(values_sql, warehouse(data))
    }
    result = collect_rows(QUERIES["approx_energy_quantiles"](spark, warehouse(data)))
    assert len(result) == len(groups)
    for month, task, n, max_wh, *estimates in result:
        wh_values = groups[month, task]
        assert (n, max_wh) == (len(wh_values), pytest.approx(wh_values[-1]))
        for q, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            lower_bound = wh_values[max(math.floor((q - 0.005) * n), 1) - 1]
            upper_bound = wh_values[min(math.ceil((q + 0.005) * n) + 1, n) - 1]
            assert lower_bound * (1 - 1e-9) <= estimate <= upper_bound * (1 + 1e-9)


@parametrize_warehouses
def test_review_sample_covers_all_strata_and_ignores_order_and_duplicates(
    spark, warehouse, data
):
    population_sql = """SELECT DISTINCT usage_id, exported_at, usage_date, model, requests, aie_name
        FROM usage"""
    population = set(collect_sql_rows(population_sql, warehouse(data)))
    stratum_sizes = Counter(record[-1] for record in population)
    sample = collect_rows(QUERIES["usage_review_sample"](spark, warehouse(data)))
    assert len(set(sample)) == len(sample) and {row[:6] for row in sample} <= population
    assert Counter(row[5:] for row in sample) == {
        (name, size, size / min(size, 20)): min(size, 20)
        for name, size in stratum_sizes.items()
    }
    tables = Warehouse(spark, warehouse(data))
    usage_df = tables.table("usage_log")
    reshuffled_df = usage_df.union(usage_df.where("usage_id % 2 = 0")).repartition(7)
    assert (
        collect_rows(audience.sample_for_review(reshuffled_df, AliasRules.load(tables)))
        == sample
    )


def test_review_sample_is_not_biased_by_usage_id(spark, warehouse):
    ids_by_model = defaultdict(list)
    for name, usage_id in collect_sql_rows(
        "SELECT DISTINCT aie_name, usage_id FROM usage", warehouse("sf0.01")
    ):
        ids_by_model[name].append(usage_id)
    medians = {
        name: statistics.median(usage_ids)
        for name, usage_ids in ids_by_model.items()
        if len(usage_ids) > 100
    }
    sample = collect_rows(
        QUERIES["usage_review_sample"](spark, warehouse("sf0.01")),
        "aie_name",
        "usage_id",
    )
    is_below_median = [
        usage_id < medians[name] for name, usage_id in sample if name in medians
    ]
    assert len(is_below_median) > 400 and 0.45 < statistics.mean(is_below_median) < 0.55


def create_versioned_usage_log(spark, versions):
    """Build a usage log from (usage_id, export day, requests) tuples, with other columns null."""
    rows = [
        (usage_id, *[None] * 5, requests, *[None] * 3, day and datetime(2026, 1, day))
        for usage_id, day, requests in versions
    ]
    return table(spark, SCHEMAS["usage_log"], rows)


def test_latest_versions_query_uses_one_shuffle(spark, warehouse):
    assert (
        len(
            get_shuffle_row_counts(
                QUERIES["usage_latest_versions"](spark, warehouse("sf0.01"))
            )
        )
        == 1
    )


def test_hot_key_is_pre_aggregated_before_shuffle(spark):
    unique_rows = [(usage_id, 1, 0) for usage_id in range(1, 5001)]
    summary_df = summarize_versions(
        create_versioned_usage_log(spark, unique_rows + [(0, 1, 5), (0, 2, 6)] * 600)
    )
    assert 5000 <= sum(get_shuffle_row_counts(summary_df)) < 5300
    actual = collect_rows(
        summary_df, "usage_id", "requests", "n_rows", "n_versions", "first_requests"
    )
    assert actual == [(0, 6, 1200, 2, 5), *((n, 0, 1, 1, 0) for n in range(1, 5001))]


def test_heavily_duplicated_log_is_pre_aggregated_before_shuffle(spark):
    duplicate_rows = [(usage_id, 1, 0) for usage_id in range(1000) for _ in range(5)]
    assert (
        max(
            get_shuffle_row_counts(
                summarize_versions(create_versioned_usage_log(spark, duplicate_rows))
            )
        )
        < 1200
    )


@pytest.mark.parametrize(
    "n_ordinary", [0, 20, 2000], ids=["mostly repeats", "hot", "rare"]
)
def test_version_summary_handles_edge_cases_regardless_of_key_distribution(
    spark, n_ordinary
):
    edge_case_rows = [
        *[(None, 1, 1), (None, 2, 2)],
        *[(1, 1, None), (1, 3, 7), (1, 2, 9), (1, 1, None)],
        *[(2, 1, 4), (2, 2, None), (2, 2, None)],
        *[(3, None, 8), (3, 1, 2)],
        *[(4, None, 8)],
        *[(5, 1, 1), (5, 2, 2), (5, 2, 3), (5, 3, 4)],
    ]
    unique_rows = [(100 + n, 1, 0) for n in range(n_ordinary)]
    summary_df = summarize_versions(
        create_versioned_usage_log(spark, edge_case_rows + unique_rows)
    )
    assert collect_rows(
        summary_df, "usage_id", "requests", "n_rows", "n_versions", "first_requests"
    ) == [
        (1, 7, 4, 3, None),
        (2, None, 3, 2, 4),
        (3, 2, 2, 2, 2),
        (4, 8, 1, 1, None),
        (5, 4, 4, 4, 1),
        *((100 + n, 0, 1, 1, 0) for n in range(n_ordinary)),
    ]
