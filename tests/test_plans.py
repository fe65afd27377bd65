"""Tests for physical plan properties that affect performance at scale."""

import re
from datetime import date

import pytest

from tests.support import get_final_plan
from wattledger.operators.joins import BROADCAST_LIMIT_CONFIG_KEY
from wattledger.plans.usage.freshness import compute_freshness
from wattledger.registry import QUERIES
from wattledger.session import settings

# Simulate large tables, whose size estimates never trigger an automatic broadcast join.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.maxMetadataStringLength": 999,
}


@pytest.fixture
def run(spark, warehouse):
    with settings(spark, LARGE_INPUT_CONF):
        yield lambda name: QUERIES[name](spark, warehouse("sf0.001"))


def find_usage_scans(plan: str) -> list[str]:
    return [
        line for line in plan.splitlines() if "FileScan" in line and "usage_log" in line
    ]


@pytest.mark.parametrize(
    "name", ["usage_enrichment", "usage_enrichment_strict", "usage_best_score"]
)
def test_enrichment_scans_usage_once_without_shuffling_it(run, name):
    plan = get_final_plan(run(name))
    assert len(find_usage_scans(plan)) == 1
    assert not re.search(
        "SortMergeJoin|ShuffledHashJoin|NestedLoop|Cartesian|Python", plan
    )


@pytest.mark.parametrize("limit", [2**25, 0], ids=["broadcast", "salted"])
def test_energy_report_prunes_columns_and_pushes_down_snapshot_filter(
    spark, run, limit
):
    with settings(spark, {BROADCAST_LIMIT_CONFIG_KEY: limit}):
        plan = get_final_plan(run("daily_model_energy"))
    (scan,) = find_usage_scans(plan)
    assert not re.search("note|team|tokens|user_id", scan.partition("ReadSchema")[2])
    assert "EqualTo(snapshot_month,2026-02-01)" in plan


@pytest.mark.parametrize(
    "name", ["daily_model_energy", "top_energy_users", "usage_review_sample"]
)
def test_window_group_limit_is_applied_before_shuffle(run, name):
    assert re.search(r"WindowGroupLimit .* Partial", get_final_plan(run(name)))


def test_month_filter_is_pushed_down_for_string_dates(run):
    assert "StringStartsWith(usage_date,2026-01-)" in get_final_plan(
        run("month_usage_extract")
    )


def test_freshness_check_on_enriched_usage_eliminates_joins(run):
    assert "Join" not in get_final_plan(
        compute_freshness(run("usage_enrichment"), "date", date(2026, 1, 15))
    )


def test_leaderboard_windows_are_partitioned_by_slice(run):
    windows = re.findall(
        r"windowspecdefinition\(.*?specifiedwindowframe",
        get_final_plan(run("task_leaderboard")),
    )
    assert windows and all("_slice" in window for window in windows)
