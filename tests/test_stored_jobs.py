"""Tests for the outputs and failure recovery of batch jobs that persist tables."""

import csv
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    with_read_counter,
    collect_rows,
    collect_sql_rows,
    stop_at_commit,
    table,
)
from wattledger.errors import DataQualityError
from wattledger.plans.aliases import edits, export
from wattledger.plans.aliases.rules import AliasRules
from wattledger.plans.benchmark import history
from wattledger.plans.benchmark.snapshot import list_snapshot_months
from wattledger.plans.linking import backfill
from wattledger.plans.usage import cleaning
from wattledger.registry import QUERIES
from wattledger.sinks.store import Commit, ResultStore
from wattledger.sources.warehouse import SCHEMAS, Warehouse
from wattledger.specs import load_spec_sql


@pytest.fixture
def data(spark, warehouse):
    return Warehouse(spark, warehouse("awkward"))


def test_interrupted_backfill_reprocesses_only_unfinished_months(data, open_store):
    query = QUERIES["enrichment_backfill"]
    inputs = data.spark, data.location, open_store().path
    with stop_at_commit(4):
        query(*inputs)
    committed_folders = open_store().folders(backfill.ENRICHED_HISTORY)
    assert len(committed_folders) == len(open_store().progress["finished_months"]) == 2
    result = query(*inputs)
    assert_matches_sql(result, load_spec_sql(query), data.location)
    all_folders = set(open_store().folders(backfill.ENRICHED_HISTORY))
    assert set(committed_folders) < all_folders

    reprocessed = query(*inputs, redo=[date(2026, 1, 1)])
    replaced_folders = all_folders - set(
        open_store().folders(backfill.ENRICHED_HISTORY)
    )
    assert [Path(folder).name for folder in replaced_folders] == ["month=2026-01-01"]
    assert_same_rows(collect_rows(reprocessed), collect_rows(result))


def test_catalogue_upsert_is_independent_of_snapshot_order(data, open_store):
    scores = data.table("model_scores")
    months = list_snapshot_months(scores)
    for month in [*reversed(months), months[-1], months[1]]:
        snapshot = scores.where(F.col("snapshot_month") == month)
        catalogue = history.merge_into_catalogue(open_store(), snapshot)
    assert_matches_sql(
        catalogue, load_spec_sql(QUERIES["score_catalogue_upsert"]), data.location
    )
    with stop_at_commit():
        history.merge_into_catalogue(
            open_store(), scores.withColumn("model", F.lit("new/model"))
        )
    assert open_store().read(history.CATALOGUE).count() == catalogue.count()


def test_incremental_refresh_matches_full_recompute_after_rule_edits(
    spark, data, open_store
):
    usage = data.table("usage_log")
    new_rules = AliasRules(
        edits.merge_edits(data.table("alias_rules"), data.table("rule_edits"))
    )
    edits.write_resolved_usage(open_store(), usage, AliasRules.load(data))
    assert not edits.refresh_resolved_usage(open_store(), new_rules).isEmpty()
    recomputed_store = ResultStore(spark)
    edits.write_resolved_usage(recomputed_store, usage, new_rules)
    assert collect_rows(open_store().read(edits.RESOLVED_USAGE)) == collect_rows(
        recomputed_store.read(edits.RESOLVED_USAGE)
    )
    assert edits.refresh_resolved_usage(open_store(), new_rules).isEmpty()


def test_one_edited_rule_rewrites_one_bucket(data, open_store):
    rules = AliasRules.load(data)
    edits.write_resolved_usage(open_store(), data.table("usage_log"), rules)
    original_folders = set(open_store().folders(edits.RESOLVED_USAGE))
    edits.refresh_resolved_usage(
        open_store(), AliasRules(rules.table.where("model <> 'beta'"))
    )
    assert len(original_folders) > 5
    assert len(original_folders - set(open_store().folders(edits.RESOLVED_USAGE))) == 1


def test_merge_edits_is_idempotent(spark, data):
    columns = ("model", "task", "hf_url")
    once = collect_rows(
        edits.merge_edits(data.table("alias_rules"), data.table("rule_edits")), *columns
    )
    twice = edits.merge_edits(
        table(spark, SCHEMAS["alias_rules"], once), data.table("rule_edits")
    )
    assert collect_rows(twice, *columns) == once


def test_union_of_valid_and_rejected_rows_equals_input(data, open_store):
    usage = data.table("usage_log")
    rejected = cleaning.validate(open_store(), usage).drop("reasons")
    assert collect_rows(
        open_store().read(cleaning.VALID_USAGE).union(rejected)
    ) == collect_rows(usage)


def test_python_csv_reader_reads_each_exported_row_once(data, open_store):
    usage = data.table("usage_log")
    for _ in range(2):
        export.export_resolved(open_store(), usage, AliasRules.load(data))
    actual = []
    for folder in open_store().folders(export.CSV_EXPORT):
        for path in Path(folder.removeprefix("file:")).glob("*.csv"):
            with path.open(encoding="utf-8", newline="") as file:
                actual += [
                    (int(row["usage_id"]), row["note"]) for row in csv.DictReader(file)
                ]
    assert sorted(actual) == collect_rows(
        usage.fillna({"note": ""}), "usage_id", "note"
    )


def test_export_scans_usage_once(data, open_store):
    usage, n_read = with_read_counter(data.table("usage_log"))
    exported = export.export_resolved(open_store(), usage, AliasRules.load(data))
    assert n_read.value == exported.count() == data.table("usage_log").count()


@pytest.mark.parametrize("n_rows", [0, 2])
def test_export_handles_empty_input_and_duplicate_null_rows(spark, open_store, n_rows):
    usage = table(spark, SCHEMAS["usage_log"], [(None,) * 11] * n_rows)
    exported = export.export_resolved(open_store(), usage, AliasRules.starter(spark))
    assert collect_rows(exported) == [(None,) * len(export.EXPORTED_COLUMNS)] * n_rows


@pytest.mark.parametrize("n_left", [0, 1])
def test_export_with_missing_rows_is_not_published(data, open_store, n_left):
    usage = data.table("usage_log")
    raises_mismatch = pytest.raises(
        DataQualityError, match=f"{usage.count()} rows .* {n_left} read back"
    )
    with patch.object(
        Commit, "read", return_value=usage.limit(n_left)
    ), raises_mismatch:
        export.export_resolved(open_store(), usage, AliasRules.load(data))
    assert not open_store().has(export.CSV_EXPORT)


def test_export_tolerates_double_counted_observation_metric(data, open_store):
    usage = data.table("usage_log")
    with patch.object(Observation, "get", {"n_rows": 2 * usage.count()}):
        exported = export.export_resolved(open_store(), usage, AliasRules.load(data))
    assert exported.count() == usage.count()


def test_scores_with_malformed_model_ids_are_quarantined_at_logged_path(
    spark, data, caplog
):
    with caplog.at_level("INFO", "wattledger"):
        QUERIES["usage_enrichment"](spark, data.location)
    quarantine = ResultStore(spark, caplog.messages[-1].split()[-1]).read(
        "score_quarantine"
    )
    expected = collect_sql_rows(
        "SELECT score_id FROM snapshot WHERE several_slashes", data.location
    )
    assert expected and collect_rows(quarantine, "score_id") == expected
