"""Entry points that run the alias jobs against the warehouse at ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.period import SNAPSHOT
from wattledger.plans.aliases import curation, edits, export
from wattledger.plans.aliases.rules import AliasRules
from wattledger.plans.benchmark.snapshot import load_snapshot
from wattledger.scratch import materialize
from wattledger.sinks.store import ResultStore
from wattledger.sources.warehouse import Warehouse


def alias_rules_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the pending inserts, updates and deletes to the rules, and write the result."""
    store = ResultStore(spark, output_dir)
    with store.commit() as commit:
        commit.replace("alias_rules", _load_edited_rules(Warehouse(spark, data_dir)))
        # Validate before publishing: a duplicate alias raises here and aborts the commit.
        AliasRules(commit.read("alias_rules"))
    return store.read("alias_rules")


def rule_edit_reenrichment(
    spark: SparkSession,
    data_dir: str,
    snapshot: date = SNAPSHOT,
    output_dir: str | None = None,
) -> DataFrame:
    """Write resolved usage, refresh it with the pending edits, and return the changed rows."""
    warehouse = Warehouse(spark, data_dir)
    store = ResultStore(spark, output_dir)
    old_rules = AliasRules.load(warehouse)
    new_rules = AliasRules(materialize(_load_edited_rules(warehouse)))
    edits.write_resolved_usage(store, warehouse.table("usage_log"), old_rules)
    changed_df = edits.refresh_resolved_usage(store, new_rules).select(
        "usage_id",
        "exported_at",
        "model",
        "old_task",
        F.col("task").alias("new_task"),
        "old_aie_name",
        F.col("aie_name").alias("new_aie_name"),
    )
    scores = load_snapshot(warehouse, snapshot)
    changed_df = edits.with_match_count(
        changed_df, "old_aie_name", "old_matches", scores, old_rules
    )
    return edits.with_match_count(
        changed_df, "new_aie_name", "new_matches", scores, new_rules
    )


def resolved_usage_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export resolved usage as CSV partitioned by month, verifying that no rows are lost."""
    warehouse = Warehouse(spark, data_dir)
    return export.export_resolved(
        ResultStore(spark, output_dir),
        warehouse.table("usage_log"),
        AliasRules.load(warehouse),
    )


def unmapped_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unmapped aliases with their traffic and nearest known alias."""
    warehouse = Warehouse(spark, data_dir)
    return curation.summarize_unmapped_traffic(
        warehouse.table("usage_log"), AliasRules.load(warehouse)
    )


def alias_match_suggestions(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Suggest a benchmark model for each unmapped alias by substring match."""
    warehouse = Warehouse(spark, data_dir)
    return curation.suggest_models(
        _load_unmapped_aliases(warehouse), load_snapshot(warehouse, snapshot)
    )


def approx_similar_names(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Fuzzy-match unmapped aliases to benchmark names, tolerating misspellings."""
    warehouse = Warehouse(spark, data_dir)
    return curation.find_similar_names(
        _load_unmapped_aliases(warehouse), load_snapshot(warehouse, snapshot)
    )


def alias_rule_audit(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Flag rules with no matching score, the wrong company or task, or no usage."""
    warehouse = Warehouse(spark, data_dir)
    return curation.audit_rules(
        AliasRules.load(warehouse),
        load_snapshot(warehouse, snapshot),
        warehouse.table("usage_log"),
    )


def _load_edited_rules(warehouse: Warehouse) -> DataFrame:
    return edits.merge_edits(
        warehouse.table("alias_rules"), warehouse.table("rule_edits")
    )


def _load_unmapped_aliases(warehouse: Warehouse) -> DataFrame:
    return curation.find_unmapped_aliases(
        warehouse.table("usage_log"), AliasRules.load(warehouse)
    )
