"""Entry points for the linking jobs, which read from the warehouse at ``data_dir``."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattledger.functions.dates import valid_day
from wattledger.functions.identifiers import has_multiple_slashes
from wattledger.period import SNAPSHOT
from wattledger.plans.aliases.rules import AliasRules
from wattledger.plans.benchmark.snapshot import load_snapshot
from wattledger.plans.linking import backfill, coverage, enrichment
from wattledger.plans.usage.freshness import check_freshness
from wattledger.plans.usage.versions import with_parsed_date
from wattledger.sinks.store import ResultStore
from wattledger.sources.warehouse import Warehouse


def usage_enrichment(
    spark: SparkSession,
    data_dir: str,
    snapshot: date = SNAPSHOT,
    output_dir: str | None = None,
) -> DataFrame:
    """Enrich each usage row with its task, public model and all matching benchmark rows.

    Score rows whose identifier has multiple slashes are written to ``score_quarantine``.
    """
    usage, scores, rules = _load_inputs(spark, data_dir, snapshot)
    is_malformed = has_multiple_slashes("model")
    ResultStore(spark, output_dir).save("score_quarantine", scores.where(is_malformed))
    return enrichment.enrich_usage(
        with_parsed_date(usage), scores.where(~is_malformed), rules
    )


def usage_enrichment_strict(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Join usage to the benchmark without matching unmapped aliases to null model names."""
    usage, scores, rules = _load_inputs(spark, data_dir, snapshot)
    return enrichment.enrich_usage(
        usage.select(
            "usage_id",
            valid_day("usage_date").alias("day"),
            "model",
            "requests",
            "task",
        ),
        scores.select("score_id", "score_type", "company", "score", "model_name"),
        rules,
        match_nulls=False,
    ).drop("hf_url", "model_name")


def usage_best_score(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Attach the single best-matching benchmark row to each usage row."""
    usage, scores, rules = _load_inputs(spark, data_dir, snapshot)
    usage = usage.select("usage_id", "model", "requests", "task")
    return enrichment.attach_best_score(usage, scores, rules).drop("hf_url")


def enrichment_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    redo: Collection[backfill.Month] = (),
) -> DataFrame:
    """Enrich all usage with point-in-time benchmark scores, resuming any interrupted run.

    The months in ``redo`` are reprocessed and overwritten even if already finished.
    """
    warehouse = Warehouse(spark, data_dir)
    return backfill.backfill(
        ResultStore(spark, output_dir),
        warehouse.table("usage_log"),
        warehouse.table("model_scores"),
        AliasRules.load(warehouse),
        redo,
    ).drop("month")


def enrichment_freshness(
    spark: SparkSession,
    data_dir: str,
    snapshot: date = SNAPSHOT,
    as_of: date | None = None,
) -> DataFrame:
    """Warn if no usage in the month of ``as_of`` (default: today) matches a score."""
    usage, scores, rules = _load_inputs(spark, data_dir, snapshot)
    model_names = scores.select("model_name").distinct()
    enriched = enrichment.enrich_usage(usage, model_names, rules, match_nulls=False)
    return check_freshness(enriched.dropna(subset="model_name"), "usage_date", as_of)


def join_fanout_audit(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Report where the join duplicates usage rows and how much it inflates request totals."""
    return coverage.compute_fanout(*_load_inputs(spark, data_dir, snapshot))


def score_coverage_monthly(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Report the share of each month's requests with a score, and why the rest are unmatched."""
    return coverage.compute_monthly_coverage(*_load_inputs(spark, data_dir, snapshot))


def _load_inputs(
    spark: SparkSession, data_dir: str, snapshot: date
) -> tuple[DataFrame, DataFrame, AliasRules]:
    warehouse = Warehouse(spark, data_dir)
    usage = warehouse.table("usage_log")
    return usage, load_snapshot(warehouse, snapshot), AliasRules.load(warehouse)
