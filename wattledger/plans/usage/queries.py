"""Usage queries for the warehouse at ``data_dir``. An ``as_of`` of ``None`` means today."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.dates import text_in_month
from wattledger.operators.profile import profile_columns
from wattledger.operators.updates import update_where
from wattledger.period import FRESHNESS_CHECK_DATES, REPORTED_DAY, SNAPSHOT
from wattledger.plans.aliases.rules import AliasRules
from wattledger.plans.benchmark.snapshot import load_snapshot
from wattledger.plans.usage import audience, cleaning, freshness, trends, versions
from wattledger.sinks.store import ResultStore
from wattledger.sources.warehouse import Warehouse


def freshness_report(
    spark: SparkSession,
    data_dir: str,
    as_of: Sequence[date] | date | None = FRESHNESS_CHECK_DATES,
) -> DataFrame:
    """Warn when no usage row is dated in the current calendar month."""
    return freshness.check_freshness(_load_usage(spark, data_dir), "usage_date", as_of)


def deployment_freshness(
    spark: SparkSession, data_dir: str, as_of: date | None = REPORTED_DAY
) -> DataFrame:
    """Find the deployments that have stopped reporting."""
    rules = AliasRules.load(Warehouse(spark, data_dir))
    return freshness.compute_alias_freshness(_load_usage(spark, data_dir), rules, as_of)


def usage_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List date ranges with no reported usage for each deployment and site."""
    return freshness.find_reporting_gaps(_load_usage(spark, data_dir))


def month_usage_extract(
    spark: SparkSession, data_dir: str, as_of: date | None = REPORTED_DAY
) -> DataFrame:
    """Extract the usage records for one reporting month."""
    in_month = text_in_month("usage_date", as_of or date.today())
    return versions.with_parsed_date(_load_usage(spark, data_dir).where(in_month)).drop(
        "task", "note"
    )


def conditional_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize a task name and flag external and generative usage for review."""
    updates = (
        (F.col("task") == "text_generation", {"task": "Text_Generation"}),
        (F.col("site") == "rented-cloud", {"review": "external"}),
        (F.col("task") == "Text_Generation", {"review": "generative"}),
    )
    usage = _load_usage(spark, data_dir).select("usage_id", "model", "site", "task")
    for condition, values in updates:
        usage = update_where(usage, condition, values)
    return usage


def usage_date_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse usage dates in all supported formats and report the format detected for each row."""
    repaired = cleaning.repair_dates(
        _load_usage(spark, data_dir).select("usage_id", "usage_date")
    )
    return repaired.withColumns(
        {"year": F.year("date"), "month_number": F.month("date")}
    )


def usage_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid and invalid usage separately and return invalid rows with all failure reasons."""
    invalid_df = cleaning.validate(
        ResultStore(spark, output_dir), _load_usage(spark, data_dir)
    )
    return invalid_df.select(
        "usage_id",
        "exported_at",
        "usage_date",
        "model",
        "requests",
        "tokens",
        "reasons",
    )


def usage_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the usage log: missing values, cardinality, skew and length."""
    return profile_columns(_load_usage(spark, data_dir))


def usage_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log to each record's latest version, with row and version counts."""
    return versions.summarize_versions(_load_usage(spark, data_dir))


def export_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure export lag to determine when a month's usage can be considered complete."""
    return versions.compute_export_lag(_load_usage(spark, data_dir))


def usage_trend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily requests per deployment and flag spikes."""
    return trends.compute_daily_trend(_load_usage(spark, data_dir))


def model_switch_flows(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Count users switching between models, with both energy rates for comparison."""
    warehouse = Warehouse(spark, data_dir)
    return trends.count_model_switches(
        _load_usage(spark, data_dir),
        AliasRules.load(warehouse),
        load_snapshot(warehouse, snapshot),
    )


def approx_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate monthly and overall distinct users per model from stored daily sketches."""
    rules = AliasRules.load(Warehouse(spark, data_dir))
    sketches = audience.build_daily_user_sketches(_load_usage(spark, data_dir), rules)
    stored_sketches = ResultStore(spark, output_dir).save(
        "daily_user_sketches", sketches
    )
    return audience.estimate_active_users_by_month(stored_sketches)


def approx_heavy_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (account, deployment) pairs with at least 0.1% of all requests."""
    return audience.find_heavy_consumers(_load_usage(spark, data_dir))


def usage_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample usage, stratified by model, for manual review of the model links."""
    rules = AliasRules.load(Warehouse(spark, data_dir))
    return audience.sample_for_review(_load_usage(spark, data_dir), rules)


def _load_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).table("usage_log")
