"""Entry points for the energy jobs, which read from the warehouse at ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattledger.period import SNAPSHOT
from wattledger.plans.aliases.rules import AliasRules
from wattledger.plans.benchmark.snapshot import load_snapshot
from wattledger.plans.energy import analysis, metering, reports
from wattledger.plans.energy.pricing import load_usage_with_energy
from wattledger.sources.warehouse import Warehouse


def daily_model_energy(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Estimate the energy used by each deployment on each day."""
    return reports.summarize_daily_energy(
        load_usage_with_energy(Warehouse(spark, data_dir), snapshot)
    )


def energy_rollup(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Report estimated energy by month, task and model, with subtotals and a grand total."""
    return reports.rollup(load_usage_with_energy(Warehouse(spark, data_dir), snapshot))


def team_task_energy_pivot(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Build a monthly energy statement for each team, pivoted by task."""
    return reports.build_team_statements(
        load_usage_with_energy(Warehouse(spark, data_dir), snapshot)
    )


def top_energy_users(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Find the five accounts that use the most energy in each team and month."""
    return reports.get_top_users(
        load_usage_with_energy(Warehouse(spark, data_dir), snapshot)
    )


def approx_energy_quantiles(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Compute approximate quantiles of energy per usage row, by month and task."""
    return reports.compute_energy_quantiles(
        load_usage_with_energy(Warehouse(spark, data_dir), snapshot, repeats=True)
    )


def energy_gap_fill(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Estimate monthly energy, imputing the task's median score for unscored models."""
    warehouse = Warehouse(spark, data_dir)
    return analysis.impute_missing_energy(
        load_usage_with_energy(warehouse, snapshot), load_snapshot(warehouse, snapshot)
    )


def benchmark_priorities(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Identify which unscored deployed models to benchmark first."""
    warehouse = Warehouse(spark, data_dir)
    scores = load_snapshot(warehouse, snapshot)
    return analysis.prioritize_unscored_models(
        load_usage_with_energy(warehouse, snapshot), scores
    )


def restatement_impact(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Compare each month's originally reported energy with its value after restatements."""
    versions = load_usage_with_energy(
        Warehouse(spark, data_dir), snapshot, repeats=True
    )
    return analysis.compute_restatement_effects(versions)


def energy_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each month's change in energy to volume, model mix and revised scores."""
    warehouse = Warehouse(spark, data_dir)
    return analysis.decompose_energy_change(
        warehouse.table("usage_log"),
        warehouse.table("model_scores"),
        AliasRules.load(warehouse),
    )


def greener_model_savings(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Estimate the savings from switching to the most efficient model of equal or larger size."""
    warehouse = Warehouse(spark, data_dir)
    return analysis.find_greener_models(
        warehouse.table("usage_log"),
        load_snapshot(warehouse, snapshot),
        warehouse.table("model_cards"),
        AliasRules.load(warehouse),
    )


def site_energy_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize metered energy, renewable share and emissions by site and month."""
    return metering.summarize_sites_monthly(
        Warehouse(spark, data_dir).table("energy_readings")
    )


def meter_series_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous daily series for each meter, interpolating days lost to outages."""
    return metering.interpolate_meter_series(
        Warehouse(spark, data_dir).table("energy_readings")
    )


def metered_vs_estimated(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Reconcile estimated and metered energy per site and day."""
    warehouse = Warehouse(spark, data_dir)
    return metering.reconcile(
        load_usage_with_energy(warehouse, snapshot), warehouse.table("energy_readings")
    )


def team_carbon_footprint(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Convert each team's energy to emissions using the carbon intensity per site and day."""
    warehouse = Warehouse(spark, data_dir)
    readings = warehouse.table("energy_readings")
    return metering.compute_team_emissions(
        load_usage_with_energy(warehouse, snapshot), readings
    )


def carbon_aware_placement(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Estimate the emissions saved by running requests at each day's lowest-carbon site."""
    warehouse = Warehouse(spark, data_dir)
    readings = warehouse.table("energy_readings")
    return metering.estimate_placement_savings(
        load_usage_with_energy(warehouse, snapshot), readings
    )
