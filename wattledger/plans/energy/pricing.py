"""Conversion of request counts to watt-hours, the basis of every energy report."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.measures import non_negative, total, watt_hours
from wattledger.plans.aliases.rules import AliasRules
from wattledger.plans.benchmark.snapshot import load_snapshot, compute_model_rates
from wattledger.plans.usage.versions import (
    get_current_versions_with_calendar,
    with_calendar,
)
from wattledger.sources.warehouse import Warehouse


def estimate_energy(usage: DataFrame, rules: AliasRules, rates: DataFrame) -> DataFrame:
    """Resolve model aliases in batch or streaming usage and add ``rate`` and ``wh`` columns.

    ``rates`` has one row per model name (see ``compute_model_rates``), so the join does not fan
    out. ``wh`` is null if the rate is missing or ``requests`` is null or negative.
    """
    usage_with_rates = rules.join(rules.resolve(usage), rates, "aie_name")
    return usage_with_rates.withColumn(
        "wh", watt_hours(non_negative("requests"), "rate")
    )


def load_usage_with_energy(
    warehouse: Warehouse, snapshot_month: date, repeats: bool = False
) -> DataFrame:
    """Load the usage log with calendar columns and energy estimated from one snapshot.

    Only the current version of each record is returned unless ``repeats`` is set.
    """
    rules = AliasRules.load(warehouse)
    usage = warehouse.table("usage_log")
    rates = compute_model_rates(load_snapshot(warehouse, snapshot_month), rules)
    return estimate_energy(
        with_calendar(usage) if repeats else get_current_versions_with_calendar(usage),
        rules,
        rates,
    )


def energy_totals() -> tuple[Column, Column, Column]:
    """Return aggregations for ``n_rows``, valid ``requests`` and ``wh`` (null if unknown)."""
    return (
        F.count("*").alias("n_rows"),
        total(non_negative("requests")).alias("requests"),
        F.sum("wh").alias("wh"),
    )
