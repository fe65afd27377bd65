"""Streaming jobs that process all available data in the warehouse at ``data_dir``, then stop.

Each job returns its output table. Rerunning with the same ``output_dir`` processes only the files
that have arrived since the previous run.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattledger.period import SNAPSHOT
from wattledger.plans.aliases.rules import AliasRules
from wattledger.plans.benchmark.snapshot import load_snapshot
from wattledger.sinks.merges import LEDGER_COLUMNS
from wattledger.sinks.store import ResultStore
from wattledger.sources.warehouse import Warehouse
from wattledger.streaming import meters, monitors, usage


def stream_usage_enrichment(
    spark: SparkSession,
    data_dir: str,
    snapshot: date = SNAPSHOT,
    output_dir: str | None = None,
) -> DataFrame:
    """Enrich incoming usage with its model and estimated energy, deduplicating resent rows."""
    warehouse = Warehouse(spark, data_dir)
    store = ResultStore(spark, output_dir)
    rules = AliasRules.load(warehouse)
    scores = load_snapshot(warehouse, snapshot)
    usage.start_enrichment(
        warehouse.stream("usage_log"), rules, scores, store
    ).awaitTermination()
    return store.read(usage.PRICED_USAGE).drop(*LEDGER_COLUMNS)


def stream_corrected_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain monthly totals per deployment, accounting for duplicate and restated records."""
    warehouse = Warehouse(spark, data_dir)
    store = ResultStore(spark, output_dir)
    usage.start_corrected_totals(
        warehouse.stream("usage_log"), store
    ).awaitTermination()
    return store.read(usage.MONTHLY_TOTALS)


def stream_rolling_energy(
    spark: SparkSession,
    data_dir: str,
    snapshot: date = SNAPSHOT,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain a provisional rolling seven-day energy total for each site."""
    warehouse = Warehouse(spark, data_dir)
    store = ResultStore(spark, output_dir)
    rules = AliasRules.load(warehouse)
    scores = load_snapshot(warehouse, snapshot)
    usage_stream = warehouse.stream("usage_log")
    usage.start_rolling_energy(usage_stream, rules, scores, store).awaitTermination()
    return store.read(usage.ROLLING_ENERGY)


def stream_freshness_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each site's freshness status for every day on which it delivers usage data."""
    warehouse = Warehouse(spark, data_dir)
    store = ResultStore(spark, output_dir)
    monitors.start_freshness_monitor(
        warehouse.stream("usage_log"), store
    ).awaitTermination()
    return store.read(monitors.SITE_FRESHNESS)


def stream_new_alias_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert for each incoming alias that has no matching rule."""
    warehouse = Warehouse(spark, data_dir)
    store = ResultStore(spark, output_dir)
    rules = AliasRules.load(warehouse)
    monitors.start_alias_alerts(
        warehouse.stream("usage_log"), rules, store
    ).awaitTermination()
    return store.read(monitors.ALIAS_ALERTS)


def stream_metered_allocation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Allocate each site's metered energy to teams, based on the usage and meter streams."""
    warehouse = Warehouse(spark, data_dir)
    store = ResultStore(spark, output_dir)
    streams = warehouse.stream("usage_log"), warehouse.stream("energy_readings")
    meters.start_allocation(*streams, store).awaitTermination()
    return store.read(meters.ALLOCATION)


def stream_meter_uptime(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each meter's continuous reporting intervals."""
    warehouse = Warehouse(spark, data_dir)
    store = ResultStore(spark, output_dir)
    meters.start_uptime(warehouse.stream("energy_readings"), store).awaitTermination()
    return store.read(meters.UPTIME_INTERVALS)
