"""Entry points that run the benchmark jobs against the warehouse at ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.dates import date_literal
from wattledger.period import PREVIOUS_SNAPSHOT, REPORT_DATE, SNAPSHOT
from wattledger.plans.aliases.rules import AliasRules
from wattledger.plans.benchmark import history, lineage, review
from wattledger.plans.benchmark.snapshot import load_snapshot
from wattledger.sinks.store import ResultStore
from wattledger.sources.warehouse import Warehouse


def score_catalogue_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the catalogue from the earlier snapshots, then upsert the latest snapshot into it."""
    scores = Warehouse(spark, data_dir).table("model_scores")
    store = ResultStore(spark, output_dir)
    latest_month = scores.agg(F.max("snapshot_month")).first()[0]
    is_latest = F.col("snapshot_month") == date_literal(latest_month)
    history.merge_into_catalogue(store, scores.where(~is_latest))
    return history.merge_into_catalogue(store, scores.where(is_latest))


def score_validity_periods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the validity periods of each model's scores."""
    periods = history.build_validity_periods(
        Warehouse(spark, data_dir).table("model_scores")
    )
    return ResultStore(spark, output_dir).save("score_periods", periods)


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    old: date = PREVIOUS_SNAPSHOT,
    new: date = SNAPSHOT,
) -> DataFrame:
    """Report the changes between two snapshots and how much usage each change affects."""
    warehouse = Warehouse(spark, data_dir)
    scores = warehouse.table("model_scores")
    usage = warehouse.table("usage_log")
    return history.compare_snapshots(
        scores, usage, AliasRules.load(warehouse), old, new
    )


def benchmark_freshness(
    spark: SparkSession, data_dir: str, as_of: date | None = REPORT_DATE
) -> DataFrame:
    """Report benchmark freshness and the number of missed monthly snapshots per task."""
    return history.compute_task_freshness(
        Warehouse(spark, data_dir).table("model_scores"), as_of
    )


def model_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the benchmark's model IDs and report names shared by multiple companies."""
    return review.check_identifiers(Warehouse(spark, data_dir).table("model_scores"))


def task_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by energy use within each task and snapshot, flagging deployed models."""
    warehouse = Warehouse(spark, data_dir)
    return review.build_leaderboard(
        warehouse.table("model_scores"), AliasRules.load(warehouse)
    )


def lineage_score_inheritance(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Assign derived models the score of their nearest benchmarked ancestor."""
    warehouse = Warehouse(spark, data_dir)
    cards = warehouse.table("model_cards")
    return lineage.inherit_scores(cards, load_snapshot(warehouse, snapshot))


def model_family_usage(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Group models into families by lineage, with each family's usage and benchmark coverage."""
    warehouse = Warehouse(spark, data_dir)
    return lineage.summarize_family_usage(
        warehouse.table("model_cards"),
        load_snapshot(warehouse, snapshot),
        warehouse.table("usage_log"),
        AliasRules.load(warehouse),
    )


def quantization_savings(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Measure the energy savings of quantized models relative to their base models."""
    warehouse = Warehouse(spark, data_dir)
    cards = warehouse.table("model_cards")
    return lineage.compute_quantization_effect(
        cards, load_snapshot(warehouse, snapshot)
    )
