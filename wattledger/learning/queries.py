"""Machine learning jobs that run on the warehouse at ``data_dir``."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.learning import (
    anomalies,
    forecast,
    regression,
    rule_drafts,
    score_prediction,
    segments,
    task_classifier,
)
from wattledger.period import TRAINING_END, TRAINING_START, SNAPSHOT
from wattledger.plans.aliases.rules import AliasRules
from wattledger.plans.benchmark.snapshot import load_snapshot
from wattledger.plans.energy.pricing import load_usage_with_energy
from wattledger.scratch import materialize
from wattledger.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def score_size_regression(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Estimate how energy scales with model size for each task."""
    warehouse = Warehouse(spark, data_dir)
    return regression.fit_size_power_law(
        load_snapshot(warehouse, snapshot), warehouse.table("model_cards")
    )


def site_energy_calibration(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Estimate each site's idle consumption and overhead factor."""
    warehouse = Warehouse(spark, data_dir)
    readings = warehouse.table("energy_readings")
    return regression.calibrate_sites(
        load_usage_with_energy(warehouse, snapshot), readings
    )


def unscored_model_prediction(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Predict a score for every model card, and log the error on held-out models."""
    warehouse = Warehouse(spark, data_dir)
    predictions = materialize(
        score_prediction.predict_scores(
            warehouse.table("model_cards"), load_snapshot(warehouse, snapshot)
        )
    )
    error = score_prediction.held_out_error(predictions)
    logger.info("Mean absolute log error on held-out models: %s", error)
    return predictions


def alias_task_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each alias's task from its text, and log the agreement with the curated rules."""
    warehouse = Warehouse(spark, data_dir)
    curated = warehouse.table("alias_rules").select(
        "model", F.col("task").alias("rule_task")
    )
    aliases = materialize(
        _count_rows_by_alias(warehouse).join(curated, "model", "left")
    )
    predictions = materialize(
        task_classifier.classify_aliases(aliases, warehouse.table("model_cards"))
    )
    matches_rule = F.col("predicted_task") == F.col("rule_task")
    logger.info(
        "Agreement with the rules: %s",
        predictions.agg(F.avg(matches_rule.cast("int"))).first()[0],
    )
    return predictions


def energy_forecast(
    spark: SparkSession,
    data_dir: str,
    snapshot: date = SNAPSHOT,
    first_day: date = TRAINING_START,
    last_day: date = TRAINING_END,
) -> DataFrame:
    """Forecast each site's daily energy for the four weeks after the training period."""
    usage_with_energy = load_usage_with_energy(Warehouse(spark, data_dir), snapshot)
    return forecast.forecast_sites(usage_with_energy, first_day, last_day)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by their task mix."""
    warehouse = Warehouse(spark, data_dir)
    task_shares = segments.compute_task_shares(
        warehouse.table("usage_log"), AliasRules.load(warehouse)
    )
    return segments.segment_users(task_shares)


def alias_link_learning(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Draft a complete rule for each unmapped alias, using a proxy for unscored models."""
    warehouse = Warehouse(spark, data_dir)
    rules = AliasRules.load(warehouse)
    return rule_drafts.draft_rules(
        materialize(rules.unmapped(_count_rows_by_alias(warehouse))),
        rules,
        load_snapshot(warehouse, snapshot),
        warehouse.table("model_cards"),
    )


def meter_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each meter's baseline consumption, and flag the days that usage does not explain."""
    warehouse = Warehouse(spark, data_dir)
    readings = warehouse.table("energy_readings")
    return anomalies.detect_meter_anomalies(readings, warehouse.table("usage_log"))


def _count_rows_by_alias(warehouse: Warehouse) -> DataFrame:
    usage_with_alias = warehouse.table("usage_log").where(F.col("model").isNotNull())
    return usage_with_alias.groupBy("model").agg(F.count("*").alias("n_rows"))
