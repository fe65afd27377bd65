"""Benchmark snapshot loading and transformations shared across jobs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.identifiers import company_of, model_name_of
from wattledger.functions.measures import is_positive
from wattledger.operators.ranking import first_per_group
from wattledger.plans.aliases.rules import AliasRules
from wattledger.sources.warehouse import Warehouse


def split_models(scores: DataFrame) -> DataFrame:
    """Add ``company`` and ``model_name`` columns parsed from the ``model`` identifier."""
    return scores.withColumns(
        {"company": company_of("model"), "model_name": model_name_of("model")}
    )


def load_snapshot(warehouse: Warehouse, month: date) -> DataFrame:
    """Load one month's score rows and parse their model identifiers."""
    scores = warehouse.table("model_scores")
    return split_models(
        scores.where(F.col("snapshot_month") == month).drop("snapshot_month")
    )


def list_snapshot_months(scores: DataFrame) -> list[date]:
    """Return the snapshot months, oldest first. One row per month is safe to collect."""
    return sorted(
        row[0] for row in scores.select("snapshot_month").distinct().collect()
    )


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep the rows with a valid, positive score."""
    return scores.where(is_positive("score"))


def deduplicate_listings(scores: DataFrame) -> DataFrame:
    """Keep the most recently loaded row for each snapshot, task and non-null model."""
    scores_with_model = scores.where(F.col("model").isNotNull())
    return first_per_group(
        scores_with_model,
        ["snapshot_month", "score_type", "model"],
        [F.desc("score_id")],
    )


def compute_model_rates(scores: DataFrame, rules: AliasRules, *keys: str) -> DataFrame:
    """Compute ``rate``, the mean valid score, grouped by ``keys`` and deployed ``aie_name``."""
    grouped = rules.deployed(filter_valid_scores(scores)).groupBy(
        *keys, F.col("model_name").alias("aie_name")
    )
    return grouped.agg(F.avg("score").alias("rate"))


def get_scores_with_model_size(
    snapshot: DataFrame, model_cards: DataFrame
) -> DataFrame:
    """Join valid scores to their model card's ``params_b``, dropping models of unknown size."""
    model_sizes = model_cards.where(is_positive("params_b")).select("model", "params_b")
    return filter_valid_scores(snapshot).join(model_sizes, "model")
