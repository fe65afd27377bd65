"""Benchmark identifier validation and per-task leaderboards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.identifiers import has_multiple_slashes
from wattledger.operators.joins import lookup_join
from wattledger.operators.ranking import compute_distribution
from wattledger.plans.aliases.rules import AliasRules
from wattledger.plans.benchmark.snapshot import split_models, filter_valid_scores
from wattledger.scratch import materialize


def check_identifiers(scores: DataFrame) -> DataFrame:
    """Parse and classify each identifier, and count the companies per model name and month."""
    parsed = split_models(scores.select("score_id", "snapshot_month", "model"))
    keys = ["snapshot_month", "model_name"]
    # The lookup holds only the few shared names; any other name has exactly one company.
    shared_names = materialize(
        parsed.where(F.col("model_name").isNotNull())
        .groupBy(*keys)
        .agg(F.count_distinct("company").alias("n_companies"))
        .where(F.col("n_companies") > 1)
    )
    status = (
        F.when(F.col("model").isNull(), "missing")
        .when(~F.col("model").contains("/"), "no_slash")
        .when(has_multiple_slashes("model"), "several_slashes")
        .when((F.col("company") == "") | (F.col("model_name") == ""), "empty_side")
        .otherwise("ok")
    )
    n_companies = F.coalesce(
        "n_companies", F.col("model_name").isNotNull().cast("long")
    )
    return lookup_join(parsed, shared_names, keys).select(
        "score_id",
        "model",
        "company",
        "model_name",
        status.alias("status"),
        n_companies.alias("n_companies"),
    )


def build_leaderboard(scores: DataFrame, rules: AliasRules) -> DataFrame:
    """Rank every model by its lowest score within each snapshot and task. Ties share a rank."""
    group_keys = ["snapshot_month", "score_type"]
    best_scores = materialize(
        filter_valid_scores(split_models(scores))
        .where(F.col("model_name").isNotNull())
        .groupBy(*group_keys, "model")
        .agg(F.min("score").alias("score"))
    )
    ranked = best_scores.join(
        compute_distribution(best_scores, group_keys, "score"), [*group_keys, "score"]
    )
    return rules.mark_deployed(split_models(ranked)).select(
        *group_keys,
        "model",
        "score",
        (F.col("n_below") + 1).alias("place"),
        F.col("n_total").alias("n_models"),
        (F.col("score") / F.col("lowest")).alias("times_best"),
        "is_deployed",
    )
