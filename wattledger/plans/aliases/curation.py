"""Curation reports that flag suspect rules and unmapped aliases.

Usage is aggregated to one row per alias before any string matching.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.identifiers import extract_model_id, url_matches_model
from wattledger.functions.measures import non_negative, zero_if_null, total
from wattledger.functions.text import ascii_lower, squeeze
from wattledger.operators.matching import (
    containment_join,
    edit_distance_join,
    jaccard_join,
    minhash_join,
)
from wattledger.operators.ranking import first_per_group
from wattledger.plans.aliases.rules import AliasRules
from wattledger.plans.usage.versions import with_calendar
from wattledger.scratch import materialize


def find_unmapped_aliases(usage: DataFrame, rules: AliasRules) -> DataFrame:
    """Return the distinct unmapped aliases, materialized to avoid rescanning the usage."""
    return materialize(rules.unmapped(usage.select("model").distinct()))


def summarize_unmapped_traffic(
    usage: DataFrame, rules: AliasRules, max_distance: int = 2
) -> DataFrame:
    """Aggregate traffic per unmapped alias, adding the nearest known alias to help spot typos."""
    traffic = materialize(
        with_calendar(rules.unmapped(usage))
        .groupBy("model")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("user_id").alias("n_users"),
            total(non_negative("requests")).alias("requests"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    match_cols = (F.col("model").alias("id"), ascii_lower("model").alias("text"))
    candidates = edit_distance_join(
        traffic.select(*match_cols), rules.table.select(*match_cols), max_distance
    )
    best_matches = first_per_group(candidates, ["left_id"], ["distance", "right_id"])
    return traffic.join(
        best_matches.toDF("model", "nearest_alias", "distance"), "model", "left"
    )


def suggest_models(
    aliases: DataFrame, snapshot: DataFrame, min_length: int = 5
) -> DataFrame:
    """For each alias, suggest the benchmark model whose name is the longest substring match.

    Matching ignores case and punctuation, and skips names shorter than ``min_length`` to avoid
    spurious matches.
    """
    names = (
        snapshot.where(F.col("model_name").isNotNull())
        .groupBy(squeeze("model_name").alias("id"))
        .agg(
            F.min("model").alias("first_model"),
            F.count_distinct("model").alias("n_models"),
        )
    )
    names = materialize(names)
    substring_matches = containment_join(
        aliases.select(F.col("model").alias("id"), squeeze("model").alias("text")),
        names.select("id", F.col("id").alias("text")),
        min_length,
    )
    match_length = F.length("right_id")
    suggestions = (
        substring_matches.join(names.withColumnRenamed("id", "right_id"), "right_id")
        .groupBy(F.col("left_id").alias("model"))
        .agg(
            F.min(F.struct(-match_length, "first_model"))["first_model"].alias(
                "suggested_model"
            ),
            F.max(match_length).alias("matched_length"),
            F.sum("n_models").alias("n_candidates"),
        )
    )
    return aliases.join(suggestions, "model", "left").fillna({"n_candidates": 0})


def find_similar_names(
    aliases: DataFrame,
    snapshot: DataFrame,
    threshold: float = 0.6,
    exhaustive: bool = False,
) -> DataFrame:
    """Match aliases to benchmark names by trigram similarity, ignoring case and punctuation.

    The default MinHash join misses up to 2% of the pairs near the threshold. An ``exhaustive``
    search is exact, but its cost grows with the product of the input sizes.
    """
    names = snapshot.select("model_name").dropna().distinct()
    similarity_join = jaccard_join if exhaustive else minhash_join
    return similarity_join(
        aliases.select(F.col("model").alias("id"), squeeze("model").alias("text")),
        names.select(
            F.col("model_name").alias("id"), squeeze("model_name").alias("text")
        ),
        threshold,
    ).toDF("model", "model_name", "similarity")


def audit_rules(rules: AliasRules, snapshot: DataFrame, usage: DataFrame) -> DataFrame:
    """Check that each rule maps to a score with the right company and task, and is in use."""
    scores = rules.deployed(snapshot)
    score_counts = scores.groupBy(F.col("model_name").alias("aie_name")).agg(
        F.count("*").alias("n_scores")
    )
    listings = scores.select(F.col("model").alias("listed"), "score_type").distinct()
    company_matches = (
        rules.table.join(listings, extract_model_id("hf_url") == F.col("listed"))
        .where(url_matches_model("hf_url", "listed"))
        .groupBy("model")
        .agg(
            F.bool_or(F.col("score_type").eqNullSafe(ascii_lower("task"))).alias(
                "task_listed"
            )
        )
    )
    traffic = (
        with_calendar(usage)
        .groupBy("model")
        .agg(F.count("*").alias("n_usage_rows"), F.max("day").alias("last_day"))
    )
    status = (
        F.when(F.col("hf_url").isNull(), "no_url")
        .when(F.col("n_scores").isNull(), "no_score")
        .when(F.col("task_listed").isNull(), "other_company")
        .when(F.col("task").isNull(), "no_task")
        .when(~F.col("task_listed"), "other_task")
        .otherwise("ok")
    )
    return (
        rules.links.join(score_counts, "aie_name", "left")
        .join(company_matches, "model", "left")
        .join(traffic, "model", "left")
        .select(
            "model",
            "aie_name",
            zero_if_null("n_scores").alias("n_scores"),
            status.alias("status"),
            zero_if_null("n_usage_rows").alias("n_usage_rows"),
            "last_day",
        )
    )
