"""Fan-out and coverage metrics for the usage-to-benchmark join on model name."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.identifiers import has_multiple_slashes
from wattledger.functions.measures import non_negative, total
from wattledger.operators.joins import null_safe_join
from wattledger.plans.aliases.rules import AliasRules
from wattledger.plans.benchmark.snapshot import compute_model_rates
from wattledger.plans.usage.versions import get_current_versions_with_calendar


def compute_fanout(
    usage: DataFrame, snapshot: DataFrame, rules: AliasRules
) -> DataFrame:
    """Compute the enrichment join's output row count and over-counted requests per model name.

    Each side is counted first and the counts are multiplied, so the fan-out is never materialized.
    """
    usage_counts = (
        rules.resolve(usage.select("model", "requests"))
        .groupBy("aie_name")
        .agg(
            F.count("*").alias("usage_rows"),
            total(non_negative("requests")).alias("requests"),
        )
    )
    score_counts = (
        rules.deployed(snapshot.where(~has_multiple_slashes("model")), nameless=True)
        .groupBy(F.col("model_name").alias("aie_name"))
        .agg(
            F.count("*").alias("score_rows"),
            F.count_distinct("score_type").alias("n_types"),
            F.count_distinct("company").alias("n_companies"),
        )
    )
    fanout_factor = F.greatest("score_rows", F.lit(1))
    return (
        null_safe_join(usage_counts, score_counts, ["aie_name"], "left")
        .fillna(0)
        .withColumn("joined_rows", F.col("usage_rows") * fanout_factor)
        .withColumn("excess_requests", F.col("requests") * (fanout_factor - 1))
    )


def compute_monthly_coverage(
    usage: DataFrame, snapshot: DataFrame, rules: AliasRules
) -> DataFrame:
    """Group monthly requests by match status: the first lookup step that fails, or ``scored``."""
    by_alias = (
        get_current_versions_with_calendar(usage)
        .groupBy("month", "model")
        .agg(
            F.count("*").alias("n_rows"),
            total(non_negative("requests")).alias("requests"),
        )
    )
    rule_status = (
        F.when(F.col("hf_url").isNull(), "no_url")
        .when(F.col("rate").isNull(), "no_score")
        .otherwise("scored")
    )
    alias_statuses = rules.join(
        rules.links, compute_model_rates(snapshot, rules), "aie_name"
    ).select("model", rule_status.alias("status"))
    unmatched_status = F.when(F.col("model").isNull(), "no_alias").otherwise("no_rule")
    month_total = F.sum("requests").over(Window.partitionBy("month"))
    return (
        rules.join(by_alias, alias_statuses, "model")
        .groupBy("month", F.coalesce("status", unmatched_status).alias("status"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("model").alias("n_aliases"),
            F.sum("requests").alias("requests"),
        )
        .withColumn("request_share", F.try_divide("requests", month_total))
    )
