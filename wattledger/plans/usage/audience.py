"""User metrics: active user counts, heavy hitters and stratified sampling for manual review."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.dates import month_start
from wattledger.operators.ranking import top_n_per_group
from wattledger.plans.aliases.rules import AliasRules
from wattledger.plans.usage.versions import VERSION_KEY, filter_valid_dates

# A sketch keeps 2^13 hashes: exact up to that many users, with a 1.1% standard error beyond.
SKETCH_BITS = 13


def build_daily_user_sketches(usage: DataFrame, rules: AliasRules) -> DataFrame:
    """Compute ``n_rows`` and a sketch of distinct users (``users``) per day and model.

    A theta sketch keeps the smallest hashes, so merges are unaffected by order or duplicates.
    """
    return (
        rules.resolve(filter_valid_dates(usage).select("day", "model", "user_id"))
        .groupBy("day", "aie_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.theta_sketch_agg("user_id", SKETCH_BITS).alias("users"),
        )
    )


def estimate_active_users_by_month(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per model, monthly and all-time. All-time rows have a null month."""
    monthly = sketches.withColumn("month", month_start("day"))
    grouped = monthly.groupingSets(
        [["month", "aie_name"], ["aie_name"]], "month", "aie_name"
    )
    return grouped.agg(*_merged_counts())


def estimate_active_users_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct users per model over an inclusive date range."""
    sketches_in_range = sketches.where(F.col("day").between(start_date, end_date))
    return sketches_in_range.groupBy("aie_name").agg(*_merged_counts())


def find_heavy_consumers(usage: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Find the (user, alias) pairs with at least ``1 / share_denominator`` of all requests.

    The sums are exact. Heavy hitters benefit most from partial aggregation before the shuffle, and
    at most ``share_denominator`` pairs can qualify.
    """
    valid_usage = usage.dropna(subset=["user_id", "model"]).where(F.col("requests") > 0)
    return (
        valid_usage.groupBy("user_id", "model")
        .agg(F.sum("requests").alias("requests"))
        .withColumn("total_requests", valid_usage.agg(F.sum("requests")).scalar())
        .where(
            F.col("requests").cast("decimal(20)") * share_denominator
            >= F.col("total_requests")
        )
    )


def sample_for_review(
    usage: DataFrame, rules: AliasRules, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Uniformly sample ``sample_size`` distinct record versions per model, with sampling weights.

    The versions with the smallest hashes are selected, so the sample is independent of row order.
    Each stratum's size determines a hash threshold, and only the rows below it need to be sorted
    (Meng, "Scalable Simple Random Sampling", ICML 2013).
    """
    columns = (*VERSION_KEY, "usage_date", "model", "requests", "aie_name")
    population = rules.resolve(usage).select(*columns)
    stratum_sizes = population.groupBy(F.col("aie_name").alias("stratum")).agg(
        F.count_distinct(*VERSION_KEY).alias("stratum_size")
    )
    sample_key = F.xxhash64(F.lit(seed), *VERSION_KEY) / 2.0**64 + 0.5
    # The probability that fewer than ``sample_size`` versions pass the threshold is below 1e-40.
    candidates = (
        rules.join(
            population,
            stratum_sizes,
            F.col("aie_name").eqNullSafe(F.col("stratum")),
            "inner",
        )
        .where(sample_key <= (4 * sample_size + 100) / F.col("stratum_size"))
        .select(*columns, "stratum_size")
        .distinct()
    )
    sampled = top_n_per_group(
        candidates, ["aie_name"], [sample_key, *VERSION_KEY], sample_size
    ).drop("place")
    return sampled.withColumn(
        "weight", F.col("stratum_size") / F.least("stratum_size", F.lit(sample_size))
    )


def _merged_counts() -> tuple[Column, Column]:
    n_users = F.theta_sketch_estimate(F.theta_union_agg("users", SKETCH_BITS))
    return F.sum("n_rows").alias("n_rows"), n_users.alias("n_users")
