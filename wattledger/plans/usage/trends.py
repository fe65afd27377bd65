"""Usage trends: request spikes per deployment and users switching between models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.measures import non_negative, zero_if_null, total
from wattledger.operators.ranking import first_per_group
from wattledger.plans.aliases.rules import AliasRules
from wattledger.plans.benchmark.snapshot import compute_model_rates
from wattledger.plans.usage.versions import (
    get_current_versions_with_calendar,
    filter_valid_dates,
)


def compute_daily_trend(
    usage: DataFrame,
    lookback_days: int = 28,
    min_active_days: int = 14,
    spike_factor: int = 5,
) -> DataFrame:
    """Compute daily requests per alias, with rolling totals and a spike flag.

    A day is a spike if its requests exceed ``spike_factor`` times the mean over active days in the
    preceding ``lookback_days``. That window must contain at least ``min_active_days`` active days.
    """
    daily_requests = (
        get_current_versions_with_calendar(usage)
        .dropna(subset=["model", "day"])
        .groupBy("model", "day")
        .agg(total(non_negative("requests")).alias("requests"))
    )
    model_window = Window.partitionBy("model").orderBy(F.unix_date("day"))
    week_window = model_window.rangeBetween(-6, 0)
    lookback_window = model_window.rangeBetween(-lookback_days, -1)
    # Decimals keep both products exact where they would overflow a bigint.
    requests, prior_requests = (
        F.col(name).cast("decimal(20)") for name in ("requests", "prior_requests")
    )
    exceeds_threshold = requests * F.col("prior_days") > spike_factor * prior_requests
    return daily_requests.withColumns(
        {
            "week_requests": F.sum("requests").over(week_window),
            "prior_requests": zero_if_null(F.sum("requests").over(lookback_window)),
            "prior_days": F.count("*").over(lookback_window),
        }
    ).withColumn(
        "is_spike", (F.col("prior_days") >= min_active_days) & exceeds_threshold
    )


def count_model_switches(
    usage: DataFrame, rules: AliasRules, snapshot: DataFrame
) -> DataFrame:
    """Count users whose most-used model changes month over month, with both models' rates."""
    active_usage = filter_valid_dates(
        usage.where(F.col("user_id").isNotNull() & (F.col("requests") > 0))
    )
    # Aggregation leaves even the busiest account with one row per month and model, so a single
    # repartition by user serves both windows.
    monthly_requests = (
        rules.resolve(active_usage.select("user_id", "month", "model", "requests"))
        .where(F.col("aie_name").isNotNull())
        .groupBy("user_id", "month", F.col("aie_name").alias("to_name"))
        .agg(F.sum("requests").alias("requests"))
        .repartition("user_id")
    )
    top_models = first_per_group(
        monthly_requests, ["user_id", "month"], [F.desc("requests"), "to_name"]
    )
    user_window = Window.partitionBy("user_id").orderBy("month")
    switches = (
        top_models.withColumns(
            {
                "from_name": F.lag("to_name").over(user_window),
                "before": F.lag("month").over(user_window),
            }
        )
        .where(F.add_months("before", 1) == F.col("month"))
        .where(F.col("from_name") != F.col("to_name"))
        .groupBy("month", "from_name", "to_name")
        .agg(F.count("*").alias("n_users"))
    )
    rates = compute_model_rates(snapshot, rules)
    for side in ("from", "to"):
        switches = rules.join(
            switches, rates.toDF(f"{side}_name", f"{side}_rate"), f"{side}_name"
        )
    return switches.select(
        "month", "from_name", "to_name", "n_users", "from_rate", "to_rate"
    )
