"""Linear regressions, fitted for all groups at once with Spark's regression aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.measures import linear_fit, varies_beyond_tolerance
from wattledger.plans.benchmark.snapshot import get_scores_with_model_size
from wattledger.plans.energy.metering import reconcile

# Mathematically equal sums can differ because of floating-point rounding.
_ROUNDING_TOLERANCE = 1e-13


def fit_size_power_law(snapshot: DataFrame, model_cards: DataFrame) -> DataFrame:
    """Regress log score on log model size per task. A slope of 1 means proportional growth."""
    fit = linear_fit(
        F.log("score"),
        F.log("params_b"),
        varies_beyond_tolerance("params_b") & varies_beyond_tolerance("score"),
    )
    return (
        get_scores_with_model_size(snapshot, model_cards)
        .groupBy("score_type")
        .agg(F.count("*").alias("n_points"), fit.alias("fit"))
        .select("score_type", "n_points", "fit.*")
    )


def calibrate_sites(usage_with_energy: DataFrame, readings: DataFrame) -> DataFrame:
    """Fit daily ``metered_kwh = idle_kwh + overhead_factor * estimated_kwh`` for each site."""
    x, y = "estimated_kwh", "metered_kwh"
    fit = linear_fit(
        y,
        x,
        varies_beyond_tolerance(x, _ROUNDING_TOLERANCE)
        & varies_beyond_tolerance(y, _ROUNDING_TOLERANCE),
    )
    return (
        reconcile(usage_with_energy, readings)
        .where(F.col(x).isNotNull() & F.col(y).isNotNull())
        .groupBy("site")
        .agg(F.count("*").alias("n_days"), fit.alias("fit"))
        .select(
            "site",
            "n_days",
            F.col("fit.slope").alias("overhead_factor"),
            F.col("fit.intercept").alias("idle_kwh"),
            "fit.r_squared",
        )
    )
