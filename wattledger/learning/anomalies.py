"""Detect anomalies in daily meter consumption that site usage does not explain."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.measures import non_negative, zero_if_null, total
from wattledger.plans.energy.metering import SITE_DAY_KEY, deduplicate_readings
from wattledger.plans.usage.versions import get_current_versions_with_calendar

# The median absolute deviation of a normal distribution, in standard deviations.
_MAD_IN_SIGMAS = 0.6745
# Lower bounds on a meter's estimated noise: as a fraction of expected consumption, and in kWh.
_MIN_RELATIVE_NOISE = 0.01
_MIN_NOISE_KWH = 1e-6


def detect_meter_anomalies(
    readings: DataFrame, usage: DataFrame, threshold: float = 6.0, min_days: int = 14
) -> DataFrame:
    """Return one row per meter, site and day, with ``expected_kwh`` and its residual.

    Each meter's consumption is regressed on its site's daily requests. The linear fit runs three
    times, each time excluding outliers from the previous estimate so that anomalies do not bias it.
    ``deviation`` is the residual in robust standard deviations, and ``is_anomaly`` flags a
    deviation above ``threshold`` for a meter with at least ``min_days`` of history.
    """
    daily_requests = (
        get_current_versions_with_calendar(usage)
        .groupBy(*SITE_DAY_KEY)
        .agg(total(non_negative("requests")).alias("site_requests"))
    )
    # Aggregating to one row per meter and day bounds each window partition by the number of days.
    daily_kwh = (
        deduplicate_readings(readings, "meter_id", *SITE_DAY_KEY, "kwh")
        .dropna(subset=["day", "kwh"])
        .groupBy("meter_id", *SITE_DAY_KEY)
        .agg(F.sum("kwh").alias("kwh"))
    )
    meter_window = Window.partitionBy("meter_id")
    meter_days = (
        daily_kwh.withColumn(
            "site",
            F.coalesce("site", F.mode("site", deterministic=True).over(meter_window)),
        )
        .join(daily_requests, SITE_DAY_KEY, "left")
        .withColumn("site_requests", zero_if_null("site_requests"))
        .withColumn("expected_kwh", F.median("kwh").over(meter_window))
    )
    residual = F.col("kwh") - F.col("expected_kwh")
    for _ in range(3):
        meter_days = meter_days.withColumn(
            "typical_error", F.median(F.abs(residual)).over(meter_window)
        )
        inlier_kwh = F.when(F.abs(residual) <= 5 * F.col("typical_error"), F.col("kwh"))
        intercept = F.regr_intercept(inlier_kwh, "site_requests").over(meter_window)
        slope = F.regr_slope(inlier_kwh, "site_requests").over(meter_window)
        fitted_kwh = F.coalesce(
            intercept + slope * F.col("site_requests"),
            F.avg(inlier_kwh).over(meter_window),
        )
        meter_days = meter_days.withColumn(
            "expected_kwh", F.greatest(fitted_kwh, F.lit(0.0))
        )

    # Noise scales with consumption, so measure it relative to the expected value.
    relative_error = F.try_divide(F.abs(residual), "expected_kwh")
    relative_noise = F.median(relative_error).over(meter_window) / _MAD_IN_SIGMAS
    noise = F.greatest(relative_noise, F.lit(_MIN_RELATIVE_NOISE)) * F.col(
        "expected_kwh"
    )
    has_min_history = F.count("*").over(meter_window) >= min_days
    return meter_days.select(
        "meter_id",
        *SITE_DAY_KEY,
        "site_requests",
        "kwh",
        "expected_kwh",
        residual.alias("excess_kwh"),
        (residual / F.greatest(noise, F.lit(_MIN_NOISE_KWH))).alias("deviation"),
    ).withColumn("is_anomaly", has_min_history & (F.col("deviation") > threshold))
