"""Forecast each site's daily energy as the product of trend, weekly seasonality and site level.

Trend and seasonality are fitted across all sites because daily data for small sites is too noisy.
Levels use the median so that spikes and holidays do not skew the forecast.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.measures import zero_if_null, total
from wattledger.plans.energy.metering import SITE_DAY_KEY
from wattledger.scratch import materialize

# Cap the daily growth rate, since a short or sparse history can produce extreme estimates.
_MAX_DAILY_GROWTH = 0.01


def forecast_sites(
    usage_with_energy: DataFrame,
    first_day: date,
    last_day: date,
    horizon_days: int = 28,
    level_days: int = 140,
) -> DataFrame:
    """Return ``forecast_wh`` and ``actual_wh`` per site for the days after ``last_day``.

    The training period runs from ``first_day`` to ``last_day``. Each site's level is estimated
    from only the last ``level_days`` of that period.
    """
    day = F.col("day")
    horizon_end = last_day + timedelta(days=horizon_days)
    daily_energy = materialize(
        usage_with_energy.where(
            F.col("site").isNotNull() & day.between(first_day, horizon_end)
        )
        .groupBy(*SITE_DAY_KEY)
        .agg(total("wh").alias("wh"))
    )
    sites = (
        daily_energy.groupBy("site")
        .agg(F.min(day).alias("opened"))
        .where(F.col("opened") <= last_day)
    )
    calendar = (
        sites.select(
            "site", F.explode(F.sequence("opened", F.lit(horizon_end))).alias("day")
        )
        .join(daily_energy, SITE_DAY_KEY, "left")
        .withColumns({"wh": zero_if_null("wh"), "is_weekend": F.weekday(day) >= 5})
    )

    day_offset = F.datediff(day, F.lit(last_day))
    growth_rate, seasonality = _fit_trend_and_seasonality(
        daily_energy.where(day <= last_day).withColumn("age", day_offset)
    )
    multiplier = F.exp(
        growth_rate * day_offset + F.get(F.lit(seasonality), F.weekday(day))
    )
    levels = (
        calendar.where(day_offset.between(1 - level_days, 0))
        .groupBy("site", "is_weekend")
        .agg(F.median(F.col("wh") / multiplier).alias("level"))
    )
    return (
        calendar.where(day > last_day)
        .join(levels, ["site", "is_weekend"], "left")
        .withColumns(
            {
                "actual_wh": F.col("wh"),
                "forecast_wh": zero_if_null("level") * multiplier,
            }
        )
        .select(*SITE_DAY_KEY, "actual_wh", "forecast_wh")
    )


def _fit_trend_and_seasonality(history: DataFrame) -> tuple[float, list[float]]:
    """Fit a daily growth rate and seven weekday effects to the log of total energy across sites."""
    weekday_stats = (
        history.groupBy("day", "age")
        .agg(F.log(F.sum("wh")).alias("y"))
        .dropna()
        .groupBy(F.weekday("day").alias("weekday"))
        .agg(
            F.avg("y").alias("y"),
            F.avg("age").alias("age"),
            F.regr_sxy("y", "age").alias("sxy"),
            F.regr_sxx("y", "age").alias("sxx"),
        )
        .collect()
    )
    total_sxx = sum(row.sxx for row in weekday_stats)
    growth_rate = (
        sum(row.sxy for row in weekday_stats) / total_sxx if total_sxx else 0.0
    )
    growth_rate = max(-_MAX_DAILY_GROWTH, min(_MAX_DAILY_GROWTH, growth_rate))
    effects = {row.weekday: row.y - growth_rate * row.age for row in weekday_stats}
    min_effect = min(effects.values(), default=0.0)
    return growth_rate, [effects.get(weekday, min_effect) for weekday in range(7)]
