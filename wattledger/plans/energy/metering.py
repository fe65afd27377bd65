"""Metered energy, emissions, and reconciliation with estimated energy.

The site key has low cardinality and may be skewed, so usage and readings are always aggregated by
site and day before they are joined.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.dates import month_start
from wattledger.functions.measures import non_negative, total

SITE_DAY_KEY = ["site", "day"]


def deduplicate_readings(readings: DataFrame, *columns: str) -> DataFrame:
    """Return one row per reading with ``reading_id`` and ``columns``, nulling invalid values.

    ``columns`` may include the derived ``day``. Resent readings are exact duplicates, so
    ``distinct`` over the selected columns is enough to remove them.
    """
    cleaned = readings.withColumns(
        {
            "day": F.col("read_at").cast("date"),
            "kwh": non_negative("kwh"),
            "co2_g_per_kwh": non_negative("co2_g_per_kwh"),
        }
    )
    return cleaned.select("reading_id", *columns).distinct()


def interpolate_meter_series(readings: DataFrame) -> DataFrame:
    """Build a daily ``kwh`` series for each meter, from its first to its last valid reading.

    Missing days are linearly interpolated, and ``gap_days`` is the length of the gap. ``site`` is
    forward-filled. Readings are summed per day first, so each meter's window partition has at most
    one row per day.
    """
    daily = (
        deduplicate_readings(readings, "meter_id", *SITE_DAY_KEY, "kwh")
        .where(F.isnotnull("day"))
        .groupBy("meter_id", "day")
        .agg(F.min("site").alias("site"), F.sum("kwh").alias("kwh"))
    )
    asc_window = Window.partitionBy("meter_id").orderBy("day")
    desc_window = Window.partitionBy("meter_id").orderBy(F.desc("day"))
    valid_reading = F.when(F.isnotnull("kwh"), F.struct("day", "kwh"))
    later_days_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    intervals = daily.select(
        "meter_id",
        F.col("day").alias("first_day"),
        F.date_sub(F.lead("day").over(asc_window), 1).alias("last_day"),
        F.last("site", ignorenulls=True).over(asc_window).alias("site"),
        F.last(valid_reading, ignorenulls=True).over(asc_window).alias("before"),
        F.last(valid_reading, ignorenulls=True).over(later_days_window).alias("after"),
    )
    before, after = F.col("before"), F.col("after")
    last_day = F.when(after.isNotNull(), F.col("last_day")).otherwise(
        F.col("first_day")
    )
    elapsed_days = F.datediff("day", before["day"])
    span_days = F.datediff(after["day"], before["day"])
    interpolated_kwh = before["kwh"] + (after["kwh"] - before["kwh"]) * (
        elapsed_days / span_days
    )
    return (
        intervals.withColumn("day", F.explode(F.sequence("first_day", last_day)))
        .where((elapsed_days == 0) | span_days.isNotNull())
        .select(
            "meter_id",
            "day",
            "site",
            F.when(elapsed_days == 0, before["kwh"])
            .otherwise(interpolated_kwh)
            .alias("kwh"),
            F.when(elapsed_days == 0, 0).otherwise(span_days - 1).alias("gap_days"),
        )
    )


def summarize_sites_monthly(readings: DataFrame) -> DataFrame:
    """Aggregate metered energy, renewable share and emissions by site and month."""
    kwh, renewable = F.col("kwh"), F.col("renewable")
    share = F.try_divide(
        total(F.when(renewable, kwh)), total(F.when(renewable.isNotNull(), kwh))
    )
    return (
        deduplicate_readings(
            readings, *SITE_DAY_KEY, "meter_id", "kwh", "renewable", "co2_g_per_kwh"
        )
        .groupBy("site", month_start("day").alias("month"))
        .agg(
            F.count("*").alias("n_readings"),
            F.count_distinct("meter_id").alias("n_meters"),
            F.count_if(kwh.isNull()).alias("n_unusable"),
            total(kwh).alias("kwh"),
            share.alias("renewable_share"),
            F.sum(kwh * F.col("co2_g_per_kwh") / 1000).alias("co2_kg"),
        )
    )


def reconcile(usage_with_energy: DataFrame, readings: DataFrame) -> DataFrame:
    """Compare estimated and metered kWh for each site and day present in either input."""
    estimated = usage_with_energy.groupBy(*SITE_DAY_KEY).agg(
        (F.sum("wh") / 1000).alias("estimated_kwh"), F.lit(True).alias("has_usage")
    )
    metered = (
        deduplicate_readings(readings, *SITE_DAY_KEY, "kwh")
        .groupBy(*SITE_DAY_KEY)
        .agg(F.sum("kwh").alias("metered_kwh"), F.lit(True).alias("has_readings"))
    )
    presence = (
        F.when(F.col("has_readings").isNull(), "usage_only")
        .when(F.col("has_usage").isNull(), "meter_only")
        .otherwise("both")
    )
    return (
        estimated.join(metered, SITE_DAY_KEY, "full")
        .dropna(subset=SITE_DAY_KEY)
        .select(
            *SITE_DAY_KEY,
            presence.alias("presence"),
            "estimated_kwh",
            "metered_kwh",
            F.try_divide("estimated_kwh", "metered_kwh").alias("explained_share"),
        )
    )


def compute_daily_intensity(readings: DataFrame, max_fill_days: int = 7) -> DataFrame:
    """Average carbon ``intensity`` by site and day, forward-filling up to ``max_fill_days``."""
    daily_intensity = (
        deduplicate_readings(readings, *SITE_DAY_KEY, "co2_g_per_kwh")
        .dropna()
        .groupBy(*SITE_DAY_KEY)
        .agg(F.avg("co2_g_per_kwh").alias("intensity"))
    )
    next_day = F.lead("day").over(Window.partitionBy("site").orderBy("day"))
    intervals = daily_intensity.withColumn(
        "until", F.least(F.date_add("day", max_fill_days), F.date_sub(next_day, 1))
    )
    return intervals.select(
        "site", F.explode(F.sequence("day", "until")).alias("day"), "intensity"
    )


def compute_team_emissions(
    usage_with_energy: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compute monthly energy and emissions per team.

    Emissions include only ``covered_wh``, the energy with a known carbon intensity.
    """
    wh, intensity = F.col("wh"), F.col("intensity")
    return (
        usage_with_energy.where(F.col("day").isNotNull())
        .groupBy(*SITE_DAY_KEY, "team")
        .agg(F.sum(wh).alias("wh"))
        .join(compute_daily_intensity(readings), SITE_DAY_KEY, "left")
        .groupBy(month_start("day").alias("month"), "team")
        .agg(
            total(wh).alias("wh"),
            total(F.when(intensity.isNotNull(), wh)).alias("covered_wh"),
            total(wh * intensity / 1000).alias("co2_g"),
        )
    )


def estimate_placement_savings(
    usage_with_energy: DataFrame, readings: DataFrame
) -> DataFrame:
    """Estimate monthly site emissions and the savings from using each day's lowest-carbon site.

    Only energy with a known intensity is included. Capacity is ignored, so the savings are an upper
    bound.
    """
    min_intensity = F.min("intensity").over(Window.partitionBy("day"))
    intensities = compute_daily_intensity(readings).withColumn(
        "cleanest", min_intensity
    )
    wh, intensity = F.col("wh"), F.col("intensity")
    return (
        usage_with_energy.groupBy(*SITE_DAY_KEY)
        .agg(total(wh).alias("wh"))
        .join(intensities, SITE_DAY_KEY)
        .groupBy(month_start("day").alias("month"), "site")
        .agg(
            F.sum(wh).alias("wh"),
            F.sum(wh * intensity / 1000).alias("co2_g"),
            F.sum(wh * (intensity - F.col("cleanest")) / 1000).alias("avoidable_co2_g"),
        )
    )
