"""Data freshness checks. Data is fresh if any row falls in the calendar month of the as-of date."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wattledger.functions.columns import column
from wattledger.functions.dates import in_month, month_start, text_in_month
from wattledger.operators.profile import check_any_row_matches
from wattledger.plans.aliases.rules import AliasRules
from wattledger.plans.usage.versions import filter_valid_dates, with_calendar
from wattledger.scratch import materialize
from wattledger.sources.snapshots import NAMING_CONVENTION

logger = logging.getLogger(__name__)

STALE_MESSAGE = (
    "The data is stale: no records were found for the current month."
    f" Fetch the latest benchmark and upload it as a folder named {NAMING_CONVENTION}."
)


def compute_freshness(
    df: DataFrame, date_col: str, as_of: date | Sequence[date] | None = None
) -> DataFrame:
    """Return one row per ``as_of`` date (default: today) indicating whether its month has data.

    ``date_col`` may be a date, timestamp or string column.
    """
    as_of_dates = as_of if isinstance(as_of, Sequence) else [as_of or date.today()]
    is_string = isinstance(df.select(column(date_col)).schema[0].dataType, StringType)
    month_predicate = text_in_month if is_string else in_month
    conditions = {
        f"month_{i}": month_predicate(date_col, day)
        for i, day in enumerate(as_of_dates)
    }
    result_structs = (
        F.struct(F.lit(day).alias("as_of"), F.col(name).alias("found"))
        for day, name in zip(as_of_dates, conditions, strict=True)
    )
    has_data = F.col("found")
    return (
        check_any_row_matches(df, **conditions)
        .select(F.inline(F.array(*result_structs)))
        .select(
            "as_of",
            month_start("as_of").alias("as_of_month"),
            has_data.alias("has_current_month_data"),
            (~has_data).alias("is_stale"),
            F.when(~has_data, STALE_MESSAGE).alias("message"),
        )
    )


def check_freshness(
    df: DataFrame, date_col: str, as_of: date | Sequence[date] | None = None
) -> DataFrame:
    """Materialize :func:`compute_freshness` and log a warning for each stale result."""
    report = materialize(compute_freshness(df, date_col, as_of))
    for row in report.where("is_stale").collect():
        logger.warning("As of %s: %s", row.as_of, row.message)
    return report


def compute_alias_freshness(
    usage: DataFrame, rules: AliasRules, as_of: date | None = None
) -> DataFrame:
    """Return staleness and days since last activity for each alias in the usage log or rules."""
    as_of = as_of or date.today()
    day = F.col("day")
    activity = (
        with_calendar(usage.where(F.col("model").isNotNull()))
        .groupBy("model")
        .agg(
            F.max(F.when(day <= F.lit(as_of), day)).alias("last_day"),
            F.bool_or(in_month(day, as_of)).alias("is_fresh"),
        )
    )
    known_aliases = rules.table.select("model", F.lit(True).alias("has_rule"))
    return activity.join(known_aliases, "model", "full").select(
        "model",
        F.col("has_rule").isNotNull().alias("has_rule"),
        "last_day",
        F.datediff(F.lit(as_of), "last_day").alias("days_idle"),
        (~F.col("is_fresh").eqNullSafe(True)).alias("is_stale"),
    )


def find_reporting_gaps(usage: DataFrame, min_days: int = 3) -> DataFrame:
    """Find gaps of at least ``min_days`` between active days for each alias and site."""
    active_days = (
        filter_valid_dates(usage).select("model", "site", "day").dropna().distinct()
    )
    next_day = F.lead("day").over(Window.partitionBy("model", "site").orderBy("day"))
    return (
        active_days.withColumn("next_day", next_day)
        .select(
            "model",
            "site",
            F.date_add("day", 1).alias("gap_start"),
            F.date_sub("next_day", 1).alias("gap_end"),
            (F.datediff("next_day", "day") - 1).alias("n_days"),
        )
        .where(F.col("n_days") >= min_days)
    )
