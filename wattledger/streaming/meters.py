"""Streaming jobs that allocate metered energy to teams and track each meter's uptime."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattledger.functions.measures import non_negative, total
from wattledger.operators.reshape import union_by_name
from wattledger.plans.usage.versions import VERSION_KEY, with_calendar
from wattledger.sinks.merges import append_new_rows
from wattledger.sinks.store import Commit, ResultStore
from wattledger.streaming.runner import start_stream

COUNTED_ROWS = "counted_rows"
DAILY_SUMS = "daily_sums"
ALLOCATION = "allocation"
UPTIME_INTERVALS = "stretches"


def start_allocation(
    usage: DataFrame, readings: DataFrame, store: ResultStore, every: str | None = None
) -> StreamingQuery:
    """Maintain ``ALLOCATION``: each site's daily kWh, allocated to teams by share of requests.

    The two streams are unioned rather than joined. Both only add to sums per site, day and team,
    so neither has to wait for the other or be buffered.
    """
    requests = with_calendar(usage.where(F.col("requests") > 0)).select(
        *VERSION_KEY, "site", "day", "team", "requests"
    )
    energy = readings.where(non_negative("kwh").isNotNull()).select(
        "reading_id", "site", F.col("read_at").cast("date").alias("day"), "kwh"
    )
    combined_df = union_by_name([requests, energy]).dropna(subset=["site", "day"])
    return start_stream(combined_df, store, _update_allocation, every)


def _update_allocation(commit: Commit, batch: DataFrame) -> None:
    new_rows_df = append_new_rows(
        commit, COUNTED_ROWS, batch, [*VERSION_KEY, "reading_id"], "day"
    )
    increments_df = new_rows_df.select("site", "day", "team", "requests", "kwh")
    daily_sums = commit.replace(
        DAILY_SUMS,
        commit.read_like(DAILY_SUMS, increments_df)
        .unionByName(increments_df)
        .groupBy("site", "day", "team")
        .agg(F.sum("requests").alias("requests"), F.sum("kwh").alias("kwh")),
    )
    site_day_window = Window.partitionBy("site", "day")
    site_kwh = F.sum("kwh").over(site_day_window)
    share = F.col("requests") / F.sum("requests").over(site_day_window)
    allocation = daily_sums.withColumns(
        {"site_kwh": site_kwh, "allocated_kwh": site_kwh * share}
    )
    commit.replace(
        ALLOCATION, allocation.where(F.col("requests").isNotNull()).drop("kwh")
    )


def start_uptime(
    readings: DataFrame,
    store: ResultStore,
    every: str | None = None,
    max_gap: timedelta = timedelta(hours=36),
) -> StreamingQuery:
    """Sessionize each meter's readings into ``UPTIME_INTERVALS`` with no gap over ``max_gap``."""
    timestamped_df = readings.where(F.col("read_at").isNotNull()).select(
        "reading_id", "meter_id", "read_at", non_negative("kwh").alias("kwh")
    )

    def update_intervals(commit: Commit, batch: DataFrame) -> None:
        new_rows_df = append_new_rows(
            commit, COUNTED_ROWS, batch, ["reading_id"], "read_at"
        )
        new_intervals = _build_slot_intervals(new_rows_df, max_gap)
        existing_intervals = commit.read_like(UPTIME_INTERVALS, new_intervals)
        commit.replace(
            UPTIME_INTERVALS,
            _merge_intervals(existing_intervals.unionByName(new_intervals), max_gap),
        )

    return start_stream(timestamped_df, store, update_intervals, every)


def _build_slot_intervals(readings: DataFrame, max_gap: timedelta) -> DataFrame:
    """Pre-aggregate readings into one interval per meter and time slot.

    This keeps window partitions small for high-frequency meters.
    """
    elapsed = F.col("read_at") - F.lit("1970-01-01").cast("timestamp_ntz")
    # A slot is no longer than max_gap, so all of its readings belong to the same interval.
    slot = F.floor(elapsed.cast("decimal(20,6)") / int(max_gap.total_seconds()))
    return (
        readings.groupBy("meter_id", slot.alias("slot"))
        .agg(
            F.min("read_at").alias("first_at"),
            F.max("read_at").alias("last_at"),
            F.count("*").alias("n_readings"),
            total("kwh").alias("kwh"),
        )
        .drop("slot")
    )


def _merge_intervals(intervals: DataFrame, max_gap: timedelta) -> DataFrame:
    meter_window = Window.partitionBy("meter_id").orderBy("first_at")
    prev_max_end = F.max("last_at").over(
        meter_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_outage", F.col("first_at") > prev_max_end + F.lit(max_gap)
        )
        .withColumn("stretch", F.count_if("after_outage").over(meter_window))
        .groupBy("meter_id", "stretch")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_readings").alias("n_readings"),
            F.sum("kwh").alias("kwh"),
        )
        .drop("stretch")
    )
