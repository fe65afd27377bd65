"""Streaming jobs that monitor usage for stale sites and unmapped aliases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattledger.functions.dates import month_start
from wattledger.functions.measures import total
from wattledger.plans.aliases.rules import AliasRules
from wattledger.plans.usage.versions import with_calendar
from wattledger.sinks.merges import upsert
from wattledger.sinks.store import Commit, ResultStore
from wattledger.streaming.runner import start_aggregation_stream

SITE_FRESHNESS = "site_verdicts"
ALIAS_ALERTS = "alias_alerts"


def start_freshness_monitor(
    usage: DataFrame, store: ResultStore, every: str | None = None
) -> StreamingQuery:
    """Maintain ``SITE_FRESHNESS``: each site's freshness status for every day it exports usage.

    One late row can change the status of all later days. The state is therefore a count per site,
    export day and usage day, from which each micro-batch recomputes every status.
    """
    export_day = F.col("exported_at").cast("date").alias("export_day")
    export_counts = with_calendar(usage).groupBy("site", export_day, "day").count()

    def update_freshness(commit: Commit, state: DataFrame) -> None:
        commit.replace(SITE_FRESHNESS, compute_site_freshness(state))

    return start_aggregation_stream(export_counts, store, update_freshness, every)


def compute_site_freshness(export_counts: DataFrame) -> DataFrame:
    """Compute freshness status from row counts by ``site``, ``export_day`` and usage ``day``.

    Each input row has up to three effective dates. It is counted on its export day. Its usage day
    can be the latest only from that day on, and its month makes the site fresh only once that month
    has begun. Running maxima over these dates give every status in one pass.
    """
    export_day = F.col("export_day")
    day = F.col("day")
    month = month_start("day")
    effective_dates = F.array(
        export_day, F.greatest(export_day, day), F.greatest(export_day, month)
    )
    as_of, count = F.col("today"), F.col("count")
    running_window = Window.partitionBy("site").orderBy(as_of)
    return (
        export_counts.withColumn("today", F.explode(F.array_distinct(effective_dates)))
        .groupBy("site", as_of)
        .agg(
            total(F.when(as_of == export_day, count)).alias("n_rows"),
            total(F.when((as_of == export_day) & day.isNull(), count)).alias(
                "n_undated"
            ),
            F.max(F.when(day <= as_of, day)).alias("day"),
            F.max(F.when(month <= as_of, month)).alias("month"),
        )
        .select(
            "site",
            as_of.alias("export_day"),
            "n_rows",
            "n_undated",
            (~F.max("month").over(running_window).eqNullSafe(month_start(as_of))).alias(
                "is_stale"
            ),
            F.max("day").over(running_window).alias("latest_day"),
        )
        .where(F.col("n_rows") > 0)
    )


def start_alias_alerts(
    usage: DataFrame,
    rules: AliasRules,
    store: ResultStore,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain ``ALIAS_ALERTS``: one row per unmapped alias, upserted as new usage arrives.

    The state grows with the number of unmapped aliases; by default it has one partition per core.
    """
    state_partitions = (
        state_partitions or usage.sparkSession.sparkContext.defaultParallelism
    )
    first_seen = F.min(F.struct("exported_at", "usage_id"))
    unmapped_aliases = (
        rules.unmapped(usage.select("model", "exported_at", "usage_id"))
        .groupBy("model")
        .agg(
            first_seen["exported_at"].alias("first_exported_at"),
            first_seen["usage_id"].alias("first_usage_id"),
            F.max("exported_at").alias("last_exported_at"),
        )
    )

    def upsert_alerts(commit: Commit, updates_df: DataFrame) -> None:
        upsert(commit, ALIAS_ALERTS, updates_df, ["model"])

    return start_aggregation_stream(
        unmapped_aliases, store, upsert_alerts, every, "update", state_partitions
    )
