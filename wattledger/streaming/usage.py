"""Usage streams: energy enrichment, corrected monthly totals and rolling seven-day energy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattledger.functions.measures import non_negative, zero_if_null
from wattledger.plans.aliases.rules import AliasRules
from wattledger.plans.benchmark.snapshot import compute_model_rates
from wattledger.plans.energy.pricing import energy_totals, estimate_energy
from wattledger.plans.usage.versions import (
    VERSION_KEY,
    get_current_versions,
    get_current_versions_with_calendar,
    with_calendar,
)
from wattledger.scratch import materialize
from wattledger.sinks.merges import append_new_rows, assign_id_partition
from wattledger.sinks.store import Commit, ResultStore, list_partition_values
from wattledger.streaming.runner import start_stream, start_aggregation_stream

PRICED_USAGE = "priced_usage"
ACCEPTED_VERSIONS = "accepted_versions"
MONTHLY_TOTALS = "monthly_totals"
ROLLING_ENERGY = "rolling_energy"

_TOTAL_KEYS = ("month", "model")
_TOTAL_MEASURES = ("n_records", "requests", "tokens")


def start_enrichment(
    usage: DataFrame,
    rules: AliasRules,
    snapshot: DataFrame,
    store: ResultStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Append deduplicated record versions, with energy estimates, to ``PRICED_USAGE``."""
    priced_usage = _price_usage(usage, rules, snapshot).select(
        *VERSION_KEY, "day", "model", "task", "aie_name", "requests", "rate", "wh"
    )

    def append_batch(commit: Commit, batch: DataFrame) -> None:
        append_new_rows(commit, PRICED_USAGE, batch, VERSION_KEY, "exported_at")

    return start_stream(priced_usage, store, append_batch, interval)


def start_rolling_energy(
    usage: DataFrame,
    rules: AliasRules,
    snapshot: DataFrame,
    store: ResultStore,
    interval: str | None = None,
    window_days: int = 7,
) -> StreamingQuery:
    """Maintain per-site energy over rolling windows of ``window_days`` in ``ROLLING_ENERGY``.

    The totals are provisional: rows are counted as reported, including duplicates. The state holds
    one total per site and day. Daily totals are exploded into windows after aggregation, because a
    sliding window would replicate every input row.
    """
    daily_totals = (
        _price_usage(usage, rules, snapshot)
        .groupBy("day", "site")
        .agg(*energy_totals())
    )
    window_start = F.explode(F.sequence(F.date_sub("day", window_days - 1), "day"))

    def overwrite_rolling_totals(commit: Commit, state: DataFrame) -> None:
        windows = state.withColumn("window_start", window_start).groupBy(
            "window_start", "site"
        )
        sum_exprs = (F.sum(name).alias(name) for name in ("n_rows", "requests", "wh"))
        commit.replace(ROLLING_ENERGY, windows.agg(*sum_exprs))

    return start_aggregation_stream(
        daily_totals, store, overwrite_rolling_totals, interval
    )


def start_corrected_totals(
    usage: DataFrame, store: ResultStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``MONTHLY_TOTALS`` per alias, retracting the previous values of restated records."""
    return start_stream(usage, store, _update_monthly_totals, interval)


def _price_usage(usage: DataFrame, rules: AliasRules, snapshot: DataFrame) -> DataFrame:
    """Add energy estimates, materializing the rates to avoid recomputing them for every batch."""
    return estimate_energy(
        with_calendar(usage), rules, materialize(compute_model_rates(snapshot, rules))
    )


def _update_monthly_totals(commit: Commit, batch: DataFrame) -> None:
    accepted = _accept_newer_versions(commit, batch)
    retractions = accepted.where(F.col("replaced").isNotNull()).select(
        *(f"replaced.{name}" for name in _TOTAL_KEYS),
        *((-F.col(f"replaced.{name}")).alias(name) for name in _TOTAL_MEASURES),
    )
    deltas = accepted.select("figures.*").unionByName(retractions)
    months = (
        list_partition_values(deltas, "month") if commit.has(MONTHLY_TOTALS) else []
    )
    totals = (
        commit.read_like(MONTHLY_TOTALS, deltas, months)
        .unionByName(deltas)
        .groupBy(*_TOTAL_KEYS)
        .agg(*(F.sum(name).alias(name) for name in _TOTAL_MEASURES))
        .where(F.col("n_records") > 0)
    )
    commit.replace_partitions(MONTHLY_TOTALS, totals, "month", months)


def _accept_newer_versions(commit: Commit, batch: DataFrame) -> DataFrame:
    """Append versions newer than those stored, with the superseded values in ``replaced``."""
    values_struct = F.struct(
        *_TOTAL_KEYS,
        F.lit(1).cast("long").alias("n_records"),
        *(
            zero_if_null(non_negative(name)).alias(name)
            for name in ("requests", "tokens")
        ),
    )
    id_partition = assign_id_partition(commit, ACCEPTED_VERSIONS, batch, "usage_id")
    incoming = get_current_versions_with_calendar(batch).select(
        *VERSION_KEY, values_struct.alias("figures"), id_partition.alias("id_block")
    )
    usage_id = F.col("usage_id")
    partitions, min_id, max_id = batch.agg(
        F.collect_set(id_partition), F.min(usage_id), F.max(usage_id)
    ).first()
    existing = commit.read_like(ACCEPTED_VERSIONS, incoming, partitions)
    existing = existing.where(usage_id.between(min_id, max_id))
    matched = existing.join(
        batch.select("usage_id").distinct(), "usage_id", "left_semi"
    )
    latest_existing = get_current_versions(matched).select(
        "usage_id",
        F.col("exported_at").alias("known_at"),
        F.col("figures").alias("replaced"),
    )
    newer_versions = incoming.join(latest_existing, "usage_id", "left").where(
        F.col("known_at").isNull() | (F.col("exported_at") > F.col("known_at"))
    )
    return commit.append(
        ACCEPTED_VERSIONS, newer_versions.drop("known_at"), "id_block", partitions
    )
