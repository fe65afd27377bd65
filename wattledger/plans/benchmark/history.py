"""Change tracking across benchmark snapshots."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.dates import (
    date_literal,
    month_start,
    calendar_months_between,
)
from wattledger.functions.identifiers import model_name_of
from wattledger.functions.measures import non_negative, zero_if_null, total
from wattledger.plans.aliases.rules import AliasRules
from wattledger.plans.benchmark.snapshot import (
    deduplicate_listings,
    list_snapshot_months,
)
from wattledger.sinks.store import ResultStore

CATALOGUE = "current_catalogue"


def merge_into_catalogue(store: ResultStore, scores: DataFrame) -> DataFrame:
    """Upsert snapshots into the catalogue of every task and model ever listed, and return it.

    Each entry keeps its latest score, and ``is_listed`` is false if it is missing from the latest
    snapshot. The merge uses only min and max aggregates, so it is idempotent and order-independent.
    """
    entries = scores.where(F.col("model").isNotNull()).select(
        "score_type",
        "model",
        "score",
        "stars",
        "score_id",
        F.col("snapshot_month").alias("first_month"),
        F.col("snapshot_month").alias("last_month"),
    )
    # Track the latest month separately: a snapshot with only null models still delists the rest.
    stored_month = F.lit(store.progress.get("newest_snapshot")).cast("date")
    latest_month = scores.agg(
        F.greatest(F.max("snapshot_month"), stored_month)
    ).first()[0]
    latest_entry = F.max(F.struct("last_month", "score_id", "score", "stars"))
    merged_df = (
        store.read_like(CATALOGUE, entries)
        .select(*entries.columns)
        .unionByName(entries)
        .groupBy("score_type", "model")
        .agg(F.min("first_month").alias("first_month"), latest_entry.alias("latest"))
        .select(
            "score_type",
            "model",
            "latest.score",
            "latest.stars",
            "first_month",
            "latest.last_month",
            (F.col("latest.last_month") == date_literal(latest_month)).alias(
                "is_listed"
            ),
            "latest.score_id",
        )
    )
    with store.commit() as commit:
        commit.replace(CATALOGUE, merged_df)
        commit.progress["newest_snapshot"] = latest_month and latest_month.isoformat()
    return store.read(CATALOGUE).drop("score_id")


def build_validity_periods(scores: DataFrame) -> DataFrame:
    """Build the SCD Type 2 score history for each task and model.

    Each period covers consecutive snapshots with the same score. ``valid_to`` is the first
    snapshot after the period, or null if the score is still current.
    """
    months = F.array(*map(date_literal, list_snapshot_months(scores))).cast(
        "array<date>"
    )
    # Each task and model has at most one row per snapshot, so window partitions stay small.
    history_window = Window.partitionBy("score_type", "model").orderBy("edition")
    is_consecutive = (
        F.lag("edition").over(history_window).eqNullSafe(F.col("edition") - 1)
    )
    is_unchanged = F.lag("score").over(history_window).eqNullSafe(F.col("score"))
    return (
        deduplicate_listings(scores)
        .withColumn(
            "edition", F.array_position(months, F.col("snapshot_month")).cast("int")
        )
        .withColumn("starts_run", ~(is_consecutive & is_unchanged))
        .withColumn("run", F.count_if("starts_run").over(history_window))
        .groupBy("score_type", "model", "run")
        .agg(
            F.min("snapshot_month").alias("valid_from"),
            F.try_element_at(months, F.max("edition") + 1).alias("valid_to"),
            F.first("score").alias("score"),
            F.count("*").alias("n_snapshots"),
        )
        .drop("run")
    )


def compare_snapshots(
    scores: DataFrame, usage: DataFrame, rules: AliasRules, old: date, new: date
) -> DataFrame:
    """Return listings added, removed or rescored between two snapshots, with request totals."""
    in_old = F.col("snapshot_month") == old
    in_new = F.col("snapshot_month") == new
    old_id = F.when(in_old, F.col("score_id"))
    new_id = F.when(in_new, F.col("score_id"))
    old_score = F.max_by("score", old_id)
    new_score = F.max_by("score", new_id)
    change_type = (
        F.when(~F.bool_or(in_old), "added")
        .when(~F.bool_or(in_new), "removed")
        .when(~old_score.eqNullSafe(new_score), "rescored")
    )
    changes = (
        scores.where((in_old | in_new) & F.col("model").isNotNull())
        .groupBy("score_type", "model")
        .agg(
            change_type.alias("change"),
            old_score.alias("old_score"),
            new_score.alias("new_score"),
        )
        .where(F.col("change").isNotNull())
    )
    traffic = (
        rules.resolve(usage.select("model", "requests"))
        .groupBy("aie_name")
        .agg(total(non_negative("requests")).alias("requests"))
    )
    keyed_changes = changes.withColumn("aie_name", model_name_of("model"))
    joined_df = rules.join(keyed_changes, traffic, "aie_name")
    return joined_df.select(
        *changes.columns, zero_if_null("requests").alias("requests")
    )


def compute_task_freshness(scores: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute how far each task's latest snapshot lags behind ``as_of`` (default: today)."""
    as_of = F.lit(as_of or date.today())
    first_month = F.min("snapshot_month")
    latest_month = F.max("snapshot_month")
    n_months = F.size(F.collect_set(month_start("snapshot_month")))
    return (
        scores.where(F.col("snapshot_month") <= as_of)
        .groupBy("score_type", "snapshot_month")
        .agg(F.count_distinct("model").alias("n_models"))
        .groupBy("score_type")
        .agg(
            first_month.alias("first_month"),
            latest_month.alias("latest_month"),
            calendar_months_between(latest_month, as_of).alias("months_behind"),
            (calendar_months_between(latest_month, as_of) > 0).alias("is_stale"),
            (calendar_months_between(first_month, latest_month) + 1 - n_months)
            .cast("int")
            .alias("n_skipped"),
            F.max_by("n_models", "snapshot_month").alias("n_models"),
        )
    )
