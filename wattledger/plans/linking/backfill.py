"""Point-in-time backfill that enriches usage with the benchmark snapshot in effect each day."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.dates import latest_date_as_of
from wattledger.operators.joins import lookup_join, checkpoint_and_check_broadcast
from wattledger.plans.aliases.rules import AliasRules
from wattledger.plans.benchmark.snapshot import list_snapshot_months, split_models
from wattledger.plans.usage.versions import with_calendar
from wattledger.scratch import new_scratch_path
from wattledger.sinks.store import ResultStore, list_partition_values

ENRICHED_HISTORY = "enriched_history"

# ``None`` is the partition for undated rows, which is backfilled like any other month.
Month = date | None

_JOIN_KEY = ["snapshot_month", "aie_name"]
_SCORE_COLUMNS = ("score_id", "score_type", "score")


def backfill(
    store: ResultStore,
    usage: DataFrame,
    scores: DataFrame,
    rules: AliasRules,
    reprocess_months: Collection[Month] = (),
) -> DataFrame:
    """Join each usage row by model name to the latest snapshot on or before its day.

    Processes all unfinished months plus ``reprocess_months``. A single scan stages their usage,
    partitioned by month. Each partition is then enriched, and is written and marked finished in the
    same commit, so an interruption loses only the month in progress.
    """
    finished_months = set(store.progress.get("finished_months", ()))
    reprocess_months = {month and month.replace(day=1) for month in reprocess_months}
    month_key = F.coalesce(F.col("month").cast("string"), F.lit(str(None)))
    is_done = month_key.isin(sorted(finished_months - set(map(str, reprocess_months))))
    staging = ResultStore(store.spark, new_scratch_path(store.spark, "backfill"))
    pending = staging.save(
        "usage", _with_snapshot(usage, scores, rules).where(~is_done), "month"
    )

    deployed = rules.deployed(split_models(scores)).withColumnRenamed(
        "model_name", "aie_name"
    )
    score_lookup, can_broadcast = checkpoint_and_check_broadcast(
        deployed.select(*_JOIN_KEY, *_SCORE_COLUMNS)
    )

    def join_scores(df: DataFrame) -> DataFrame:
        joined = lookup_join(
            df, score_lookup, _JOIN_KEY, small=can_broadcast, salt="usage_id"
        )
        return joined.select(*df.columns, *_SCORE_COLUMNS)

    for month in sorted(
        reprocess_months.union(list_partition_values(pending, "month")), key=str
    ):
        finished_months.add(str(month))
        with store.commit() as commit:
            enriched = join_scores(staging.read("usage", [month]))
            commit.replace_partitions(ENRICHED_HISTORY, enriched, "month", [month])
            commit.progress["finished_months"] = sorted(finished_months)
    return store.read_like(ENRICHED_HISTORY, join_scores(pending))


def _with_snapshot(usage: DataFrame, scores: DataFrame, rules: AliasRules) -> DataFrame:
    """Resolve aliases and add each row's as-of ``snapshot_month``, enabling an equi-join."""
    return rules.resolve(with_calendar(usage)).select(
        "usage_id",
        "day",
        "month",
        "model",
        "requests",
        "task",
        "aie_name",
        latest_date_as_of("day", list_snapshot_months(scores)).alias("snapshot_month"),
    )
