"""Merging edits into the alias rules and incrementally refreshing resolved usage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.measures import zero_if_null, total
from wattledger.operators.joins import lookup_join, checkpoint_and_check_broadcast
from wattledger.plans.aliases.rules import AliasRules
from wattledger.scratch import materialize
from wattledger.sinks.merges import MAX_PARTITIONS, ROWS_PER_PARTITION
from wattledger.sinks.store import ResultStore, list_partition_values

RESOLVED_USAGE = "resolved_usage"
RULES_IN_FORCE = "rules_in_force"

_EDITABLE_FIELDS = ("task", "hf_url")
_MIN_BUCKETS = 48


def merge_edits(rules: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply a batch of edits and return the resulting rules with ``status`` and ``n_edits``.

    Edits are ordered by timestamp, then ID. A delete removes the rule; any other edit upserts its
    non-null fields. Edits are aggregated rather than replayed, since only each alias's last delete
    and the last non-null value of each field affect the result.
    """
    order = F.struct("edited_at", "edit_id")
    is_delete = F.col("is_delete")

    def get_latest_update(field: str) -> Column:
        update = F.struct(order.alias("order"), F.col(field).alias("value"))
        return F.max(F.when(~is_delete & F.col(field).isNotNull(), update)).alias(
            f"last_{field}"
        )

    edit_summary = edits.groupBy("model").agg(
        F.count("*").alias("n_edits"),
        F.max_by(is_delete, order).alias("ends_deleted"),
        F.max(F.when(is_delete, order)).alias("last_delete"),
        *map(get_latest_update, _EDITABLE_FIELDS),
    )

    def resolve_field(field: str) -> Column:
        update = F.col(f"last_{field}")
        last_delete = F.col("last_delete")
        value_if_never_deleted = F.when(
            last_delete.isNull(), F.coalesce(update["value"], field)
        )
        return value_if_never_deleted.when(
            update["order"] > last_delete, update["value"]
        )

    task, url = map(resolve_field, _EDITABLE_FIELDS)
    status = (
        F.when(F.col("existed").isNull(), "added")
        .when(
            task.eqNullSafe(F.col("task")) & url.eqNullSafe(F.col("hf_url")),
            "unchanged",
        )
        .otherwise("changed")
    )
    return (
        rules.withColumn("existed", F.lit(True))
        .join(edit_summary, "model", "full")
        .where(~F.col("ends_deleted").eqNullSafe(True))
        .select(
            "model",
            task.alias("task"),
            url.alias("hf_url"),
            status.alias("status"),
            zero_if_null("n_edits").alias("n_edits"),
        )
    )


def write_resolved_usage(
    store: ResultStore, usage: DataFrame, rules: AliasRules
) -> None:
    """Write resolved usage together with the rules used to resolve it.

    Usage is bucketed by alias so that a rule change rewrites only the affected buckets. An alias
    large enough to fill a bucket gets its own, and the rest are hashed into shared buckets, whose
    number grows with the row count. Each row keeps its original task as ``own_task`` in case its
    rule is deleted.
    """
    alias_counts = materialize(
        usage.groupBy(F.xxhash64("model").alias("alias_hash")).count()
    )
    n_rows = alias_counts.agg(total("count")).first()[0]
    n_shared = min(max(n_rows // ROWS_PER_PARTITION, _MIN_BUCKETS), MAX_PARTITIONS)
    hot_aliases = alias_counts.where(F.col("count") > n_rows // n_shared).collect()
    layout = {
        "n_shared": n_shared,
        "heavy": sorted(row.alias_hash for row in hot_aliases),
    }
    bucketed_df = usage.withColumns(
        {"own_task": F.col("task"), "alias_bucket": _assign_bucket(**layout)}
    )
    with store.commit() as commit:
        commit.replace(RESOLVED_USAGE, rules.resolve(bucketed_df), by="alias_bucket")
        commit.replace(RULES_IN_FORCE, rules.table)
        commit.progress["alias_layout"] = layout


def refresh_resolved_usage(store: ResultStore, rules: AliasRules) -> DataFrame:
    """Re-resolve the stored usage with new rules, reading only the edited aliases' buckets.

    Returns the rows whose ``task`` or ``aie_name`` changed, with ``old_task`` and ``old_aie_name``.
    """
    combined_rules = store.read(RULES_IN_FORCE).unionByName(rules.table)
    changed_rules = (
        combined_rules.groupBy(*combined_rules.columns).count().where("count = 1")
    )
    edited_aliases, can_broadcast = checkpoint_and_check_broadcast(
        changed_rules.select("model")
    )
    buckets = list_partition_values(
        edited_aliases, _assign_bucket(**store.progress["alias_layout"])
    )
    stale_df = store.read(RESOLVED_USAGE, buckets)

    def reapply_rules(df: DataFrame) -> DataFrame:
        renamed_df = df.withColumnsRenamed(
            {"task": "old_task", "aie_name": "old_aie_name"}
        )
        return rules.resolve(
            renamed_df.withColumn("task", F.col("own_task")).drop("hf_url")
        )

    updated_df = reapply_rules(stale_df).select(*stale_df.columns)
    with store.commit() as commit:
        commit.replace_partitions(
            RESOLVED_USAGE, updated_df, "alias_bucket", buckets, in_place=True
        )
        commit.replace(RULES_IN_FORCE, rules.table)
    affected_df = reapply_rules(
        lookup_join(
            stale_df, edited_aliases, "model", "left_semi", can_broadcast, "usage_id"
        )
    )
    same_task = F.col("task").eqNullSafe(F.col("old_task"))
    return affected_df.where(
        ~(same_task & F.col("aie_name").eqNullSafe(F.col("old_aie_name")))
    )


def with_match_count(
    df: DataFrame,
    name_col: str,
    output_col: str,
    snapshot: DataFrame,
    rules: AliasRules,
) -> DataFrame:
    """Add the number of score rows matching ``name_col``, a model name resolved by ``rules``."""
    scores_by_name = rules.deployed(snapshot).groupBy(
        F.col("model_name").alias(name_col)
    )
    joined_df = rules.join(
        df, scores_by_name.agg(F.count("*").alias(output_col)), name_col
    )
    return joined_df.select(*df.columns, zero_if_null(output_col).alias(output_col))


def _assign_bucket(n_shared: int, heavy: list[int]) -> Column:
    alias_hash = F.xxhash64("model")
    return F.when(alias_hash.isin(heavy), alias_hash).otherwise(
        F.pmod(alias_hash, F.lit(n_shared))
    )
