"""Enrichment of usage rows with benchmark scores.

The benchmark is first filtered to the model names referenced by alias rules. The result is almost
always small enough to broadcast, so usage is scanned once without a shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.identifiers import url_matches_model
from wattledger.functions.measures import zero_if_null
from wattledger.functions.text import ascii_lower
from wattledger.operators.joins import enrich, lookup_join
from wattledger.plans.aliases.rules import AliasRules
from wattledger.plans.benchmark.snapshot import filter_valid_scores
from wattledger.scratch import materialize


def enrich_usage(
    usage: DataFrame,
    scores: DataFrame,
    rules: AliasRules,
    match_nulls: bool = True,
    own_urls: bool = False,
) -> DataFrame:
    """Resolve each usage row's alias and join it to every score row with that ``model_name``.

    Task and company are not join keys, so a model listed twice duplicates its usage rows. With
    ``match_nulls``, the join is null-safe: aliases without a URL match every score with a null
    name. With ``own_urls``, a row may supply its own ``hf_url`` and match any score, so scores are
    not pre-filtered.
    """
    candidates = scores if own_urls else rules.deployed(scores, nameless=match_nulls)
    return enrich(
        rules.resolve(usage, own_urls),
        candidates,
        "aie_name",
        "model_name",
        match_nulls,
    )


def attach_best_score(
    usage: DataFrame, snapshot: DataFrame, rules: AliasRules
) -> DataFrame:
    """Join each usage row to its single best-matching valid score, avoiding fan-out.

    Candidates are ranked by task match, then company match, then latest listing. The best match is
    computed once per alias and task rather than once per usage row.
    """
    latest_scores = (
        rules.deployed(filter_valid_scores(snapshot))
        .withColumnsRenamed({"model_name": "aie_name", "model": "listed"})
        .groupBy("aie_name", "listed", "score_type")
        .agg(
            F.max("score_id").alias("score_id"),
            F.max_by("score", "score_id").alias("score"),
            F.count("*").alias("n"),
        )
    )
    same_company = url_matches_model("hf_url", "listed").alias("same_company")
    candidate = F.struct(same_company, "score_id", "score_type", "score")
    best_by_task = materialize(
        rules.join(latest_scores, rules.links, "aie_name", "inner")
        .groupBy("model", F.col("score_type").alias("task_key"))
        .agg(F.max(candidate).alias("of_task"), F.sum("n").alias("n"))
    )
    best_by_alias = best_by_task.groupBy("model").agg(
        F.max("of_task").alias("of_any_task"), F.sum("n").alias("n_candidates")
    )

    resolved = rules.resolve(usage)
    with_fallback = rules.join(resolved, best_by_alias, "model").withColumn(
        "task_key", ascii_lower("task")
    )
    best_match = F.coalesce("of_task", "of_any_task")
    return lookup_join(
        with_fallback, best_by_task.drop("n"), ["model", "task_key"]
    ).select(
        *resolved.columns,
        *(best_match[name].alias(name) for name in ("score_id", "score_type", "score")),
        F.when(best_match.isNotNull(), F.col("of_task").isNotNull()).alias("same_task"),
        best_match["same_company"].alias("same_company"),
        zero_if_null("n_candidates").alias("n_candidates"),
    )
