"""Model lineage analysis based on the ``base_model`` field of model cards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.identifiers import extract_model_id
from wattledger.functions.measures import is_positive, non_negative, total
from wattledger.operators.chains import find_roots, find_connected_components
from wattledger.plans.aliases.rules import AliasRules
from wattledger.plans.benchmark.snapshot import filter_valid_scores
from wattledger.scratch import materialize


def inherit_scores(cards: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Assign each model its mean score, falling back to its nearest benchmarked ancestor's."""
    mean_scores = materialize(
        filter_valid_scores(snapshot)
        .groupBy("model")
        .agg(F.avg("score").alias("score"))
    )
    # Treat scored models as roots so that traversal stops at the nearest scored ancestor.
    edges = cards.join(mean_scores, "model", "left").select(
        F.col("model").alias("node"),
        F.when(F.col("score").isNull(), F.col("base_model")).alias("parent"),
    )
    inherited_scores = (
        find_roots(edges)
        .join(mean_scores.withColumnRenamed("model", "end"), "end")
        .select(
            F.col("node").alias("model"),
            F.col("end").alias("source_model"),
            F.col("n_links").cast("int"),
            "score",
        )
    )
    return cards.select("model").join(inherited_scores, "model", "left")


def summarize_family_usage(
    cards: DataFrame, snapshot: DataFrame, usage: DataFrame, rules: AliasRules
) -> DataFrame:
    """Count the models, scored models, rules and requests in each family of related models."""
    edges = cards.select(
        F.col("model").alias("node"), F.col("base_model").alias("parent")
    )
    scored_models = filter_valid_scores(snapshot).select(
        F.col("model").alias("node"), F.lit(True).alias("is_scored")
    )
    traffic = usage.groupBy("model").agg(
        total(non_negative("requests")).alias("requests")
    )
    deployments = (
        rules.table.where(F.col("hf_url").contains("/"))
        .join(traffic, "model", "left")
        .groupBy(extract_model_id("hf_url").alias("node"))
        .agg(F.count("*").alias("n_rules"), F.sum("requests").alias("requests"))
    )
    return (
        find_connected_components(edges)
        .join(scored_models.distinct(), "node", "left")
        .join(deployments, "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("family"),
            F.count("*").alias("n_models"),
            F.count("is_scored").alias("n_scored"),
            total("n_rules").alias("n_rules"),
            total("requests").alias("requests"),
        )
        .drop("component")
    )


def compute_quantization_effect(cards: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Compute the ratio of quantized to base model scores, per task and precision reduction.

    Only models with the same parameter count as their base are included, and both must have a
    score for the task. ``energy_ratio`` is a geometric mean; 0.6 means a saving of 40%.
    """
    scored_models = materialize(
        filter_valid_scores(snapshot)
        .groupBy("model", "score_type")
        .agg(F.avg("score").alias("score"))
        .join(
            cards.where(is_positive("params_b") & (F.col("weight_bits") > 0)), "model"
        )
    )
    join_keys = ["score_type", "params_b"]
    base_models = scored_models.select(
        *join_keys,
        F.col("model").alias("base_model"),
        F.col("weight_bits").alias("base_bits"),
        F.col("score").alias("base_score"),
    )
    energy_ratio = F.exp(F.avg(F.log("score") - F.log("base_score")))
    return (
        scored_models.join(base_models, ["base_model", *join_keys])
        .where(F.col("weight_bits") < F.col("base_bits"))
        .groupBy("score_type", "base_bits", "weight_bits")
        .agg(F.count("*").alias("n_models"), energy_ratio.alias("energy_ratio"))
    )
