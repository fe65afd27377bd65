"""Predict a model's score from its model card.

The log score is modelled as a per-task intercept plus linear terms in log size and log precision.
Cards are assigned to folds by a hash of the model name, and each is scored by a regression fitted
on the other folds, so every prediction is out-of-fold. Fitting needs only means and covariances,
which a single aggregation computes for all folds.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.measures import is_positive, zero_if_null
from wattledger.functions.text import ascii_lower
from wattledger.operators.joins import lookup_join
from wattledger.plans.benchmark.snapshot import filter_valid_scores
from wattledger.scratch import materialize

MIN_KNOWN_SCORES = 10
DEFAULT_WEIGHT_BITS = 16

# Keeps the slopes defined when all training examples have the same size or precision.
_RIDGE_PENALTY = 0.01
_MAX_LOG_SCORE = 700.0
_COVARIANCE_PAIRS = (
    ("size", "size"),
    ("size", "bits"),
    ("bits", "bits"),
    ("size", "y"),
    ("bits", "y"),
)


def predict_scores(
    cards: DataFrame, snapshot: DataFrame, n_folds: int = 10
) -> DataFrame:
    """Return ``known_score`` and ``predicted_score`` for every card with a task and a size."""
    known_scores = (
        filter_valid_scores(snapshot)
        .groupBy("model", "score_type")
        .agg(F.avg("score").alias("known_score"))
    )
    bits = F.when(F.col("weight_bits") > 0, F.col("weight_bits")).otherwise(
        DEFAULT_WEIGHT_BITS
    )
    examples = materialize(
        cards.where(F.col("task").isNotNull() & is_positive("params_b"))
        .withColumn("score_type", ascii_lower("task"))
        .join(known_scores, ["model", "score_type"], "left")
        .select(
            "model",
            "task",
            "score_type",
            "known_score",
            F.log("known_score").alias("y"),
            F.log("params_b").alias("size"),
            F.log(bits).alias("bits"),
            F.pmod(F.hash("model"), F.lit(n_folds)).alias("fold"),
        )
    )
    labelled = examples.where(F.col("y").isNotNull())
    fold_coefficients, task_intercepts = _fit_folds(labelled, n_folds)

    log_score = zero_if_null(F.coalesce("task_level", "common_level") + _linear_term())
    limit = F.lit(_MAX_LOG_SCORE)
    prediction = F.exp(F.greatest(-limit, F.least(log_score, limit)))
    has_enough_labels = F.lit(labelled.count() >= MIN_KNOWN_SCORES)
    with_slopes = lookup_join(examples, fold_coefficients, "fold", small=True)
    return lookup_join(with_slopes, task_intercepts, ["fold", "score_type"]).select(
        "model",
        "task",
        "known_score",
        F.when(has_enough_labels, prediction).alias("predicted_score"),
    )


def held_out_error(predictions: DataFrame) -> float | None:
    """Return the mean absolute log ratio of predicted to known score; 0.1 is about 10% error."""
    return predictions.agg(
        F.avg(F.abs(F.log("predicted_score") - F.log("known_score")))
    ).first()[0]


def _fit_folds(labelled: DataFrame, n_folds: int) -> tuple[DataFrame, DataFrame]:
    """Fit slopes per fold and an intercept per fold and task, training on the other folds."""
    other_folds = F.array_remove(F.lit(list(range(n_folds))), F.col("fold"))
    moments = materialize(
        labelled.withColumn("fold", F.explode(other_folds))
        .groupBy("fold", "score_type")
        .agg(
            F.count("*").alias("n"),
            *(F.avg(name).alias(name) for name in ("y", "size", "bits")),
            *(F.regr_sxy(a, b).alias(f"{a}_{b}") for a, b in _COVARIANCE_PAIRS),
        )
    )
    ss, sb, bb, sy, by = (F.sum(f"{a}_{b}") for a, b in _COVARIANCE_PAIRS)
    ss, bb = ss + _RIDGE_PENALTY, bb + _RIDGE_PENALTY
    size_slope = (sy * bb - by * sb) / (ss * bb - sb * sb)
    bits_slope = (by * ss - sy * sb) / (ss * bb - sb * sb)

    def weighted_mean(name: str) -> Column:
        return F.sum(F.col("n") * F.col(name)) / F.sum("n")

    fold_coefficients = moments.groupBy("fold").agg(
        size_slope.alias("per_size"),
        bits_slope.alias("per_bits"),
        (
            weighted_mean("y")
            - size_slope * weighted_mean("size")
            - bits_slope * weighted_mean("bits")
        ).alias("common_level"),
    )
    task_intercepts = moments.join(fold_coefficients, "fold").withColumn(
        "task_level", F.col("y") - _linear_term()
    )
    return fold_coefficients, task_intercepts.select("fold", "score_type", "task_level")


def _linear_term() -> Column:
    return F.col("per_size") * F.col("size") + F.col("per_bits") * F.col("bits")
