"""Predict a task from a model name using character n-gram naive Bayes trained on model cards.

Aliases often concatenate words, so the features are n-grams of the text with separators removed
rather than word tokens. The trained model is a DataFrame applied with a join, so its vocabulary
does not need to fit in the memory of a single process.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.identifiers import model_name_of
from wattledger.functions.text import shingles, squeeze
from wattledger.operators.joins import lookup_join
from wattledger.operators.ranking import first_per_group
from wattledger.scratch import materialize

_NGRAM_SIZES = (4, 6)


def classify_aliases(
    aliases: DataFrame, cards: DataFrame, smoothing: float = 0.5
) -> DataFrame:
    """Add ``predicted_task`` to a DataFrame with one row per ``model``.

    An alias that shares no n-gram with any card falls back to the most frequent task.
    """
    labelled = cards.where(F.col("task").isNotNull())
    task_counts = materialize(
        labelled.groupBy("task").agg(F.count("*").alias("n_cards"))
    )
    by_frequency = F.struct(-F.col("n_cards"), "task")
    n_labelled, most_frequent_task = task_counts.agg(
        F.sum("n_cards"), F.min(by_frequency)["task"]
    ).first()

    # Each n-gram's task distribution is smoothed towards the prior. Omitting the factor common to
    # all tasks gives unseen (n-gram, task) pairs zero weight, so the table stays sparse.
    prior = F.col("n_cards") / F.lit(n_labelled)
    weight = F.log1p(F.col("count") / smoothing / prior)
    name = F.coalesce(model_name_of("model"), "model")
    ngram_counts = (
        labelled.select("task", _explode_ngrams(name)).groupBy("gram", "task").count()
    )
    weights = lookup_join(ngram_counts, task_counts, "task").withColumn(
        "weight", weight
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    task_scores = (
        aliases.select("model", _explode_ngrams(F.col("model")))
        .join(weights, "gram")
        .groupBy("model", "task", "n_cards")
        .agg(F.round(F.log(prior) + F.sum("weight"), 8).alias("evidence"))
    )
    predictions = first_per_group(task_scores, ["model"], [F.desc("evidence"), "task"])
    return aliases.join(
        predictions.select("model", F.col("task").alias("predicted_task")),
        "model",
        "left",
    ).withColumn(
        "predicted_task", F.coalesce("predicted_task", F.lit(most_frequent_task))
    )


def _explode_ngrams(text: Column) -> Column:
    ngrams = F.concat(*(shingles(squeeze(text), size) for size in _NGRAM_SIZES))
    return F.explode(ngrams).alias("gram")
