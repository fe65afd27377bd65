"""Draft rules for unmapped aliases, using the curated rules as training data.

The curated rules provide stop words that do not identify a model (``prod``, ``64k``), labelled
matches for ranking similar names, and the canonical formats of URLs and task names.
"""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName, column
from wattledger.functions.identifiers import extract_model_id, model_name_of
from wattledger.functions.measures import is_positive
from wattledger.functions.text import ascii_lower, shingles, squeeze
from wattledger.operators.joins import lookup_join, checkpoint_and_check_broadcast
from wattledger.operators.matching import Shortlist, containment_join, minhash_join
from wattledger.operators.ranking import first_per_group
from wattledger.operators.reshape import union_by_name
from wattledger.plans.aliases.rules import AliasRules
from wattledger.plans.benchmark.lineage import inherit_scores
from wattledger.plans.benchmark.snapshot import (
    get_scores_with_model_size,
    filter_valid_scores,
)
from wattledger.scratch import materialize

logger = logging.getLogger(__name__)

_MIN_NAME_LENGTH = 5
_MIN_SIMILARITY = 0.6
_MIN_STOP_WORD_RULES = 3
_HOLDOUT_MODULUS = 5


def draft_rules(
    aliases: DataFrame, rules: AliasRules, snapshot: DataFrame, model_cards: DataFrame
) -> DataFrame:
    """Add a draft ``task`` and ``hf_url`` to a table with one row per unmapped ``model``.

    ``deployed_model`` is the predicted model for the alias, with a ``confidence`` from 0 to 1.
    The URL points to ``benchmark_model``, and ``basis`` records how it was chosen: ``benchmarked``
    for the deployed model itself, ``ancestor`` for its nearest scored ancestor, ``peer`` for a
    scored model of the same task and size class, ``unscored`` if no proxy exists, or ``no_match``.
    """
    matches = match_aliases(aliases, rules, _build_catalogue(snapshot, model_cards))
    deployed_model = F.col("deployed_model")
    ancestors = inherit_scores(model_cards, snapshot).select(
        F.col("model").alias("deployed_model"), F.col("source_model").alias("ancestor")
    )
    canonical_tasks = rules.table.groupBy(ascii_lower("task").alias("score_type")).agg(
        F.mode("task", deterministic=True).alias("curated_task")
    )
    basis = (
        F.when(deployed_model.isNull(), "no_match")
        .when(F.col("is_scored"), "benchmarked")
        .when(F.col("ancestor").isNotNull(), "ancestor")
        .when(F.col("peer").isNotNull(), "peer")
        .otherwise("unscored")
    )
    benchmark_model = F.coalesce(
        F.when(F.col("is_scored"), deployed_model), "ancestor", "peer"
    )
    url_prefix = F.nullif(F.regexp_extract("hf_url", r"^\w+://[^/]+/", 0), F.lit(""))
    base_url = rules.table.agg(F.mode(url_prefix, deterministic=True)).first()[0] or ""
    drafts = matches.join(ancestors, "deployed_model", "left")
    drafts = lookup_join(
        drafts, _select_peer_models(snapshot, model_cards), ["score_type", "size_class"]
    )
    drafts = rules.join(drafts, canonical_tasks, "score_type")
    return aliases.join(drafts, "model", "left").select(
        *aliases.columns,
        F.coalesce("curated_task", "task").alias("task"),
        F.concat(F.lit(base_url), F.coalesce(benchmark_model, deployed_model)).alias(
            "hf_url"
        ),
        deployed_model,
        benchmark_model.alias("benchmark_model"),
        basis.alias("basis"),
        "confidence",
    )


def match_aliases(
    aliases: DataFrame, rules: AliasRules, catalogue: DataFrame
) -> DataFrame:
    """Return the best catalogue match and its ``confidence`` for each alias with a candidate.

    Candidates are ranked by a logistic regression trained on the curated aliases. A fifth of those
    are held out from all training, and holdout accuracy is logged. A held-out alias with no
    candidates counts as incorrect.
    """
    target = extract_model_id(F.regexp_replace("hf_url", r"/*([?#].*)?$", ""))
    curated = rules.table.select("model", target.alias("target")).dropna()
    is_held_out = F.pmod(F.hash("model"), F.lit(_HOLDOUT_MODULUS)) == 0
    all_aliases = union_by_name([curated, aliases.select("model")])
    alias_texts = materialize(
        _remove_stop_words(all_aliases, find_stop_words(curated.where(~is_held_out)))
    )
    is_training = F.col("target").isNotNull() & ~is_held_out
    tie_break = F.struct((~F.col("is_scored")).alias("is_unscored"), "deployed_model")
    pairs = materialize(
        _with_features(
            generate_candidate_pairs(alias_texts, catalogue, tie_break, is_training)
        )
    )

    is_correct = F.col("deployed_model") == F.col("target")
    training_pairs = pairs.where(is_training)
    confidence = _fit_confidence(
        training_pairs.withColumn("label", is_correct.cast("double"))
    )
    predictions = pairs.withColumn("confidence", F.round(confidence, 6))
    best_matches = first_per_group(
        predictions, ["model"], [F.desc("confidence"), tie_break]
    )

    n_correct = best_matches.where(is_held_out & is_correct).count()
    logger.info(
        "Reproduced %d of %d held-out rules",
        n_correct,
        curated.where(is_held_out).count(),
    )
    return best_matches.where(F.col("target").isNull()).select(
        "model", *catalogue.columns, "confidence"
    )


def find_stop_words(curated: DataFrame) -> DataFrame:
    """Return each ``word`` that is common in curated aliases but rare in their ``target`` names."""
    is_extra = ~squeeze("target").contains(F.col("word"))
    return (
        curated.withColumn("word", F.explode(F.array_distinct(_alias_words())))
        .groupBy("word")
        .agg(
            F.count_if(is_extra).alias("n_extra"),
            F.count_if(~is_extra).alias("n_in_name"),
        )
        .where(F.col("n_extra") >= _MIN_STOP_WORD_RULES * (1 + F.col("n_in_name")))
        .select("word")
    )


def generate_candidate_pairs(
    alias_texts: DataFrame,
    catalogue: DataFrame,
    tie_break: ColumnOrName = "deployed_model",
    keep_ties: Column | bool = True,
) -> DataFrame:
    """Pair each alias's normalized ``text`` with model names by substring or MinHash matching.

    Models with identical features always get the same confidence, so only the first by
    ``tie_break`` can be selected. Unless ``keep_ties`` is true for an alias, the rest may be
    pruned, which limits its candidate count as the catalogue grows.
    """
    # Match model names with and without the company prefix, searching each distinct variant once.
    name_variants = F.array(
        squeeze("deployed_model"), squeeze(model_name_of("deployed_model"))
    )
    model_names = catalogue.withColumn(
        "spelling", F.explode(F.array_distinct(name_variants))
    )
    is_first = (
        F.row_number().over(Window.partitionBy("spelling").orderBy(tie_break)) == 1
    )
    model_names = materialize(
        model_names.where(F.col("spelling") != "").withColumn("is_first", is_first)
    )
    alias_texts = alias_texts.withColumn("keep_ties", F.lit(keep_ties))
    left = alias_texts.select(F.col("model").alias("id"), "text", "keep_ties")
    right = model_names.where("is_first").withColumns(
        dict.fromkeys(["id", "text"], F.col("spelling"))
    )
    features = _pair_features(F.col("left_text"), F.col("right_text"))
    shortlist = Shortlist(features, column(tie_break), F.col("keep_ties"))
    substring_matches = containment_join(left, right, _MIN_NAME_LENGTH)
    fuzzy_matches = minhash_join(
        left, right, _MIN_SIMILARITY, shortlist=shortlist
    ).drop("similarity")
    candidates = (
        substring_matches.union(fuzzy_matches).distinct().toDF("model", "spelling")
    )
    pairs = candidates.join(alias_texts, "model").join(model_names, "spelling")
    return pairs.where(F.col("keep_ties") | F.col("is_first")).drop(
        "keep_ties", "is_first"
    )


def _build_catalogue(snapshot: DataFrame, model_cards: DataFrame) -> DataFrame:
    """Return every model that has a model card or a valid score."""
    scored_models = (
        filter_valid_scores(snapshot)
        .groupBy("model")
        .agg(F.min("score_type").alias("scored_as"))
    )
    task = F.coalesce("task", "scored_as")
    return model_cards.join(scored_models, "model", "full").select(
        F.col("model").alias("deployed_model"),
        task.alias("task"),
        ascii_lower(task).alias("score_type"),
        _size_class().alias("size_class"),
        F.col("scored_as").isNotNull().alias("is_scored"),
    )


def _select_peer_models(snapshot: DataFrame, model_cards: DataFrame) -> DataFrame:
    """Select the model closest to the geometric mean score for each task and size class."""
    keys = ["score_type", "size_class"]
    scores = get_scores_with_model_size(snapshot, model_cards).withColumn(
        "size_class", _size_class()
    )
    mean_log_scores = materialize(
        scores.groupBy(*keys).agg(F.avg(F.log("score")).alias("typical"))
    )
    distance = F.round(F.abs(F.log("score") - F.col("typical")), 9)
    nearest = first_per_group(
        lookup_join(scores, mean_log_scores, keys), keys, [distance, "model"]
    )
    return materialize(nearest.select(*keys, F.col("model").alias("peer")))


def _size_class() -> Column:
    return F.when(is_positive("params_b"), F.round(F.log2("params_b")))


def _alias_words() -> Column:
    return F.regexp_extract_all(ascii_lower("model"), F.lit("[a-z0-9]+"), 0)


def _remove_stop_words(aliases: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Remove stop words and concatenate the rest into ``text``, dropping aliases left empty."""
    stop_words, can_broadcast = checkpoint_and_check_broadcast(stop_words)
    tokens = aliases.select("*", F.posexplode(_alias_words()).alias("position", "word"))
    ordered_tokens = F.sort_array(F.collect_list(F.struct("position", "word")))["word"]
    filtered_tokens = lookup_join(
        tokens, stop_words, "word", "left_anti", can_broadcast, salt="model"
    )
    return filtered_tokens.groupBy(*aliases.columns).agg(
        F.array_join(ordered_tokens, "").alias("text")
    )


def _pair_features(text: Column, model_name: Column) -> list[Column]:
    """Return the features not derived from shingle counts: substring and digit-prefix matches."""
    digits = (F.regexp_replace(value, "[a-z]+", "") for value in (text, model_name))
    return [text.contains(model_name), F.startswith(*digits)]


def _with_features(pairs: DataFrame) -> DataFrame:
    """Add ``evidence``, the feature array for each pair, with Jaccard similarity first."""
    text = F.col("text")
    model_name = F.col("spelling")
    alias_shingles = shingles(text, 3)
    model_shingles = shingles(model_name, 3)
    n_shared = F.size(F.array_intersect(alias_shingles, model_shingles))
    features = (
        F.col("similarity"),
        F.col("similarity") - F.max("similarity").over(Window.partitionBy("model")),
        n_shared / F.size(model_shingles),
        *_pair_features(text, model_name),
    )
    pairs = pairs.withColumn(
        "similarity", n_shared / F.size(F.array_union(alias_shingles, model_shingles))
    )
    return pairs.withColumn(
        "evidence", F.array(*(feature.cast("double") for feature in features))
    )


def _fit_confidence(training_pairs: DataFrame) -> Column:
    """Fit a match probability expression, falling back to similarity if a class is missing."""
    if training_pairs.select("label").distinct().count() < 2:
        return F.col("evidence")[0]
    features = training_pairs.withColumn("features", array_to_vector(F.col("evidence")))
    model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(features)
    terms = (
        float(weight) * F.col("evidence")[i]
        for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
