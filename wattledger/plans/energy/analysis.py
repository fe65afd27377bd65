"""Analysis of energy estimates: coverage gaps, drivers of change and potential savings."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.dates import latest_date_as_of
from wattledger.functions.measures import non_negative, total, watt_hours
from wattledger.functions.text import ascii_lower
from wattledger.operators.ranking import exact_median, first_per_group, running_min
from wattledger.plans.aliases.rules import AliasRules
from wattledger.plans.benchmark.snapshot import (
    compute_model_rates,
    get_scores_with_model_size,
    list_snapshot_months,
    split_models,
    filter_valid_scores,
)
from wattledger.plans.energy.pricing import energy_totals
from wattledger.plans.usage.versions import (
    get_current_versions,
    get_current_versions_with_calendar,
)
from wattledger.scratch import materialize


def impute_missing_energy(
    usage_with_energy: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Estimate monthly energy, imputing missing rates with the task's median score.

    Results are grouped by ``basis``, the source of the rate: ``model``, ``task`` or ``none``.
    """
    task_medians = exact_median(filter_valid_scores(snapshot), ["score_type"], "score")
    basis = (
        F.when(F.col("rate").isNotNull(), "model")
        .when(F.col("median").isNotNull(), "task")
        .otherwise("none")
    )
    return (
        usage_with_energy.groupBy("month", "task", "rate")
        .agg(*energy_totals())
        .join(task_medians, ascii_lower("task") == F.col("score_type"), "left")
        .groupBy("month", basis.alias("basis"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("requests").alias("requests"),
            F.sum(watt_hours("requests", F.coalesce("rate", "median"))).alias("wh"),
        )
    )


def prioritize_unscored_models(
    usage_with_energy: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Estimate energy for deployed models without a rate, using their tasks' median scores.

    ``share`` is the model's fraction of that energy. A higher share means a higher priority for
    benchmarking.
    """
    task_medians = exact_median(filter_valid_scores(snapshot), ["score_type"], "score")
    unscored = materialize(
        usage_with_energy.where(F.col("aie_name").isNotNull() & F.col("rate").isNull())
        .groupBy("aie_name", "task")
        .agg(*energy_totals())
        .join(task_medians, ascii_lower("task") == F.col("score_type"), "left")
        .groupBy("aie_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("requests").alias("requests"),
            F.sum(watt_hours("requests", "median")).alias("provisional_wh"),
        )
    )
    total_unscored_wh = unscored.agg(F.sum("provisional_wh")).scalar()
    return unscored.withColumn(
        "share", F.try_divide("provisional_wh", total_unscored_wh)
    )


def compute_restatement_effects(versions_with_energy: DataFrame) -> DataFrame:
    """Compare monthly record counts and energy as first reported and after restatements."""

    def build_version_struct(
        agg_func: Callable[[str, str], Column], is_first: bool
    ) -> Column:
        fields = (agg_func(name, "exported_at").alias(name) for name in ("month", "wh"))
        return F.struct(F.lit(is_first).alias("is_first"), *fields)

    is_first, wh = F.col("is_first"), F.col("wh")
    return (
        versions_with_energy.groupBy("usage_id")
        .agg(
            F.array(
                build_version_struct(F.min_by, True),
                build_version_struct(F.max_by, False),
            ).alias("versions")
        )
        .select(F.inline("versions"))
        .groupBy("month")
        .agg(
            F.count_if(is_first).alias("first_records"),
            F.count_if(~is_first).alias("current_records"),
            total(F.when(is_first, wh)).alias("first_wh"),
            total(F.when(~is_first, wh)).alias("current_wh"),
        )
        .withColumn("revision_factor", F.try_divide("current_wh", "first_wh"))
    )


def decompose_energy_change(
    usage: DataFrame, scores: DataFrame, rules: AliasRules
) -> DataFrame:
    """Decompose the month-over-month energy change into volume, model mix and score factors.

    The product of the factors is the ratio of current to previous month's energy. Only models with
    a rate in both months are included, so a newly benchmarked model does not look like growth.
    """
    monthly_requests = (
        rules.resolve(
            get_current_versions_with_calendar(usage).select(
                "month", "model", "requests"
            )
        )
        .groupBy("month", "aie_name")
        .agg(total(non_negative("requests")).alias("n"))
    )
    # Emit each row twice: once for its own month and once as the next month's baseline.
    comparison = monthly_requests.withColumn("ahead", F.explode(F.lit([0, 1]))).select(
        "aie_name",
        F.add_months("month", F.col("ahead")).alias("month"),
        F.when(F.col("ahead") == 0, F.col("n")).alias("now"),
        F.when(F.col("ahead") == 1, F.col("n")).alias("before"),
    )
    snapshot_months = list_snapshot_months(scores)
    rates = compute_model_rates(split_models(scores), rules, "snapshot_month")
    for rate_col, month in (
        ("new_rate", F.col("month")),
        ("old_rate", F.add_months("month", -1)),
    ):
        comparison = comparison.withColumn(
            "snapshot_month", latest_date_as_of(month, snapshot_months)
        ).join(
            rates.withColumnRenamed("rate", rate_col), ["snapshot_month", "aie_name"]
        )

    volume_factor = F.col("requests") / F.col("previous_requests")
    return (
        comparison.groupBy("month")
        .agg(
            total("now").alias("requests"),
            total("before").alias("previous_requests"),
            total(watt_hours("now", "new_rate")).alias("wh"),
            total(watt_hours("before", "old_rate")).alias("previous_wh"),
            total(watt_hours("now", "old_rate")).alias("wh_at_old_rates"),
        )
        .where((F.col("requests") > 0) & (F.col("previous_requests") > 0))
        .withColumns(
            {
                "volume_factor": volume_factor,
                "mix_factor": F.try_divide("wh_at_old_rates", "previous_wh")
                / volume_factor,
                "score_factor": F.try_divide("wh", "wh_at_old_rates"),
            }
        )
        .drop("wh_at_old_rates")
    )


def find_greener_models(
    usage: DataFrame, snapshot: DataFrame, model_cards: DataFrame, rules: AliasRules
) -> DataFrame:
    """For each model and task in use, find the task's most efficient model of equal or larger size.

    A running minimum in descending size order covers every size in one pass, which avoids a
    pairwise self-join.
    """
    keys = ["aie_name", "score_type"]
    scores_with_size = get_scores_with_model_size(snapshot, model_cards)
    best_by_size = scores_with_size.groupBy("score_type", "params_b").agg(
        F.min(F.struct("score", "model")).alias("entry")
    )
    frontier = running_min(
        best_by_size, ["score_type"], F.desc("params_b"), "entry", "best"
    )
    deployed_scores = rules.deployed(scores_with_size).withColumnRenamed(
        "model_name", "aie_name"
    )
    current_models = first_per_group(deployed_scores, keys, ["score", "model"])
    request_totals = (
        rules.resolve(get_current_versions(usage).select("model", "task", "requests"))
        .groupBy("aie_name", ascii_lower("task").alias("score_type"))
        .agg(total(non_negative("requests")).alias("requests"))
    )
    is_greener = F.col("best.score") < F.col("score")
    return (
        request_totals.join(current_models, keys)
        .join(frontier, ["score_type", "params_b"])
        .select(
            *keys,
            "requests",
            F.col("model").alias("current_model"),
            F.when(is_greener, F.col("best.model")).alias("greener_model"),
            watt_hours("requests", "score").alias("current_wh"),
            watt_hours("requests", F.col("best.score")).alias("greener_wh"),
        )
    )
