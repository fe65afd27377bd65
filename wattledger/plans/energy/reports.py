"""Energy reports by deployment, task, team and user. All take usage with energy estimates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.measures import non_negative, total
from wattledger.operators.ranking import top_n_per_group
from wattledger.plans.energy.pricing import energy_totals
from wattledger.scratch import materialize

# Tasks pivoted into their own columns in team statements, keyed by column prefix.
STATEMENT_TASKS = {
    "text_generation": "Text_Generation",
    "reasoning": "Reasoning",
    "speech": "Automatic_Speech_Recognition",
    "similarity": "Sentence_Similarity",
}


def summarize_daily_energy(usage_with_energy: DataFrame) -> DataFrame:
    """Aggregate requests and energy by day and model alias."""
    daily = usage_with_energy.groupBy("day", "model", "aie_name", "rate").agg(
        *energy_totals()
    )
    return daily.select("day", "model", "aie_name", "n_rows", "requests", "rate", "wh")


def rollup(usage_with_energy: DataFrame) -> DataFrame:
    """Roll up totals by month, task and model. ``level`` is the row's number of grouping keys.

    A distinct count in a rollup would shuffle every row once per level. Instead, each user's first
    row within each level's group is flagged, and the flags are summed like any other measure.
    """
    keys = ("month", "task", "aie_name")
    # Pre-aggregation leaves few rows even for the busiest user, so the window is safe from skew.
    by_user = usage_with_energy.groupBy(*keys, "user_id").agg(*energy_totals())
    user_window = Window.partitionBy("user_id").orderBy(*keys)
    is_first = [F.lag("user_id").over(user_window).isNull()]
    for key in keys:
        is_first.append(
            is_first[-1] | ~F.lag(key).over(user_window).eqNullSafe(F.col(key))
        )
    flags = {
        f"users_{n}": first & F.col("user_id").isNotNull()
        for n, first in enumerate(is_first)
    }

    sum_exprs = [F.sum(name).alias(name) for name in ("n_rows", "requests", "wh")]
    level = len(keys) - F.bit_count(F.grouping_id())
    return (
        by_user.withColumns(flags)
        .groupBy(*keys)
        .agg(*sum_exprs, *(F.count_if(flag).alias(flag) for flag in flags))
        .rollup(*keys)
        .agg(
            level.alias("level"),
            F.array(*map(F.sum, flags))[level].alias("n_users"),
            *sum_exprs,
        )
        .select("level", *keys, "n_rows", "n_users", "requests", "wh")
    )


def build_team_statements(usage_with_energy: DataFrame) -> DataFrame:
    """Aggregate energy by month and team, pivoting ``STATEMENT_TASKS`` into columns."""
    task, wh = F.col("task"), F.col("wh")
    is_other = task.isNull() | ~task.isin(*STATEMENT_TASKS.values())
    unscored_requests = F.when(F.col("rate").isNull(), non_negative("requests"))
    return (
        usage_with_energy.where(F.col("month").isNotNull())
        .groupBy("month", "team")
        .agg(
            *(
                total(F.when(task == task_name, wh)).alias(f"{prefix}_wh")
                for prefix, task_name in STATEMENT_TASKS.items()
            ),
            total(F.when(is_other, wh)).alias("other_wh"),
            total(wh).alias("total_wh"),
            total(unscored_requests).alias("unscored_requests"),
        )
    )


def compute_energy_quantiles(
    usage_with_energy: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Compute approximate quantiles and the maximum of energy per row, by month and task.

    The quantiles use mergeable sketches with a relative rank error of at most ``1 / accuracy``.
    """
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx("wh", [pct / 100 for pct in percentiles], accuracy)
    return (
        usage_with_energy.where(F.col("day").isNotNull() & F.col("wh").isNotNull())
        .groupBy("month", "task")
        .agg(
            F.count("*").alias("n_rows"),
            F.max("wh").alias("max_wh"),
            *(quantiles[i].alias(f"p{pct}_wh") for i, pct in enumerate(percentiles)),
        )
    )


def get_top_users(usage_with_energy: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` users by energy per month and team, with their share of its total."""
    group_keys = ["month", "team"]
    by_user = materialize(
        usage_with_energy.dropna(subset=[*group_keys, "user_id"])
        .where(F.col("wh") > 0)
        .groupBy(*group_keys, "user_id")
        .agg(F.sum("requests").alias("requests"), F.sum("wh").alias("wh"))
    )
    # Use an aggregation because a window would put all of a team's rows in one partition.
    team_totals = by_user.groupBy(*group_keys).agg(F.sum("wh").alias("team_wh"))
    team_share = (F.col("wh") / F.col("team_wh")).alias("team_share")
    # Compare about 11 significant digits so floating-point summation order cannot break ties.
    order_by = [F.rint(F.log("wh") * 1e11).desc(), "user_id"]
    return (
        top_n_per_group(by_user, group_keys, order_by, n)
        .join(team_totals, group_keys)
        .select(*group_keys, "place", "user_id", "requests", "wh", team_share)
    )
