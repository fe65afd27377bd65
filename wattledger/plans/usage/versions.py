"""Deduplication of usage records, which may be resent as is or restated (later ``exported_at``)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.dates import month_start, valid_day, valid_timestamp
from wattledger.functions.measures import total
from wattledger.operators.ranking import first_per_group
from wattledger.operators.spread import hot_keys

VERSION_KEY = ("usage_id", "exported_at")

# A window buffers all rows for one id. Keep that buffer small relative to the task's sort.
_ROWS_PER_WINDOW = 50_000
# Above this many rows per id, pre-shuffle deduplication outweighs the cost of a separate count.
_DUPLICATE_RATIO_THRESHOLD = 1.5


def with_calendar(usage: DataFrame) -> DataFrame:
    """Add ``day`` and ``month`` columns, which are null unless ``usage_date`` is valid."""
    return usage.withColumn("day", valid_day("usage_date")).withColumn(
        "month", month_start("day")
    )


def with_parsed_date(usage: DataFrame) -> DataFrame:
    """Replace the ``usage_date`` string column with a ``date`` timestamp column."""
    return usage.withColumnRenamed("usage_date", "date").withColumn(
        "date", valid_timestamp("date")
    )


def filter_valid_dates(usage: DataFrame) -> DataFrame:
    """Return rows with a valid date, adding ``day`` and ``month`` columns."""
    return with_calendar(usage).where(F.col("day").isNotNull())


def get_current_versions(usage: DataFrame) -> DataFrame:
    """Return the most recently exported row for each ``usage_id``."""
    return first_per_group(usage, ["usage_id"], [F.desc("exported_at")])


def get_current_versions_with_calendar(usage: DataFrame) -> DataFrame:
    """Return current versions with ``day`` and ``month``, parsed first to reduce shuffle size."""
    return get_current_versions(with_calendar(usage))


def summarize_versions(usage: DataFrame) -> DataFrame:
    """Return current versions with row counts, version counts and the first ``requests`` value.

    Rows with a null id are dropped. The ids are scanned once, eagerly, to measure duplication.
    """
    usage = usage.where(F.col("usage_id").isNotNull())
    n_rows, n_ids, hot_ids = usage.agg(
        F.count("*"),
        F.approx_count_distinct("usage_id"),
        hot_keys(usage, "usage_id", _ROWS_PER_WINDOW),
    ).first()
    if n_rows > _DUPLICATE_RATIO_THRESHOLD * n_ids:
        return _summarize_with_preaggregation(usage)
    if not hot_ids:
        return _summarize_in_one_shuffle(usage)
    is_hot = F.col("usage_id").isin(hot_ids)
    non_hot_summary = _summarize_in_one_shuffle(usage.where(~is_hot))
    return non_hot_summary.unionByName(
        _summarize_with_preaggregation(usage.where(is_hot))
    )


def _summarize_in_one_shuffle(usage: DataFrame) -> DataFrame:
    """Compute version statistics and select current versions using one shuffle and sort."""
    latest_first_window = Window.partitionBy("usage_id").orderBy(F.desc("exported_at"))
    unbounded_window = latest_first_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    versions = F.collect_set(F.struct("exported_at", "requests")).over(unbounded_window)
    version_stats = {
        "n_rows": F.count("*").over(unbounded_window),
        "n_versions": F.size(versions).cast("long"),
        "first_requests": F.min_by("requests", "exported_at").over(unbounded_window),
    }
    # Repartition explicitly, or Spark would build the struct first and shuffle it with every row.
    return get_current_versions(
        usage.repartition("usage_id").withColumns(version_stats)
    )


def _summarize_with_preaggregation(usage: DataFrame) -> DataFrame:
    """Summarize versions with map-side pre-aggregation, at the cost of two extra small shuffles."""
    version_stats = (
        usage.groupBy(*VERSION_KEY, "requests")
        .count()
        .groupBy("usage_id")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_versions"),
            F.min_by("requests", "exported_at").alias("first_requests"),
        )
    )
    return get_current_versions(usage).join(version_stats, "usage_id")


def compute_export_lag(usage: DataFrame) -> DataFrame:
    """Summarize the lag in days from usage date to first export, by month and site."""
    lag = F.col("lag")
    # Lags are whole days, so a small histogram gives exact percentiles without a full sort.
    histogram = (
        first_per_group(with_calendar(usage), ["usage_id"], ["exported_at"])
        .where(F.col("day").isNotNull())
        .groupBy(
            "month",
            "site",
            F.datediff(F.col("exported_at").cast("date"), "day").alias("lag"),
        )
        .count()
    )
    group_window = Window.partitionBy("month", "site")
    n_cumulative, n_total = (
        F.sum("count").over(window)
        for window in (group_window.orderBy(lag), group_window)
    )
    cumulative_histogram = histogram.withColumns(
        {"n_through": n_cumulative, "n_total": n_total}
    )
    percentiles = (
        F.min(F.when(100 * F.col("n_through") >= p * F.col("n_total"), lag)).alias(
            f"p{p}_lag"
        )
        for p in (50, 99)
    )
    return cumulative_histogram.groupBy("month", "site").agg(
        F.sum("count").alias("n_records"),
        total(F.when(lag > 1, F.col("count"))).alias("n_late"),
        total(F.when(lag < 0, F.col("count"))).alias("n_early"),
        *percentiles,
        F.max(lag).alias("max_lag"),
    )
