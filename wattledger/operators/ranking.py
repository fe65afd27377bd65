"""Ranking and cumulative aggregates that scale to large or skewed groups.

A standard window sorts each group in a single task. These operators either filter rows before the
shuffle, or range-partition the groups so that they are sorted in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName
from wattledger.functions.measures import zero_if_null
from wattledger.scratch import materialize


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    For ``n`` up to 1,000 Spark also applies the limit in every map task, so a skewed group
    contributes only ``n`` rows per task to the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group, with all of its columns."""
    return top_n_per_group(df, keys, order, 1, "_place").drop("_place")


def running_min(
    df: DataFrame,
    keys: Sequence[str],
    order: ColumnOrName,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the running minimum of ``value_col`` within each group. Keys must not be null."""
    partitions = _RangePartitionedGroups(df, keys, order)
    preceding_min_df = partitions.summarise(F.min(value_col).alias("_least")).select(
        *partitions.keys, F.min("_least").over(partitions.earlier).alias("_carried")
    )
    cumulative_min = F.least(F.min(value_col).over(partitions.so_far), "_carried")
    return partitions.attach(preceding_min_df).select(
        *df.columns, cumulative_min.alias(output_col)
    )


def compute_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return cumulative counts per group and distinct value, for exact ranks and quantiles.

    ``n_below`` counts the group's rows with a smaller value, and ``n_through`` those with a smaller
    or equal value. ``n_total`` is the group's size and ``lowest`` its minimum value. Keys must not
    be null.
    """
    partitions = _RangePartitionedGroups(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("_n")), keys, value_col
    )
    partition_stats = partitions.summarise(
        F.sum("_n").alias("_n"), F.min(value_col).alias("lowest")
    ).select(
        *partitions.keys,
        zero_if_null(F.sum("_n").over(partitions.earlier)).alias("_carried"),
        F.sum("_n").over(partitions.whole_group).alias("n_total"),
        F.min("lowest").over(partitions.whole_group).alias("lowest"),
    )
    return (
        partitions.attach(partition_stats)
        .withColumn(
            "n_through", F.col("_carried") + F.sum("_n").over(partitions.so_far)
        )
        .withColumn("n_below", F.col("n_through") - F.col("_n"))
        .select(*keys, value_col, "n_below", "n_through", "n_total", "lowest")
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's exact ``median``, averaging the two middle values for even counts."""
    midpoint = F.col("n_total") / 2
    spans_midpoint = (F.col("n_below") <= midpoint) & (F.col("n_through") >= midpoint)
    middle_values = compute_distribution(df, keys, value_col).where(spans_midpoint)
    return middle_values.groupBy(*keys).agg(F.avg(value_col).alias("median"))


class _RangePartitionedGroups:
    """Ordered groups, split into range partitions of roughly equal size.

    A running aggregate combines the window within the row's own partition (``so_far``) with the
    aggregates of the group's preceding partitions (``earlier``). Each group has at most one such
    aggregate row per shuffle partition.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: ColumnOrName) -> None:
        # Range boundaries are sampled, so checkpoint to keep each row's partition ID stable.
        partitioned_df = df.repartitionByRange(*keys, order)
        self._rows = materialize(
            partitioned_df.withColumn("_slice", F.spark_partition_id())
        )
        self.keys = [*keys, "_slice"]
        self.so_far = Window.partitionBy(*self.keys).orderBy(order)
        group_window = Window.partitionBy(*keys).orderBy("_slice")
        self.earlier = group_window.rowsBetween(Window.unboundedPreceding, -1)
        self.whole_group = group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def summarise(self, *aggregates: Column) -> DataFrame:
        return self._rows.groupBy(*self.keys).agg(*aggregates)

    def attach(self, partition_stats: DataFrame) -> DataFrame:
        return self._rows.join(partition_stats, self.keys)
