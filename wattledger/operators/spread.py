"""Learning how a table's rows lie along a key, in one pass over that column, to plan a shuffle."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

KEY_SLICES = 1024
_MAX_TRACKED_KEYS = 20_000


class KeyDistribution(NamedTuple):
    """The number of rows with a key, the keys that cut them into equal slices, and the hot keys.

    The cuts run from the least key to the greatest. Only an integer key has any.
    """

    n_rows: int
    cuts: list[int]
    hot_keys: list

    def bounds(self, n_ranges: int) -> list[int]:
        """The keys that part the rows into about ``n_ranges`` even ranges, not counting hot keys.

        A range is a whole number of slices, rounded down. With too few slices there are no bounds.
        """
        starts = [cut for cut in self.cuts[:-1] if cut not in self.hot_keys]
        step = len(starts) // n_ranges
        return starts[step::step] if step else []


def compute_key_distribution(
    df: DataFrame, key: str, rows_per_task: int
) -> KeyDistribution:
    """Measure a table's key, now."""
    cuts = F.lit(None)
    if isinstance(df.select(key).schema[0].dataType, IntegralType):
        # As SQL text the shares reach the JVM in one call, and not in one each.
        shares = ", ".join(f"{step / KEY_SLICES}D" for step in range(KEY_SLICES + 1))
        cuts = F.percentile_approx(key, F.expr(f"array({shares})"))
    hot = hot_keys(df, key, rows_per_task)
    found = df.agg(
        F.count(key).alias("n_rows"), cuts.alias("cuts"), hot.alias("hot")
    ).first()
    return KeyDistribution(found.n_rows, found.cuts or [], found.hot)


def hot_keys(df: DataFrame, key: str, rows_per_task: int) -> Column:
    """Aggregate: the keys that fill over half a task, or half of one core's share of the rows.

    They come from a sketch of fixed size, which may miss a key with under 0.01% of the rows.
    """
    per_core = F.count("*") / df.sparkSession.sparkContext.defaultParallelism
    limit = F.least(per_core, F.lit(rows_per_task)) / 2
    tracked = F.lit(_MAX_TRACKED_KEYS)
    frequent = F.call_function("approx_top_k", F.col(key), tracked, tracked)
    return F.filter(
        frequent, lambda one: one["item"].isNotNull() & (one["count"] > limit)
    )["item"]
