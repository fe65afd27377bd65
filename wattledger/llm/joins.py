"""Helpers for joins where both sides grow with the corpus."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.operators.joins import null_safe_join, checkpoint_and_check_broadcast

MAX_HOT_KEYS = 2000
ROWS_PER_SALT = 256
MAX_SALTS = 4096


def prepare_join_side(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame for a join on non-skewed keys, and broadcast it if small enough."""
    df, can_broadcast = checkpoint_and_check_broadcast(df)
    return F.broadcast(df) if can_broadcast else df


def salt_hot_keys(
    skewed_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_source: Column
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` column to both sides, so that joining on the keys and the salt avoids skew.

    Rows of ``skewed_df`` with a hot key, including null, are distributed across salts by
    ``salt_source``, and only the matching rows of ``lookup_df`` are replicated. Salting is limited
    to the ``MAX_HOT_KEYS`` most frequent keys; any key beyond that limit accounts for at most
    ``1 / MAX_HOT_KEYS`` of the rows. ``skewed_df`` is scanned twice.
    """
    frequent_keys = (
        skewed_df.groupBy(*keys).count().where(F.col("count") > ROWS_PER_SALT)
    )
    required_salts = F.least(F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(MAX_SALTS))
    hot_keys = F.broadcast(
        frequent_keys.orderBy(F.desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, required_salts.alias("salt"))
    )
    n_salts = F.coalesce("salt", F.lit(1))
    return (
        null_safe_join(skewed_df, hot_keys, keys, "left").withColumn(
            "salt", F.pmod(salt_source, n_salts)
        ),
        null_safe_join(lookup_df, hot_keys, keys, "left").withColumn(
            "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        ),
    )


def left_join_skewed(
    skewed_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_source: Column
) -> DataFrame:
    """Left-join a lookup table with unique keys, using a broadcast if small enough or salting."""
    lookup_df, can_broadcast = checkpoint_and_check_broadcast(lookup_df)
    if can_broadcast:
        return skewed_df.join(F.broadcast(lookup_df), list(keys), "left")
    skewed_df, lookup_df = salt_hot_keys(skewed_df, lookup_df, keys, salt_source)
    return skewed_df.join(lookup_df, [*keys, "salt"], "left").drop("salt")
