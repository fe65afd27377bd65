"""Skew-resistant joins between a large table and a smaller one."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from wattledger.functions.columns import ColumnOrName, column
from wattledger.functions.measures import zero_if_null, total
from wattledger.scratch import materialize

BROADCAST_LIMIT_CONFIG_KEY = "spark.wattledger.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 2**20
SALT_BUCKETS = 16


def fits_broadcast(df: DataFrame) -> Column:
    """Build an aggregate that checks the summed value sizes against the broadcast limit."""
    row_bytes = F.lit(8 * (len(df.columns) + 1)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += zero_if_null(F.octet_length(column(field.name)))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            row_bytes += zero_if_null(F.octet_length(column(field.name).cast("string")))
    limit = df.sparkSession.conf.get(
        BROADCAST_LIMIT_CONFIG_KEY, str(DEFAULT_BROADCAST_LIMIT)
    )
    return total(row_bytes) <= int(limit)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast. Triggers a Spark job."""
    return df.agg(fits_broadcast(df)).first()[0]


def checkpoint_and_check_broadcast(df: DataFrame) -> tuple[DataFrame, bool]:
    """Checkpoint ``df`` and check in the same pass whether it is small enough to broadcast."""
    observation = Observation()
    result = materialize(df.observe(observation, fits_broadcast(df).alias("is_small")))
    return result, observation.get["is_small"]


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "left",
    small: bool | None = None,
    salt: ColumnOrName | None = None,
) -> DataFrame:
    """Join a large fact table to a smaller lookup table (inner, left, semi or anti).

    A small lookup is broadcast. Its size is measured unless the caller already knows a bound and
    passes ``small``. A large lookup uses a salted shuffle join that spreads each key's rows over
    several buckets; adaptive execution splits any partitions that are still too large.

    ``salt`` names a narrow column that varies within a join key, such as a row id. The default is
    the partition id, which spreads even duplicate rows and reads no column, but blocks predicate
    pushdown for downstream filters.
    """
    if small is None:
        small = is_broadcastable(lookup)
    if not isinstance(on, Column):
        on = [on] if isinstance(on, str) else list(on)
    if small:
        return facts.join(F.broadcast(lookup), on, how)

    # Neither salt is random, so a retried task sends its rows to the same partitions.
    salt_source = F.spark_partition_id() if salt is None else F.hash(column(salt))
    salted = facts.withColumn("_salt", F.pmod(salt_source, F.lit(SALT_BUCKETS)))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
    )
    on = (
        on & (salted["_salt"] == replicated["_salt"])
        if isinstance(on, Column)
        else [*on, "_salt"]
    )
    return salted.join(replicated, on, how).drop("_salt")


def enrich(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    match_nulls: bool = True,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Left-join on one key, keeping every column from both sides.

    Each left row appears once per match, or once with nulls if unmatched. ``match_nulls`` makes the
    join null-safe. Column names present on both sides get the ``suffixes``. If two names differ only
    in case, which Spark and Parquet cannot distinguish, only the right one is suffixed.
    """
    left_suffix, right_suffix = suffixes
    left_names_lower = {name.lower() for name in left.columns}
    left_renames = {
        name: name + left_suffix for name in left.columns if name in right.columns
    }
    right_renames = {
        name: name + right_suffix
        for name in right.columns
        if name.lower() in left_names_lower
    }
    left_key = column(left_renames.get(left_on, left_on))
    right_key = column(right_renames.get(right_on, right_on))
    return lookup_join(
        left.withColumnsRenamed(left_renames),
        right.withColumnsRenamed(right_renames),
        left_key.eqNullSafe(right_key) if match_nulls else left_key == right_key,
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys using null-safe equality (inner, left, semi or anti)."""
    right_renames = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in right_renames.items()
    ]
    return left.join(right.withColumnsRenamed(right_renames), conditions, how).drop(
        *right_renames.values()
    )
