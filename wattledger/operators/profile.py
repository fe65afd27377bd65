"""Table profiling: shape, column statistics and type inference for string columns."""

from collections.abc import Collection, Sequence
from functools import reduce
from operator import or_
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.columns import column
from wattledger.functions.csv_text import (
    MISSING_TOKENS,
    try_cast_text,
    inferred_type,
    null_if_missing,
)
from wattledger.functions.measures import zero_if_null, total
from wattledger.scratch import materialize
from wattledger.session import settings, compute_task_count

CELLS_PER_TASK = 4_000_000

# Minimum size of a distinct value and its count in a compressed shuffle.
_MIN_VALUE_BYTES = 2
# Without the lock, concurrent calls would restore each other's overrides, not the session config.
_profile_lock = Lock()


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_columns``."""
    return df.agg(
        F.count("*").alias("n_rows"), F.lit(len(df.columns)).alias("n_columns")
    )


def list_columns(df: DataFrame) -> DataFrame:
    """Return each column's zero-based ``position`` and ``column_name`` without reading any data."""
    return df.sparkSession.range(1, numPartitions=1).select(
        _explode_column_names(df.columns)
    )


def profile(df: DataFrame) -> DataFrame:
    """Return the column list with the table's row and column counts on every row."""
    return shape(df).select(_explode_column_names(df.columns), "n_rows", "n_columns")


def build_profile_from_count(
    spark: SparkSession, names: Sequence[str], n_rows: int
) -> DataFrame:
    """Build the :func:`profile` output from column names and a precomputed row count."""
    return spark.range(1, numPartitions=1).select(
        _explode_column_names(names),
        F.lit(n_rows).cast("long").alias("n_rows"),
        F.lit(len(names)).alias("n_columns"),
    )


def check_any_row_matches(df: DataFrame, **conditions: Column) -> DataFrame:
    """Return one row with a non-null boolean per named condition: whether any row satisfies it.

    The conditions share one scan and are pushed down as a filter. Since duplicates cannot affect
    the result, Spark also eliminates any left join that the conditions do not need.
    """
    match_flags = (
        F.bool_or(condition).eqNullSafe(True).alias(name)
        for name, condition in conditions.items()
    )
    return df.where(reduce(or_, conditions.values())).agg(*match_flags)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null, distinct and top-value counts and max string length per column of a flat table.

    All columns share one scan. Values are counted in their native type, using one column per type,
    and map-side aggregation reduces a hot value to one row per task. Each task holds its distinct
    values in memory, so profiling runs eagerly, with the task count scaled to the table size.
    """
    columns_by_type = {
        dtype: f"slot_{index}" for index, (_, dtype) in enumerate(df.dtypes)
    }
    cells = [
        F.struct(
            F.lit(position).alias("position"),
            column(name).isNotNull().alias("filled"),
            *(
                (
                    column(name) if dtype == source_dtype else F.lit(None).cast(dtype)
                ).alias(value_column)
                for dtype, value_column in columns_by_type.items()
            ),
        )
        for position, (name, source_dtype) in enumerate(df.dtypes)
    ]
    unpivoted = df.select(F.inline(F.array(*cells)))
    length = (
        F.length(columns_by_type["string"])
        if "string" in columns_by_type
        else F.lit(None).cast("int")
    )
    summary = (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy("position")
        .agg(
            total("count").alias("n_rows"),
            total(F.when(~F.col("filled"), F.col("count"))).alias("n_null"),
            F.count_if("filled").alias("n_distinct"),
            F.max(F.when(F.col("filled"), F.col("count"))).alias("top_count"),
            F.max(length).alias("max_length"),
        )
    )
    # Spark sizes tasks by compressed bytes, which are a poor proxy for the number of values.
    n_tasks = compute_task_count(
        df.sparkSession, df.count() * len(df.columns), CELLS_PER_TASK
    )
    partition_config = {
        "spark.sql.files.minPartitionNum": n_tasks,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": n_tasks,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _MIN_VALUE_BYTES
        * CELLS_PER_TASK,
    }
    with _profile_lock, settings(df.sparkSession, partition_config):
        summary = materialize(summary)
    count_columns = ("n_rows", "n_null", "n_distinct", "top_count")
    return (
        list_columns(df)
        .join(summary, "position", "left")
        .withColumns({name: zero_if_null(name) for name in count_columns})
    )


def infer_types(
    df: DataFrame,
    keep_text: Collection[str] = (),
    null_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Replace missing-value tokens with null and cast each string column to its narrowest type.

    Inference scans all values in a single pass. Columns in ``keep_text`` are left unchanged.
    """
    excluded = {name.lower() for name in keep_text}
    names = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name.lower() not in excluded
    ]
    if not names:
        return df
    cleaned = df.withColumns(
        {name: null_if_missing(name, null_tokens) for name in names}
    )
    types = zip(names, cleaned.agg(*map(inferred_type, names)).first(), strict=True)
    return cleaned.withColumns(
        {name: try_cast_text(name, dtype) for name, dtype in types}
    )


def _explode_column_names(names: Sequence[str]) -> Column:
    return F.posexplode(F.lit(list(names)).cast("array<string>")).alias(
        "position", "column_name"
    )
