"""Helpers for unioning DataFrames and splitting columns."""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructType,
)

from wattledger.errors import InputError
from wattledger.functions.columns import ColumnOrName, column


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).select(*null_columns).limit(0)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null.

    Mismatched numeric types are widened to bigint or double. Any other mismatch is cast to string.
    """
    dfs = list(dfs)
    if not dfs:
        raise InputError("there are no tables to stack")
    types_by_column = defaultdict(list)
    for df in dfs:
        for field in df.schema:
            types_by_column[field.name.lower()].append(field.dataType)
    common_types = {
        name: _resolve_common_type(types) for name, types in types_by_column.items()
    }
    aligned_dfs = (
        df.select(
            *(column(name).cast(common_types[name.lower()]) for name in df.columns)
        )
        for df in dfs
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), aligned_dfs)


def split_columns(
    df: DataFrame, source: ColumnOrName, separator: str, names: Sequence[str]
) -> DataFrame:
    """Split a string column into one new column per name.

    Missing parts are null. A value with more parts than names raises an error when the new
    columns are evaluated.
    """
    text = column(source)
    parts = F.split(text, re.escape(separator))
    error_message = F.concat(F.lit(f"more than {len(names)} parts in: "), text)
    valid_parts = F.when(
        F.size(parts) > len(names), F.raise_error(error_message)
    ).otherwise(parts)
    return df.withColumns(
        {name: F.get(valid_parts, index) for index, name in enumerate(names)}
    )


def _resolve_common_type(types: Sequence[DataType]) -> DataType:
    non_null_types = [dtype for dtype in types if not isinstance(dtype, NullType)] or [
        StringType()
    ]
    if all(dtype == non_null_types[0] for dtype in non_null_types):
        return non_null_types[0]
    if all(isinstance(dtype, IntegralType) for dtype in non_null_types):
        return LongType()
    if all(isinstance(dtype, NumericType) for dtype in non_null_types):
        return DoubleType()
    return StringType()
