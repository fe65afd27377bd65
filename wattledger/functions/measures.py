"""Numeric validation and aggregation expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName, column


def is_positive(value: ColumnOrName) -> Column:
    """Check whether a value is finite and positive, as required for scores and model sizes."""
    value = column(value)
    # Spark sorts NaN above infinity, so one comparison excludes both.
    return (value > 0) & (value < math.inf)


def non_negative(value: ColumnOrName) -> Column:
    """Replace negative and non-finite values with null. Used for counts and meter readings."""
    value = column(value)
    return F.when((value >= 0) & (value < math.inf), value)


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with zero."""
    return F.coalesce(column(value), F.lit(0))


def total(value: ColumnOrName) -> Column:
    """Aggregate function: return the sum, or zero if there are no non-null values."""
    return zero_if_null(F.sum(column(value)))


def watt_hours(requests: ColumnOrName, rate: ColumnOrName) -> Column:
    """Compute energy in Wh from a request count and a benchmark rate in Wh per 1,000 requests."""
    return column(requests) * column(rate) / 1000


def varies_beyond_tolerance(value: ColumnOrName, tolerance: float = 0.0) -> Column:
    """Aggregate function: check whether ``max - min > tolerance * max`` for non-negative values."""
    value = column(value)
    return F.max(value) - F.min(value) > tolerance * F.max(value)


def linear_fit(y: ColumnOrName, x: ColumnOrName, is_defined: Column) -> Column:
    """Aggregate function: fit a least-squares linear regression.

    Returns a struct of ``slope``, ``intercept`` and ``r_squared`` if ``is_defined``, else null.
    """
    y, x = column(y), column(x)
    regression = F.struct(
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r_squared"),
    )
    return F.when(is_defined, regression)
