"""Helpers for safely referencing columns whose names come from input files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a name to a Column, treating dots and backticks literally. Columns pass through."""
    if isinstance(value, str):
        return F.col("`" + value.replace("`", "``") + "`")
    return value
