"""Expressions for parsing ``company/name`` model identifiers and model hub URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName, column
from wattledger.functions.text import last_segment


def has_multiple_slashes(model: ColumnOrName) -> Column:
    """Check whether an identifier has multiple slashes and so cannot be split; false for null."""
    return F.coalesce(column(model).rlike("/[^/]*/"), F.lit(False))


def company_of(model: ColumnOrName) -> Column:
    """Extract the text before the slash: the whole string if there is none, null if multiple."""
    return F.when(
        ~has_multiple_slashes(model), F.substring_index(column(model), "/", 1)
    )


def model_name_of(model: ColumnOrName) -> Column:
    """Extract the text after the slash, returning null unless there is exactly one slash."""
    return F.when(
        column(model).contains("/") & ~has_multiple_slashes(model), last_segment(model)
    )


def extract_model_id(url: ColumnOrName) -> Column:
    """Extract the trailing ``company/name`` from a hub URL."""
    return F.substring_index(column(url), "/", -2)


def url_matches_model(url: ColumnOrName, model: ColumnOrName) -> Column:
    """Check whether a hub URL ends with the full model identifier, including the company."""
    return column(url).endswith(F.concat(F.lit("/"), column(model)))
