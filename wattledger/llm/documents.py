"""Shared operator helpers for word extraction, row keys and column pass-through."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName, column

# In Java regexes, ``\S`` matches anything except ASCII whitespace.
WORD_PATTERN = r"\S+"

ROW_KEY = ["id_hash", "text_hash"]


def empty_if_null(text: ColumnOrName) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(column(text).cast("string"), F.lit(""))


def extract_matches(text: ColumnOrName, pattern: str) -> Column:
    """Return all matches of a pattern in order, or an empty array for null text."""
    return F.regexp_extract_all(empty_if_null(text), F.lit(pattern), 0)


def row_key(*id_columns: ColumnOrName) -> dict[str, Column]:
    """Build the ``ROW_KEY`` columns used to join results back to their documents.

    The keys are never null and distinguish texts with the same id. Duplicate rows share a key.
    """
    return {
        "id_hash": F.xxhash64(*map(column, id_columns)),
        "text_hash": F.xxhash64(empty_if_null("text")),
    }


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for each element of any array function in the body.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def stash_columns(df: DataFrame, **inputs: ColumnOrName) -> DataFrame:
    """Give all columns of ``df`` temporary names to avoid collisions, and append ``inputs``."""
    stashed_names = [
        _stashed_column_name(position) for position in range(len(df.columns))
    ]
    return df.select("*", *map(column, inputs.values())).toDF(*stashed_names, *inputs)


def restore_columns(
    result: DataFrame, df: DataFrame, /, **outputs: ColumnOrName
) -> DataFrame:
    """Undo :func:`stash_columns`, returning the columns of ``df`` followed by ``outputs``.

    An output replaces an existing column with the same name (case-insensitive).
    """
    pending = {name: column(value).alias(name) for name, value in outputs.items()}
    selected = []
    for position, name in enumerate(df.columns):
        if name.lower() in pending:
            selected.append(pending.pop(name.lower()))
        elif name.lower() not in outputs:
            selected.append(F.col(_stashed_column_name(position)).alias(name))
    return result.select(*selected, *pending.values())


def _stashed_column_name(position: int) -> str:
    return f"_aside_{position}"
