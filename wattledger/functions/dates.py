"""Date and calendar month expressions, all independent of the session time zone."""

import re
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName, column

# Spark's casts also accept "2025", "2025-11" and padded text, so validate the format first.
_ISO_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"


def valid_timestamp(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional ``HH:mm:ss``, returning null for anything else."""
    text = column(text)
    return F.when(text.rlike(_ISO_PATTERN), text.try_cast("timestamp_ntz"))


def valid_day(text: ColumnOrName) -> Column:
    """Parse text as a date, accepting the same formats as :func:`valid_timestamp`."""
    text = column(text)
    return F.when(text.rlike(_ISO_PATTERN), text.try_cast("date"))


def parse_timestamp(text: ColumnOrName, formats: Sequence[str] = ()) -> Column:
    """Parse a timestamp, trying ISO and then each Spark datetime pattern in ``formats``.

    Returns null if none matches. Matching is strict: ``SSS`` requires exactly three digits, and
    ``'T'`` must be uppercase.
    """
    text = column(text)
    attempts = (
        F.when(text.rlike(_format_to_regex(fmt)), parse_with_format(text, fmt))
        for fmt in formats
    )
    return F.coalesce(valid_timestamp(text), *attempts)


def parse_with_format(text: ColumnOrName, pattern: str) -> Column:
    """Parse text with a datetime pattern, returning null if invalid or outside years 1 to 9999."""
    # Parse as UTC to preserve times that fall in a DST gap in the session time zone.
    instant = F.try_to_timestamp(
        F.concat(column(text), F.lit(" Z")), F.lit(f"{pattern} X")
    )
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    parsed = F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)
    return F.when(F.year(parsed).between(1, 9999), parsed)


def date_literal(day: date | None) -> Column:
    """Create a date literal that, unlike ``F.lit``, is also correct for years before 1583."""
    return F.lit(day and day.isoformat()).cast("date")


def is_in_dates(day: ColumnOrName, dates: Iterable[date]) -> Column:
    """Check whether ``day`` is in ``dates``, using a predicate that supports scan pruning."""
    return column(day).isin([d.isoformat() for d in dates])


def month_start(moment: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(column(moment).cast("date"), "month")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the calendar months from ``start`` to ``end``, ignoring the day of the month."""
    start, end = column(start), column(end)
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def in_month(moment: ColumnOrName, as_of: date) -> Column:
    """Check whether a date or timestamp is in the month of ``as_of``; false for null.

    Uses a range predicate so that Parquet scans can skip row groups.
    """
    moment = column(moment)
    start = F.lit(as_of.replace(day=1))
    return moment.isNotNull() & (moment >= start) & (moment < F.add_months(start, 1))


def text_in_month(text: ColumnOrName, as_of: date) -> Column:
    """Check whether text is a valid date in the month of ``as_of``; false for null.

    The year-month prefix filter is pushed down to the scan, so other months' rows are never parsed.
    """
    month_prefix = f"{as_of.year:04d}-{as_of.month:02d}-"
    return column(text).startswith(month_prefix) & valid_day(text).isNotNull()


def latest_date_as_of(day: ColumnOrName, candidates: Iterable[date]) -> Column:
    """Return the latest date on or before ``day`` from a small candidate set, or null if none."""
    day = column(day)
    case_expr = F.when(day.isNull(), date_literal(None))
    for candidate in map(date_literal, sorted(candidates, reverse=True)):
        case_expr = case_expr.when(day >= candidate, candidate)
    return case_expr


def _format_to_regex(pattern: str) -> str:
    """Convert a Spark datetime pattern to an anchored regular expression."""

    def translate_token(token: re.Match) -> str:
        literal, field, letter = token.groups()
        if field is None:
            return {"[": "(?:", "]": ")?", "''": "'"}.get(
                token[0], re.escape(literal or token[0])
            )
        if letter == "S" or field in ("yyyy", "yy", "MM", "dd", "HH", "hh", "mm", "ss"):
            return rf"\d{{{len(field)}}}"
        return r"[\p{L}\d]+"

    return (
        r"\A" + re.sub(r"'([^']*)'|(([A-Za-z])\3*)|.", translate_token, pattern) + r"\z"
    )
