"""String expressions for parsing paths and URLs and normalizing names for matching."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName, column


def last_segment(text: ColumnOrName, separator: str = "/") -> Column:
    """Return the text after the last separator (possibly empty), or all of it if there is none."""
    return F.substring_index(column(text), separator, -1)


def file_stem(path: ColumnOrName) -> Column:
    """Return the file name without its last extension. Leading dots do not start an extension."""
    return F.regexp_replace(last_segment(path), r"(?s)\A(\.*+.+)\.[^.]*\z", "$1")


def count_occurrences(text: ColumnOrName, character: str) -> Column:
    """Count occurrences of an ASCII character without using a regex."""
    text = column(text)
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only, which preserves length and is locale-independent."""
    return F.translate(column(text), ascii_uppercase, ascii_lowercase)


def squeeze(text: ColumnOrName) -> Column:
    """Keep only ASCII letters and digits, lowercased: ``Chat-1.5B`` becomes ``chat15b``."""
    return F.lower(F.regexp_replace(column(text), "[^A-Za-z0-9]+", ""))


def shingles(text: ColumnOrName, width: int) -> Column:
    """Return the distinct character n-grams of length ``width``; empty if the text is shorter."""
    ngram_pattern = F.lit(f"(?s)(?=(.{{{width}}})).")
    return F.array_distinct(F.regexp_extract_all(column(text), ngram_pattern, 1))
