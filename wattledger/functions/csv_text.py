"""Column expressions for parsing CSV records into typed values.

Spark's CSV reader cannot distinguish too few fields from too many, supports only one null token,
and silently casts values such as ``3d`` or ``yes``. These expressions handle all three strictly.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from wattledger.functions.columns import ColumnOrName, column
from wattledger.functions.dates import valid_day, valid_timestamp
from wattledger.functions.text import count_occurrences

# Tokens parsed as null, matching the defaults of pandas' CSV reader.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_BOOLEANS = ("True", "TRUE", "true", "False", "FALSE", "false")
_INTEGER = r"\A[+-]?\d+\z"
_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d+)(?:[eE][+-]?\d+)?\z"
_TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "float": _DECIMAL,
    "double": _DECIMAL,
    "boolean": rf"\A(?:{'|'.join(_BOOLEANS)})\z",
}

# A quote is special only at the start of a field, so `5" disk` is parsed literally.
_AT_FIELD_START = r"(?<![^,\n])"
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_OPEN_QUOTED_FIELD = f'"{_QUOTED_TEXT}'
_FIELD = rf'(?:{_OPEN_QUOTED_FIELD}"?)?+[^,\n]*+'


def ends_in_quotes(text: ColumnOrName) -> Column:
    """Check whether text that starts a record ends inside an unclosed quoted field."""
    text = column(text)
    token_pattern = (
        rf'[^"]++|{_AT_FIELD_START}{_OPEN_QUOTED_FIELD}"|(?!{_AT_FIELD_START})"'
    )
    return text.contains('"') & text.rlike(rf'\A(?:{token_pattern})*+"')


def stays_in_quotes(line: ColumnOrName) -> Column:
    """Check whether a line that starts inside a quoted field also ends inside one."""
    return ends_in_quotes(F.concat(F.lit('"'), column(line)))


def closes_quoted_field(line: ColumnOrName) -> Column:
    """Check whether a line could close a quoted field opened on an earlier line."""
    line = column(line)
    return line.contains('"') & line.rlike(rf'\A{_QUOTED_TEXT}"(?:,|\r?\z)')


def is_blank(line: ColumnOrName) -> Column:
    """Check whether a line is empty or contains only spaces. Such lines are not records."""
    return F.ltrim(column(line)).isin("", "\r")


def count_fields(record: ColumnOrName) -> Column:
    """Count the fields in a record. A trailing comma adds an empty field."""
    record = column(record)
    quote_aware_count = F.regexp_count(
        F.concat(F.lit(","), record), F.lit(f",{_FIELD}")
    )
    return F.when(record.contains('"'), quote_aware_count).otherwise(
        count_occurrences(record, ",") + 1
    )


def split_fields(record: ColumnOrName) -> Column:
    """Split a record into unquoted fields, dropping a trailing carriage return."""
    record = column(record)
    text = F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), text), F.lit(f",({_FIELD})"), 1
    )
    unquoted = F.transform(raw_fields, _unquote)
    return F.when(record.contains('"'), unquoted).otherwise(F.split(text, ","))


def parse_header(header_line: ColumnOrName) -> Column:
    """Split a header line into column names, stripping any byte-order mark."""
    return split_fields(F.regexp_replace(column(header_line), r"\A\uFEFF", ""))


def suffix_duplicate_names(names: ColumnOrName) -> Column:
    """Suffix duplicate names in an array: the second ``n`` becomes ``n.1``, the third ``n.2``."""
    names = column(names)

    def add_suffix(name: Column, position: Column) -> Column:
        n_earlier = F.size(
            F.filter(F.slice(names, 1, position), lambda other: other == name)
        )
        return F.when(n_earlier > 0, F.concat_ws(".", name, n_earlier)).otherwise(name)

    return F.transform(names, add_suffix)


def null_if_missing(
    text: ColumnOrName, tokens: Sequence[str] = MISSING_TOKENS
) -> Column:
    """Replace missing-value tokens with null."""
    text = column(text)
    return F.when(~text.isin(*tokens), text)


def try_cast_text(text: ColumnOrName, data_type: DataType | str) -> Column:
    """Cast text to the given type, returning null for invalid values."""
    text = column(text)
    type_name = data_type if isinstance(data_type, str) else data_type.simpleString()
    if type_name in _TYPE_PATTERNS:
        return F.when(text.rlike(_TYPE_PATTERNS[type_name]), text.try_cast(type_name))
    if type_name == "date":
        return valid_day(text)
    if type_name == "timestamp_ntz":
        return valid_timestamp(text)
    return text.try_cast(type_name)


def parse_field(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse a field as the given type, returning null for missing or invalid values."""
    # Missing-value tokens never match the numeric or boolean patterns, so skip that check for them.
    return try_cast_text(
        text if data_type.simpleString() in _TYPE_PATTERNS else null_if_missing(text),
        data_type,
    )


def inferred_type(text: ColumnOrName) -> Column:
    """Aggregate function: infer a type, trying bigint, double, boolean and then string.

    Nulls are compatible with every type, and an all-null column is inferred as double.
    """
    text = column(text)
    bigint_bit, double_bit, boolean_bit = 1, 2, 4
    # Comparisons are much cheaper than regexes, and nothing that sorts after "9" is numeric.
    type_mask = (
        F.when(text >= ":", text.isin(*_BOOLEANS).cast("int") * boolean_bit)
        .when(
            ~text.contains(".") & try_cast_text(text, "bigint").isNotNull(),
            bigint_bit | double_bit,
        )
        .otherwise(text.rlike(_DECIMAL).cast("int") * double_bit)
    )
    common_mask = F.bit_and(type_mask)
    return (
        F.when(common_mask == 0, "string")
        .when(common_mask == boolean_bit, "boolean")
        .when(common_mask == bigint_bit | double_bit, "bigint")
        .otherwise("double")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, r'\A"|"(")?', "$1")
    return F.when(field.startswith('"'), unquoted).otherwise(field)
