"""Row-level validation and cleaning. None of these transformations requires a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.dates import parse_with_format, valid_day, valid_timestamp
from wattledger.sinks.store import ResultStore

VALID_USAGE = "valid_usage"
USAGE_QUARANTINE = "usage_quarantine"

# Non-ISO date formats used by upstream sources.
FALLBACK_DATE_FORMATS = {"day_first": "dd/MM/yyyy", "year_first": "yyyy/MM/dd"}


def repair_dates(usage: DataFrame) -> DataFrame:
    """Parse ``usage_date`` into ``date`` and record the detected format in ``date_form``."""
    date_str = F.trim("usage_date")
    parsed_by_format = {"iso": valid_timestamp(date_str)} | {
        format_name: F.when(
            F.length(date_str) == len(pattern), parse_with_format(date_str, pattern)
        )
        for format_name, pattern in FALLBACK_DATE_FORMATS.items()
    }
    detected_format = F.when(date_str.isNull() | (date_str == ""), "missing")
    for format_name, parsed in parsed_by_format.items():
        detected_format = detected_format.when(parsed.isNotNull(), format_name)
    return usage.withColumns(
        {
            "date_form": detected_format.otherwise("unreadable"),
            "date": F.coalesce(*parsed_by_format.values()),
        }
    )


def split_valid_invalid(usage: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split usage into valid and invalid rows, listing each failed check in ``reasons``."""
    day = valid_day("usage_date")
    failure_conditions = {
        "no_model": F.col("model").isNull() | (F.col("model") == ""),
        "bad_date": day.isNull(),
        "future_date": day > F.col("exported_at").cast("date"),
        "bad_requests": F.col("requests").isNull() | (F.col("requests") < 0),
        "bad_tokens": F.col("tokens") < 0,
    }
    reason_cols = [
        F.when(condition, reason) for reason, condition in failure_conditions.items()
    ]
    is_valid = F.coalesce(*reason_cols).isNull()
    reasons = F.array_compact(F.array(*reason_cols))
    return usage.where(is_valid), usage.where(~is_valid).withColumn("reasons", reasons)


def validate(store: ResultStore, usage: DataFrame) -> DataFrame:
    """Write valid and invalid rows to separate tables and return the quarantined invalid rows."""
    valid_df, invalid_df = split_valid_invalid(usage)
    with store.commit() as commit:
        commit.replace(VALID_USAGE, valid_df)
        return commit.replace(USAGE_QUARANTINE, invalid_df)
