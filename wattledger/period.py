"""Default reporting period for the standard queries."""

from datetime import date

# The benchmark snapshot used to price usage, and the previous snapshot.
SNAPSHOT = date(2026, 2, 1)
PREVIOUS_SNAPSHOT = date(2026, 1, 1)

# A date in the reporting month, and the date the report is generated.
REPORTED_DAY = date(2026, 1, 15)
REPORT_DATE = date(2026, 2, 15)

# As-of dates for the usage freshness checks.
FRESHNESS_CHECK_DATES = (date(2025, 12, 1), REPORTED_DAY, REPORT_DATE)

# Date range of the forecast training data (inclusive).
TRAINING_START = date(2024, 12, 1)
TRAINING_END = date(2025, 12, 31)
