"""Default reporting period (one business year) and report date."""

from datetime import date

PERIOD_START = date(2023, 10, 1)
PERIOD_END = date(2024, 9, 30)
REPORT_DATE = date(2024, 10, 1)
