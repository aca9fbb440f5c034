"""Column expressions shared by the jobs; all run inside Spark's JVM."""

from ledgerline.functions.categories import null_unless_in
from ledgerline.functions.dates import (
    calendar_year,
    days_between,
    month_start,
    parse_compact_date,
    sunday_week,
    utc_date,
)
from ledgerline.functions.periods import period_end, period_start, split_date_range
from ledgerline.functions.text import business_name_key, normalize_email, normalize_text, with_normalized_text

__all__ = [
    "business_name_key",
    "normalize_text",
    "calendar_year",
    "days_between",
    "month_start",
    "normalize_email",
    "null_unless_in",
    "parse_compact_date",
    "period_end",
    "period_start",
    "split_date_range",
    "sunday_week",
    "utc_date",
    "with_normalized_text",
]
