"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp.

    ``cast(ts as date)`` follows the session time zone and can move a value
    into another day or week; counting whole UTC days since the epoch does not.
    """
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(_SECONDS_PER_DAY)).cast("int"))


def calendar_year(d: Column | str) -> Column:
    """Calendar year of a date as bigint (not the ISO week-year)."""
    return F.year(_col(d)).cast("bigint")


def sunday_week(d: Column | str) -> Column:
    """Week of the year, 0 to 53, with weeks starting on Sunday.

    Days before the year's first Sunday are week 0, as in ``strftime('%U')``.
    ``weekofyear`` numbers ISO weeks and gives different answers.
    """
    d = _col(d)
    return F.floor((F.dayofyear(d) + F.lit(7) - F.dayofweek(d)) / F.lit(7)).cast("bigint")


def month_start(d: Column | str) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(d), "month")


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar days from ``earlier`` to ``later`` as bigint."""
    return F.datediff(_col(later), _col(earlier)).cast("bigint")


def parse_compact_date(text: Column | str) -> Column:
    """A ``yyyyMMdd`` date, or NULL unless the text is exactly eight digits
    forming a real calendar date. Never raises, even with ANSI mode on."""
    text = _col(text)
    return F.when(text.rlike("^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))
