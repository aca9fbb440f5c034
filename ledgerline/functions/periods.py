"""Billing periods written as ``yyyyMMdd - yyyyMMdd`` text."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_compact_date

PERIOD_SEPARATOR = " - "


def _piece(text: Column | str, index: int, separator: str) -> Column:
    text = F.col(text) if isinstance(text, str) else text
    parts = F.split(text, F.lit(re.escape(separator)))
    return F.get(parts, F.lit(index))


def period_start(text: Column | str, separator: str = PERIOD_SEPARATOR) -> Column:
    """Start date: the first piece of the text split at ``separator``."""
    return parse_compact_date(_piece(text, 0, separator))


def period_end(text: Column | str, separator: str = PERIOD_SEPARATOR) -> Column:
    """End date: the second piece. Further pieces are ignored and the two
    sides are not checked against each other."""
    return parse_compact_date(_piece(text, 1, separator))


def split_date_range(
    df: DataFrame,
    column: str,
    separator: str = PERIOD_SEPARATOR,
    pattern: str = "yyyyMMdd",
    strict: bool = False,
) -> DataFrame:
    """Add (or overwrite) ``start_date`` and ``end_date`` parsed from range text.

    Each side parses on its own, further pieces are ignored and the order of
    the two dates is not checked. By default unparsable pieces give NULL;
    with ``strict=True`` a present but unparsable piece fails the job (ANSI
    date parsing), which suits pipelines that must stop on bad input.
    """
    if not strict and pattern == "yyyyMMdd":
        return df.withColumns({"start_date": period_start(column, separator), "end_date": period_end(column, separator)})
    parse = (lambda piece: F.to_date(piece, pattern)) if strict else (lambda piece: F.try_to_date(piece, pattern))
    return df.withColumns(
        {
            "start_date": parse(_piece(column, 0, separator)),
            "end_date": parse(_piece(column, 1, separator)),
        }
    )
