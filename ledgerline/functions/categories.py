"""Validation of category text against allow-lists."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_unless_in(column: Column | str, allowed: Iterable[str]) -> Column:
    """The value if it is exactly one of ``allowed``, else NULL.

    Matching is exact: no trimming, case folding or Unicode normalisation.
    Used in a projection, so the row itself is always kept.
    """
    column = F.col(column) if isinstance(column, str) else column
    return F.when(column.isin(list(allowed)), column)
