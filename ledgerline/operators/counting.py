"""Grouped conditional counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by_value(
    df: DataFrame,
    keys: Sequence[str | Column],
    column: str,
    values: Mapping[str, str],
) -> DataFrame:
    """Group by ``keys`` and count rows whose ``column`` equals each value.

    ``values`` maps an output column name to the value it counts. NULL matches
    nothing, and a group with no match still appears with zeros.
    """
    counts = [
        F.count(F.when(F.col(column) == F.lit(v), F.lit(1))).cast("bigint").alias(name)
        for name, v in values.items()
    ]
    return df.groupBy(*keys).agg(*counts)
