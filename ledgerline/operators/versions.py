"""Choosing and numbering the versions of a record.

The raw zone holds every snapshot ever appended, so a key has one row per
run that saw it, plus retried copies. The newest version wins: greatest
``extraction_date`` first, NULL lowest, then the remaining columns in order,
also greatest first with NULL lowest. Comparing on every column makes the
choice deterministic even when two different rows share a stamp.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.schemas import EXTRACTION_DATE


def _as_list(value: str | Sequence[str]) -> list[str]:
    return [value] if isinstance(value, str) else list(value)


def version_order(
    df: DataFrame,
    keys: str | Sequence[str],
    order_by: str | Sequence[str] = EXTRACTION_DATE,
    tie_break: Sequence[str] | None = None,
) -> list[str]:
    """Columns that decide which version is newest, most significant first."""
    keys, order = _as_list(keys), _as_list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order]
    if tie_break is None:
        return order + rest
    tie = list(tie_break)
    return order + tie + [c for c in rest if c not in tie]


def latest_per_key(
    df: DataFrame,
    keys: str | Sequence[str],
    order_by: str | Sequence[str] = EXTRACTION_DATE,
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the newest whole row of every key.

    All NULL keys form one group, a NULL stamp sorts lowest, fields are never
    merged across versions and exact copies change nothing. Implemented as a
    grouped ``max`` over a struct of the ordering columns followed by the rest
    of the row: Spark orders structs field by field with NULL lowest, arrays
    element by element with a prefix lowest, and strings by code point. The
    partial aggregate runs before the shuffle, so a key with very many
    versions or copies is reduced on the map side instead of landing whole in
    one task.
    """
    keys = _as_list(keys)
    order = version_order(df, keys, order_by, tie_break)
    packed = F.max(F.struct(*[F.col(c) for c in order])).alias("_newest")
    newest = df.groupBy(*[F.col(k) for k in keys]).agg(packed)
    return newest.select(
        *[F.col(c) if c in keys else F.col("_newest").getField(c).alias(c) for c in df.columns]
    )


def _descending(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in columns]


def rank_versions(
    df: DataFrame,
    keys: str | Sequence[str],
    order_by: str | Sequence[str] = EXTRACTION_DATE,
    tie_break: Sequence[str] | None = None,
    rank_column: str = "version_rank",
) -> DataFrame:
    """Number every row of each key 1, 2, 3, ... newest first.

    Exact copies receive consecutive, interchangeable ranks. Copies are
    counted first with a partial aggregate, so a burst of retried appends is
    reduced before any shuffle. Distinct versions are then numbered by a
    running count of copies in version order, computed over range partitions
    so that a key with very many versions is spread over several tasks, and
    each version expands back into as many ranks as it had copies.
    """
    from ledgerline.operators.sequence import POSITION, sequence_within_groups

    keys = _as_list(keys)
    order = version_order(df, keys, order_by, tie_break)
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).cast("bigint").alias("_copies"))
    numbered = sequence_within_groups(counted, keys, _descending(order), weight="_copies")
    last = F.col(POSITION)
    ranks = F.sequence(last - F.col("_copies") + F.lit(1), last)
    return numbered.select(*df.columns, F.explode(ranks).alias(rank_column))
