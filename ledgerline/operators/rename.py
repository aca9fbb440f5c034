"""Field renaming and load stamping for ingested documents."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.schemas import EXTRACTION_DATE


def rename_fields(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename top-level fields in one case-sensitive pass.

    Unmapped fields keep their names, absent ones are ignored and nested
    fields are untouched. Renames do not chain (``a -> b`` and ``b -> c``
    move ``a`` to ``b`` and ``b`` to ``c``). When a document carries both a
    short name and its long name, the long one wins where it is set. Columns
    are addressed by position, so names differing only in case (``c`` and
    ``C``) never collide.
    """
    present = df.columns
    slots = df.toDF(*[f"_field_{i}" for i in range(len(present))])
    targets: dict[str, list[int]] = {}
    for i, name in enumerate(present):
        targets.setdefault(mapping.get(name, name), []).append(i)
    columns: list[Column] = []
    for target, positions in targets.items():
        ordered = sorted(positions, key=lambda i: present[i] != target)
        value = F.coalesce(*[F.col(f"_field_{i}") for i in ordered]) if len(ordered) > 1 else F.col(f"_field_{ordered[0]}")
        columns.append(value.alias(target))
    return slots.select(*columns)


def stamp_extraction(df: DataFrame, at: datetime | Column | None = None) -> DataFrame:
    """Set ``extraction_date`` on every row, replacing any value present.

    One stamp per batch: the given time, or the current UTC time truncated to
    whole seconds, evaluated once per query.
    """
    if at is None:
        stamp = F.date_trunc("second", F.current_timestamp())
    elif isinstance(at, Column):
        stamp = at
    else:
        if at.tzinfo is None:
            at = at.replace(tzinfo=timezone.utc)
        stamp = F.lit(at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast(
            "timestamp"
        )
    return df.withColumn(EXTRACTION_DATE, stamp)
