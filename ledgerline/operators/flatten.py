"""Flattening nested lists into child rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flatten_array(
    df: DataFrame,
    array: str,
    keep: Sequence[str],
    fields: Mapping[str, str | Column],
    position: str | None = None,
) -> DataFrame:
    """One output row per element of ``array`` (``UNNEST``), duplicates kept.

    A NULL or empty list gives no rows. ``keep`` names parent columns to carry
    along; ``fields`` maps an output name to an element field name, or to a
    Column built from ``F.col("_element")``. ``position`` names an optional
    zero-based element index column.
    """
    generator = F.posexplode(array) if position else F.explode(array)
    names = ["_position", "_element"] if position else ["_element"]
    exploded = df.select(*[F.col(k) for k in keep], generator.alias(*names))
    outputs: list[Column] = [F.col(k) for k in keep]
    if position:
        outputs.append(F.col("_position").cast("bigint").alias(position))
    for out, source in fields.items():
        expr = F.col("_element").getField(source) if isinstance(source, str) else source
        outputs.append(expr.alias(out))
    return exploded.select(*outputs)


def default_empty_array(df: DataFrame, column: str) -> DataFrame:
    """Replace a NULL list with an empty list of the same type."""
    dtype = df.schema[column].dataType
    if not isinstance(dtype, T.ArrayType):
        raise TypeError(f"{column} is not an array column")
    empty = F.array().cast(dtype)
    return df.withColumn(column, F.coalesce(F.col(column), empty))
