"""Reading texts in slices, and joins that fit the size of their tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import stored

#: A table is sent to every executor only when it measures less than this.
BROADCAST_BYTES = 32 << 20
#: Text that a task works on at a time, and that Spark hands to Python at a time.
SLICE_BYTES, BATCH_BYTES = 1 << 20, 2 << 20


def map_slices(df: DataFrame, function: Callable, schema: str, size: int = SLICE_BYTES) -> DataFrame:
    """``mapInArrow`` with small batches, cut by ``slices``.

    Texts are long, so that Spark's usual ten thousand rows could fill an
    executor's memory; the session's batches are limited by bytes from here on.
    A function that makes many arrays from a text can ask for slices of another ``size``.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df.mapInArrow(lambda batches: function(slices(batches, size=size)), schema)


def table_bytes(df: DataFrame, row_bytes: int = 16) -> int:
    """Size in memory of a stored table, from its rows and its strings, binaries and arrays."""
    sizes = [F.count("*") * row_bytes]
    for name, kind in df.dtypes:
        if kind in ("string", "binary"):
            sizes.append(F.coalesce(F.sum(F.octet_length(name)), F.lit(0)))
        elif kind.startswith("array"):
            sizes.append(F.coalesce(F.sum(F.greatest(F.size(name), F.lit(0))), F.lit(0)) * 16)
    return df.agg(sum(sizes[1:], sizes[0])).first()[0]


def small_side(df: DataFrame, measured: DataFrame | None = None) -> DataFrame:
    """Mark a table for a broadcast join if it, or the stored table it is from, is below ``BROADCAST_BYTES``.

    A larger one is left to a shuffled join, which Spark splits when keys are skewed.
    """
    return F.broadcast(df) if table_bytes(df if measured is None else measured) <= BROADCAST_BYTES else df


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``size`` bytes in each; a longer text stands alone."""
    for batch in batches:
        index = batch.schema.get_field_index(column)
        sizes = pc.fill_null(pc.binary_length(batch.column(index)), 0).to_numpy(zero_copy_only=False)
        start, held = 0, 0
        for row, own in enumerate(sizes):
            if held and held + own > size:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += int(own)
        if start < batch.num_rows:
            yield batch.slice(start)


def stored_in_parts(df: DataFrame, key: str, build: Callable[[DataFrame], DataFrame], parts: int = 4) -> DataFrame:
    """The stored results of ``build`` for each of ``parts`` shares of ``df``, dealt out by the bigint column ``key``.

    One share follows the other, so that only a part of what is shuffled lies
    on the disks at a time. Rows of one key must not depend on other keys'.
    """
    shares = [stored(build(df.where(F.pmod(F.xxhash64(key), F.lit(parts)) == i))) for i in range(parts)]
    return reduce(DataFrame.unionByName, shares)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def attached(documents: DataFrame, found: DataFrame, how: str = "left", few: bool = False) -> DataFrame:
    """``documents`` with the matching row of a stored table (doc_id, text_key, ...) as the struct ``__found``.

    The struct is null where there is none, or those rows are left out if
    ``how`` is "inner". ``found`` has a row per doc_id and text_key, the
    text's ``xxhash64``, so that rows are never multiplied. Where ``few``
    texts are expected in it, it is measured and, if small, sent to every
    executor, so that the texts needn't be shuffled.
    """
    side = found.select(F.struct("*").alias("__found"))
    return documents.join(
        small_side(side, found) if few else side,
        (documents["doc_id"] == F.col("__found.doc_id")) & (F.xxhash64(documents["text"]) == F.col("__found.text_key")),
        how,
    )


def finite_vector(name: str) -> Column:
    """Whether a column of arrays holds a vector: not null or empty, nor with null, infinite or NaN entries."""
    entries = F.forall(name, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x.cast("double")))
    return F.coalesce((F.size(name) > 0) & entries, F.lit(False))


def matrix_of(column: pa.Array, kind: type = np.int64) -> np.ndarray:
    """Arrow lists of equal length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)
