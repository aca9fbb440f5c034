"""Whitening of embeddings: centred, turned onto their main components, each with a variance of 1.

Vectors are integers, such as embeddings in fixed point, so that counts, sums
and deviations are exact however many rows are added up in whatever order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.spectrum import EPS, eigenvectors
from ledgerline.llm.tables import matrix_of
from ledgerline.session import stored


@dataclass(frozen=True)
class Whitening:
    """What was learnt: ``count`` different vectors with the sums ``sums`` by dimension, and their components.

    ``axes`` holds a component's unit eigenvector in each column, from the
    largest variance in ``variances`` down; ``explained`` are the components'
    shares of the whole variance. ``error`` is the largest absolute entry of
    the whitened vectors' covariance minus the identity.
    """

    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Vectors minus the mean, rounded only once."""
        return _deviations(x, self.count, self.sums) / self.count

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.axes / np.sqrt(self.variances)


def _deviations(x: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """count * x - sums, in Python's whole numbers where 64 bits may not hold it."""
    most = max(int(np.abs(x).max(initial=0)), 1) * max(count, 1) + int(np.abs(sums).max(initial=0))
    return x * count - sums if most < 2**62 else x.astype(object) * count - sums.astype(object)


def _squares(deviations: np.ndarray) -> pa.Array:
    """The sum of squares of each row; null if 64 bits don't hold it."""
    rough = np.einsum("ij,ij->i", *[deviations.astype(float)] * 2)
    if deviations.dtype != object and rough.max(initial=0) < 2**62:
        return pa.array(np.einsum("ij,ij->i", deviations, deviations))
    exact = [sum(int(d) ** 2 for d in row) for row in deviations]
    return pa.array([x if x < 2**63 else None for x in exact], pa.int64())


def _products(vectors: DataFrame, name: str, width: int, function: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of y'y, where y is ``function`` of the row's vector and has ``width`` entries.

    Every task adds up its own rows; Spark adds the tasks' matrices, entry by
    entry. The driver gets ``width`` squared numbers, however many rows there are.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            y = function(matrix_of(batch.column(0)))
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width**2)), pa.array(total.ravel())], names=["at", "total"])

    sums = vectors.select(name).mapInArrow(add, "at bigint, total double").groupBy("at").agg(F.sum("total").alias("total"))
    out = np.zeros(width**2)
    for at, total in sums.collect():
        out[at] = total
    return out.reshape(width, width)


def fit_whitening(vectors: DataFrame, components: int, name: str = "vector") -> Whitening | None:
    """Learn to whiten from each different vector of ``name``, an array<bigint> column, once.

    Copies would otherwise pull the components towards texts that are often
    repeated. Null vectors take no part. All vectors must have one length.
    There are at most ``components`` of them, and fewer if the vectors vary in
    fewer directions. The covariance has the number of vectors as its divisor.
    Returns None without any vector.
    """
    distinct = stored(vectors.select(name).where(F.col(name).isNotNull()).distinct())

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix_of(batch.column(0))
            columns = [np.arange(x.shape[1]), np.full(x.shape[1], len(x)), x.sum(0)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["at", "n", "total"])

    totals = distinct.mapInArrow(add, "at bigint, n bigint, total bigint").groupBy("at").agg(F.sum("n"), F.sum("total")).orderBy("at").collect()
    if not totals:
        return None
    count, sums, width = totals[0][1], np.array([t for _, _, t in totals], np.int64), len(totals)
    model = Whitening(count, sums, np.eye(width), np.ones(width), np.ones(width))
    covariance = _products(distinct, name, width, model.centred) / count
    values, axes = eigenvectors(covariance)
    kept = min(components, int(np.sum(values > EPS * width * max(values[0], 0))))
    model = Whitening(count, sums, axes[:, :kept], values[:kept], values[:kept] / max(np.trace(covariance), EPS))
    white = _products(distinct, name, kept, model.project) / count if kept else np.zeros((0, 0))
    return Whitening(count, sums, model.axes, model.variances, model.explained, float(np.abs(white - np.eye(kept)).max(initial=0)))


def whiten(vectors: DataFrame, model: Whitening | None, name: str = "vector") -> DataFrame:
    """Add ``whitened``, the vector's place on each component, and ``deviation`` to all rows.

    ``deviation`` is the sum over dimensions of (count * x - sum)^2, exact;
    null if it exceeds 64 bits. Both are null where the vector is null, or
    without a model. Other columns stay; columns of these names are replaced.
    """
    kept = vectors.drop("whitened", "deviation")
    if model is None:
        return kept.withColumns({"whitened": F.lit(None).cast("array<double>"), "deviation": F.lit(None).cast("bigint")})

    @F.arrow_udf("struct<whitened:array<double>,deviation:bigint>")
    def turn(column: pa.Array) -> pa.Array:
        own, there = model, np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False))
        x = matrix_of(column.take(pa.array(there))) if len(there) else np.zeros((0, len(own.sums)), np.int64)
        flat, width = own.project(x).astype(float).ravel(), len(own.variances)
        places = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * width, pa.int32()), pa.array(flat))
        back = np.full(len(column), -1)
        back[there] = np.arange(len(there))
        at = pa.array(back, mask=back < 0)
        fields = [places.take(at), _squares(_deviations(x, own.count, own.sums)).take(at)]
        return pa.StructArray.from_arrays(fields, names=["whitened", "deviation"])

    return kept.withColumn("__white", turn(F.col(name))).select(*kept.columns, "__white.whitened", "__white.deviation")
