"""Search for the vectors with the largest inner product."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import stored

#: Dimensions of the projection; an even number, for the closed form of the test.
PROJECTED = 8
LEAF = 64
#: Vectors that one task indexes, and queries that it answers.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 4096


def chi_square_limit(confidence: float, degrees: int = PROJECTED) -> float:
    """The value that a chi-square variable with an even number of ``degrees`` exceeds with 1 - ``confidence``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x = (low + high) / 2
        tail = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = (x, high) if tail > 1 - confidence else (low, x)
    return high


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """The leaves of a kd-tree: rows of ``points``, halved at the median of their widest dimension."""
    todo, leaves = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF:
            leaves.append(rows)
            continue
        own = points[rows]
        widest = int((own.max(0) - own.min(0)).argmax())
        order = np.argpartition(own[:, widest], len(rows) // 2)
        todo += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return leaves


class ProjectedIndex:
    """Vectors behind a kd-tree of their stable random projections.

    An extra coordinate gives all vectors the length ``norm``, so that the
    largest inner product is the smallest distance. A projection's squared
    distance, divided by the true one, is then chi-square distributed.
    """

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, norm: float):
        self.norm = norm
        extra = np.sqrt(np.maximum(norm**2 - np.einsum("ij,ij->i", vectors, vectors), 0))
        self.axes = np.random.default_rng(7).standard_normal((vectors.shape[1] + 1, PROJECTED))
        points = np.column_stack([vectors, extra]) @ self.axes
        leaves = kd_leaves(points)
        rows = np.concatenate(leaves)
        self.vectors, self.ids = vectors[rows], ids[rows]
        self.ends = np.cumsum([0] + [len(x) for x in leaves])
        self.low = np.array([points[x].min(0) for x in leaves])
        self.high = np.array([points[x].max(0) for x in leaves])

    def search(self, query: np.ndarray, own: int, k: int, limit: float) -> tuple[np.ndarray, np.ndarray]:
        """(ids, inner products) of the ``k`` best found, without ``own``.

        Leaves are read in the order of their distance from the projected
        query. The search ends when a vector better than the k-th so far would
        by now have turned up with the confidence behind ``limit``.
        """
        point = query @ self.axes[:-1]
        gap = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        nearest = np.einsum("ij,ij->i", gap, gap)
        order = np.argsort(nearest)
        length = float(query @ query) + self.norm**2
        ids, scores, step, place = np.zeros(0, np.int64), np.zeros(0), 4, 0
        while place < len(order):
            if len(ids) == k and nearest[order[place]] >= limit * max(length - 2 * scores[-1], 0):
                break
            rows = np.concatenate([np.arange(self.ends[x], self.ends[x + 1]) for x in order[place : place + step]])
            rows = rows[self.ids[rows] != own]
            ids = np.concatenate([ids, self.ids[rows]])
            scores = np.concatenate([scores, np.einsum("ij,j->i", self.vectors[rows], query)])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            place, step = place + step, step * 2
        return ids, scores


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 20, confidence: float = 0.97) -> DataFrame:
    """For each of ``queries`` the ``k`` rows of ``vectors`` with the largest inner product, nearest first.

    Both have (vec_id, embedding). Returns (query_id, rank from 1, vec_id,
    score), where score is exact and ties go to the smaller vec_id. A row is
    no candidate for a query of its own vec_id; with fewer candidates than
    ``k``, all are returned. Vectors that are null, empty or zero, or hold
    null or non-finite components, take no part, nor do rows without vec_id;
    only vectors of equal length are compared. A better vector is missed with
    a probability of at most 1 - ``confidence``.

    The vectors are dealt out into blocks of about ``BLOCK_VECTORS`` and the
    queries into chunks; each task indexes a block and answers a chunk. Of
    equal vectors only the first ``k + 1`` by id can be among the nearest, and
    only those are indexed.
    """

    def usable(df: DataFrame) -> DataFrame:
        whole = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
        return df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
            F.col("vec_id").isNotNull() & whole & F.exists("embedding", lambda x: x != 0)
        )

    copies = Window.partitionBy("embedding").orderBy("vec_id")
    indexed = stored(usable(vectors).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy"))
    asked = stored(usable(queries))
    square = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)
    n, norm = indexed.agg(F.count("*"), F.max(F.sqrt(square))).first()
    blocks, chunks = -(-n // BLOCK_VECTORS) or 1, -(-asked.count() // BLOCK_QUERIES) or 1
    limit = chi_square_limit(confidence)

    def dealt(df: DataFrame, own: str, own_parts: int, other: str, other_parts: int, query: bool) -> DataFrame:
        return df.select(
            "*",
            F.size("embedding").alias("width"),
            F.pmod(F.xxhash64("vec_id"), F.lit(own_parts)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))).alias(other),
            F.lit(query).alias("query"),
        )

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        values = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return table["vec_id"].to_numpy(), values.reshape(table.num_rows, -1)

    def answer(cell: pa.Table) -> pa.Table:
        asks = cell["query"]
        ids, own = matrix(cell.filter(pc.invert(asks))) if not pc.all(asks).as_py() else ([], None)
        found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if len(ids) and pc.any(asks).as_py():
            index = ProjectedIndex(own, ids, norm)
            for query_id, query in zip(*matrix(cell.filter(asks))):
                near, scores = index.search(query, query_id, k, limit)
                for out, x in zip(found, (np.full(len(near), query_id), near, scores)):
                    out.append(x)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, found))))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        dealt(indexed, "block", blocks, "chunk", chunks, False)
        .unionByName(dealt(asked, "chunk", chunks, "block", blocks, True))
        .groupBy("width", "block", "chunk")
        .applyInArrow(answer, "query_id bigint, vec_id bigint, score double")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
