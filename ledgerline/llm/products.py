"""Exact search for the largest inner products, among vectors grouped by length."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import matrix_of
from ledgerline.operators.sequence import POSITION, sequence_within_groups
from ledgerline.session import shared_dir, stored

#: Queries that are broadcast at a time, and the vectors of the first round; each round takes ``GROWTH`` times as many.
QUERIES, FIRST, GROWTH = 16_384, 8_192, 8
#: Queries multiplied with a bucket at a time, and coordinates tried for pruning.
TOGETHER, TRIED = 256, 3
#: Room for rounding in the pruning bounds; products themselves are exact.
SLACK = 1e-9


@dataclass
class Queries:
    """Some queries with the least score, by position, that can still be among their best."""

    places: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray
    least: np.ndarray

    def __post_init__(self) -> None:
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.units = self.vectors / np.maximum(self.lengths, 1e-300)[:, None]
        self.leading = np.argsort(-np.abs(self.units), axis=1)[:, :TRIED]


class Bucket:
    """Vectors of similar length, the longest first, with an order of their directions along each coordinate."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        lengths = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-lengths, kind="stable")
        self.ids, self.vectors, self.lengths = ids[order], vectors[order], lengths[order]
        self.units = self.vectors / np.maximum(self.lengths, 1e-300)[:, None]
        self.orders: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def along(self, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        if coordinate not in self.orders:
            order = np.argsort(self.units[:, coordinate])
            self.orders[coordinate] = order, self.units[order, coordinate]
        return self.orders[coordinate]

    def matches(self, asked: Queries, least: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(query, vector, score), by position, of all that can be among a query's best ``k`` and reach its ``least`` score.

        A vector can only reach a query's least score if its cosine is at least
        that score over the product of the query's length and the bucket's
        greatest. Where no cosine will do, the bucket is passed over. Else the
        cosine limits how far the vector may be from the query along each of
        the query's leading coordinates. If one of them leaves less than half
        of the vectors that are long enough, only those are multiplied.
        """
        top = asked.lengths * self.lengths[0]
        cosine = np.where(least <= 0, -1.0, least / np.maximum(top, 1e-300)) - SLACK
        open_ = np.flatnonzero((cosine <= 1) | (least <= 0))
        if not len(open_):
            return
        cosine = np.clip(cosine[open_], -1, 1)
        long = np.full(len(open_), len(self.ids))
        some = least[open_] > 0
        needed = least[open_[some]] / np.maximum(asked.lengths[open_[some]], 1e-300) * (1 - SLACK)
        long[some] = np.searchsorted(-self.lengths, -needed, "right")
        width = np.arccos(cosine)
        fewest, start, end, which = long // 2, np.zeros_like(long), np.zeros_like(long), np.full(len(long), -1)
        for leading in asked.leading[open_].T:
            for coordinate in np.unique(leading[cosine > 0]):
                own = np.flatnonzero((leading == coordinate) & (cosine > 0))
                angle = np.arccos(np.clip(asked.units[open_[own], coordinate], -1, 1))
                values = self.along(coordinate)[1]
                low = np.searchsorted(values, np.cos(np.minimum(angle + width[own], np.pi)) - SLACK, "left")
                high = np.searchsorted(values, np.cos(np.maximum(angle - width[own], 0)) + SLACK, "right")
                better = high - low < fewest[own]
                own, low, high = own[better], low[better], high[better]
                fewest[own], start[own], end[own], which[own] = high - low, low, high, coordinate
        for i in np.flatnonzero(which >= 0):
            query, rows = open_[i], self.along(which[i])[0][start[i] : end[i]]
            scores = self.vectors[rows] @ asked.vectors[query]
            hit = (scores >= least[query]) & (self.ids[rows] != asked.ids[query])
            yield np.full(hit.sum(), query), rows[hit], scores[hit]
        rest = np.flatnonzero(which < 0)
        rest = rest[np.argsort(long[rest])]
        for i in range(0, len(rest), TOGETHER):
            own = rest[i : i + TOGETHER]
            longest = long[own].max()
            scores = asked.vectors[open_[own]] @ self.vectors[:longest].T
            scores[asked.ids[open_[own], None] == self.ids[None, :longest]] = -np.inf
            bound = least[open_[own], None]
            if longest > k:
                bound = np.maximum(bound, np.partition(scores, -k, axis=1)[:, -k, None])
            query, row = np.nonzero((scores >= bound) & np.isfinite(scores))
            yield open_[own][query], row, scores[query, row]


def _best(found: list[np.ndarray], k: int) -> list[np.ndarray]:
    """The first ``k`` of each query among columns (query, id, score), by score and then the smaller id."""
    order = np.lexsort((found[1], -found[2], found[0]))
    found = [x[order] for x in found]
    rank = np.arange(len(order)) - np.searchsorted(found[0], found[0])
    return [x[rank < k] for x in found]


def largest_products(queries: DataFrame, vectors: DataFrame, k: int = 5, name: str = "vector") -> DataFrame:
    """For each of ``queries`` the ``k`` rows of ``vectors`` with the largest inner product, all of them exact.

    Both have a vec_id and vectors of whole numbers in the array<bigint>
    column ``name``. Returns (query_id, rank from 1, vec_id, score), ties to
    the smaller vec_id; all candidates if there are fewer than ``k``. A row is
    no candidate for a query of its own vec_id. Null or empty vectors and rows
    without vec_id take no part. All vectors must have one length, and their
    Euclidean lengths must multiply to less than 2^53, the limit of exact
    products; an error is raised beyond it. Repeated rows count each.

    The longest vectors come first. Each round takes several times as many
    vectors as the one before and starts from the scores found so far, so that
    a query gets few new rows from it, and tasks pass over vectors that are
    too short or point elsewhere.
    """

    def placed(df: DataFrame) -> tuple[DataFrame, int, float]:
        """The usable rows, stored from the longest vector down and numbered; their count; the greatest length."""
        length = F.sqrt(F.aggregate(name, F.lit(0.0), lambda s, x: s + x.cast("double") * x))
        rows = df.where(F.col("vec_id").isNotNull() & (F.size(name) > 0)).select(
            F.lit(0).alias("all"), "vec_id", F.col(name).alias("vector"), length.alias("length")
        )
        order = [F.desc("length"), F.col("vec_id"), F.col("vector")]
        rows = stored(sequence_within_groups(rows, ["all"], order).withColumnRenamed(POSITION, "place").drop("all"))
        count, most = rows.agg(F.count("*"), F.max("length")).first()
        return rows, count, most or 0.0

    indexed, n, longest = placed(vectors)
    asked, n_asked, longest_asked = placed(queries)
    if longest * longest_asked >= 2**53:
        raise ValueError("vectors are too long for exact inner products")
    spark = vectors.sparkSession
    schema = "place bigint, query_id bigint, rank int, vec_id bigint, score bigint"
    path = f"{shared_dir(spark)}/{uuid.uuid4()}"
    spark.createDataFrame([], schema).write.parquet(path)
    for first in range(1, n_asked + 1, QUERIES):
        chunk = asked.where(F.col("place").between(first, first + QUERIES - 1)).select("place", "vec_id", "vector").toArrow()
        chunk = chunk.sort_by("place").combine_chunks()
        ids, places = chunk["vec_id"].to_numpy(), chunk["place"].to_numpy()
        own = Queries(places, ids, matrix_of(chunk["vector"].combine_chunks(), float), np.full(len(ids), -np.inf))
        best, start, size = None, 0, FIRST
        while start < n:
            found = _round(indexed.where(F.col("place").between(start + 1, start + size)), own, k)
            start, size = start + size, size * GROWTH
            best = stored(_ranked(found if best is None else found.unionByName(best.drop("rank")), k))
            if start < n:
                least = best.where(F.col("rank") == k).select("place", "score").toArrow()
                own.least[least["place"].to_numpy() - first] = least["score"].to_numpy()
        if best is not None:
            best.select("place", "query_id", "rank", "vec_id", "score").write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path).drop("place")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _round(vectors: DataFrame, asked: Queries, k: int) -> DataFrame:
    """At most ``k`` rows (place, query_id, vec_id, score) of each query from every task."""
    shared = vectors.sparkSession.sparkContext.broadcast((asked.places, asked.ids, asked.vectors, asked.least))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = Queries(*shared.value)
        least = asked.least.copy()
        kept = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        for batch in batches:
            if not batch.num_rows:
                continue
            bucket = Bucket(batch.column(0).to_numpy(), matrix_of(batch.column(1), float))
            for query, row, score in bucket.matches(asked, least, k):
                kept = [np.concatenate(x) for x in zip(kept, _best([query, bucket.ids[row], score], k))]
            kept = _best(kept, k)
            last = np.flatnonzero(np.arange(len(kept[0])) - np.searchsorted(kept[0], kept[0]) == k - 1)
            least[kept[0][last]] = np.maximum(least[kept[0][last]], kept[2][last])
        columns = [asked.places[kept[0]], asked.ids[kept[0]], kept[1], kept[2].astype(np.int64)]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["place", "query_id", "vec_id", "score"])

    return vectors.select("vec_id", "vector").mapInArrow(search, "place bigint, query_id bigint, vec_id bigint, score bigint")
