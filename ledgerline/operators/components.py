"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import stored


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _ordered(a: str, b: str) -> list:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def least_connected(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of ``edges`` (a, b): the least node of its connected component.

    Nodes are of any type that Spark can order. Alternating large-star and
    small-star rounds (Kiveris et al., 2014): large-star links every larger
    neighbour of a node to the least node of its neighbourhood, small-star
    links a node and its smaller neighbours to the least of them. Each step is
    a grouped minimum, aggregated before its shuffle so that a node with very
    many neighbours stays cheap, one join and one distinct. The graph shrinks
    to one star per component in a number of rounds that grows with the
    logarithm of the component's size. Each round's edges are stored in
    the session's shared folder; a round that leaves their number and hash as
    they were is the last.
    """
    pairs = stored(edges.where("a != b").select(*_ordered("a", "b")).distinct())
    before = None
    while True:
        mark = tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())
        if mark == before or mark[0] == 0:
            break
        before = mark
        directed = _both_ways(pairs)
        least = directed.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = directed.join(least, "a").where("b > a").select(*_ordered("b", "m")).distinct()
        smaller = _both_ways(large).where("b < a")
        lowest = smaller.groupBy("a").agg(F.min("b").alias("m"))
        linked = smaller.join(lowest, "a").select(F.col("b").alias("v"), "m")
        linked = linked.unionByName(lowest.select(F.col("a").alias("v"), "m"))
        pairs = stored(linked.where("v != m").select(*_ordered("v", "m")).distinct())
    return _both_ways(pairs).groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label"))
