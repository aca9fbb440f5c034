"""Groups of documents with nearly the same words."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import attached, map_slices
from ledgerline.llm.words import SPACED, Words, byte_table, mix, signed
from ledgerline.operators.components import least_connected
from ledgerline.session import settled, stored

_TABLE = byte_table(SPACED, lower=True)
#: A set of n shingles must share n / PREFIX of them in its prefix.
PREFIX = 20
#: Parts of a set that may be left out, for each that may differ from a similar set's.
SPARE = 0.5
#: Documents of one cluster that are compared with as many others at a time, and their shingles.
BLOCK, BLOCK_SHINGLES = 1024, 8 << 20
#: Shared words that are compared at a time.
COLUMNS = 4096


def shingle_sets(texts: pa.Array, shingle: int) -> list[np.ndarray]:
    """The distinct runs of ``shingle`` words of each text, as sorted hashes; a shorter text is one run."""
    words = Words(texts, _TABLE)
    counts = words.counts()
    at, hashes = words.windows(shingle)
    first = np.searchsorted(at, words.first)
    sets = []
    short = {n: dict(zip(*(x.tolist() for x in words.windows(n)))) for n in set(counts[counts < shingle].tolist()) if n}
    for i, n in enumerate(counts.tolist()):
        if n >= shingle:
            own = np.sort(hashes[first[i] : first[i + 1]])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            sets.append(np.array([short[n][int(words.first[i])]] if n else [], np.uint64))
    return sets


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0] + [len(a) for a in arrays]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(signed(np.concatenate([np.zeros(0, np.uint64), *arrays]))))


def _matches(size: int, percent: int) -> int:
    """The least number of shared shingles of a set of ``size`` and any similar set."""
    return -(-size * percent // 100)


def _signatures(documents: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Size, two checksums and prefix of every document's set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column(2), shingle)
            sums = [np.add.reduce(s, dtype=np.uint64) for s in sets]
            xors = [np.bitwise_xor.reduce(mix(s), initial=np.uint64(0), dtype=np.uint64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array([len(s) for s in sets], pa.int32()),
                    *(pa.array(signed(np.array(x, np.uint64))) for x in (sums, xors)),
                    _lists([s[: len(s) - _matches(len(s), percent) + max(1, len(s) // PREFIX)] for s in sets]),
                ],
                names=["doc_id", "text_key", "size", "sum", "xor", "prefix"],
            )

    return documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text").transform(
        map_slices, sign, "doc_id bigint, text_key bigint, size int, sum bigint, xor bigint, prefix array<bigint>"
    )


def _sharing(sets: DataFrame, percent: int) -> DataFrame:
    """(doc_id) of the sets that have enough prefix shingles in common with any others."""
    tokens = sets.select("doc_id", "size", F.explode("prefix").alias("token"))
    frequent = tokens.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    least = F.greatest(F.lit(1), F.floor(F.floor(F.col("size") * percent / 100) / PREFIX))
    shared = tokens.join(frequent, "token").groupBy("doc_id", "size").agg(F.count("*").alias("shared"))
    return shared.where(F.col("shared") >= least).select("doc_id").distinct()


def _band_width(percent: int) -> float:
    """Similar sets are in the same band of log(size) / width, or in neighbouring ones."""
    return -math.log(percent / 100 - 1e-6)


def part_keys(tokens: np.ndarray, percent: int) -> list[tuple[int, np.ndarray]]:
    """Lists of keys of a set, given as sorted hashes, each with the number of keys that may be left out.

    Sets of up to ``most`` shingles that are similar differ in ``apart`` of
    them at the most. So if the range of hashes is cut into more parts than
    that, the sets have the same shingles in some parts, of which a key is
    made. There are ``spare`` more parts, so that each set can leave out that
    many: if both begin with the most frequent keys, the rarest one in common
    stays on both sides. Parts without shingles count as left out; a set with
    even more of those also has the shingles of its prefix as keys. The larger
    of two sets decides on the parts, hence a list for a set's own band of
    sizes and one for the next.
    """
    size, width = len(tokens), _band_width(percent)
    if not size:
        return []
    own = math.floor(math.log(size) / width) + 1
    mixed, lists = mix(tokens), []
    for band in (own, own + 1):
        most = int(math.exp(band * width) * (1 + 1e-9))
        apart = 2 * most * (100 - percent) // (100 + percent)
        spare = 1 + int(apart * SPARE)
        parts = apart + 1 + spare
        part = ((tokens >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        mark = np.uint64(band << 32)
        empty = parts - len(first)
        lists.append((max(0, spare - empty), mix(np.add.reduceat(mixed, first) ^ mix(part[first] + mark))))
        if empty > spare:
            lists.append((0, mix(tokens[: size - _matches(size, percent) + 1] + mark)))
    return lists


def _clusters(documents: DataFrame, signed_sets: DataFrame, keys: DataFrame, shingle: int, percent: int) -> DataFrame:
    """(doc_id, cluster) of those sets that ``keys`` (doc_id, text_key) names and that may be similar to another one; similar sets are in the same cluster.

    Sets are ordered by hash. Similar ones share ``matches`` shingles or more,
    so their prefixes of ``size - matches + m`` share at least ``m``. Most
    sets have too few shingles in their prefix that any other set has. Those
    that are left are in a cluster if they have one of their ``part_keys`` in
    common, the most frequent ones left out. Single shingles wouldn't do: the
    more texts there are, the more of them are connected by common phrases, in
    the end nearly all.
    """
    named = ["doc_id", "text_key"]
    left = stored(keys.join(_sharing(signed_sets.join(keys, named, "left_semi"), percent), "doc_id", "left_semi"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), shingle))
            lists = [(i, n, *keys) for i, s in sets for n, keys in enumerate(part_keys(s, percent))]
            ids, numbers, spare, found = zip(*lists)
            sizes = [len(k) for k in found]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(np.array(ids, np.int64), sizes)),
                    *(pa.array(np.repeat(np.array(x, np.int32), sizes)) for x in (numbers, spare)),
                    pa.array(signed(np.concatenate(found))),
                ],
                names=["doc_id", "list", "spare", "key"],
            )

    parts = (
        attached(documents, left, "inner", few=True)
        .select("__found.doc_id", "text")
        .transform(map_slices, cut, "doc_id bigint, list int, spare int, key bigint")
    )
    order = Window.partitionBy("doc_id", "list").orderBy(F.desc("n"), "key")
    kept = stored(
        parts.withColumn("n", F.count("*").over(Window.partitionBy("key")))
        .where("n > 1")
        .withColumn("place", F.row_number().over(order))
        .where("place > spare")
        .select("doc_id", "key")
    )
    centres = kept.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("z")).where("a < z")
    edges = kept.join(centres, "key").select("a", F.col("doc_id").alias("b"))
    return least_connected(edges).select(F.col("node").alias("doc_id"), F.col("label").alias("cluster"))


def _similar_pairs(
    first: list[np.ndarray], second: list[np.ndarray] | None, percent: int, within: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """(i, j): each set that is similar to others, and the first set it is connected with, itself left out.

    With ``second``, pairs across the two lists are compared, and those of the first list if ``within``.
    """
    sets = first + (second or [])
    n, sizes = len(sets), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, token, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    new = np.cumsum(seen > 1) - 1
    common = seen[token] > 1
    owner, token = owner[common], new[token[common]]
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    shared = np.zeros((n, n), np.float32)
    for low in range(0, int(token[-1]) + 1 if len(token) else 0, COLUMNS):
        a, b = np.searchsorted(token, [low, low + COLUMNS])
        table = np.zeros((n, min(COLUMNS, int(token[-1]) + 1 - low)), np.float32)
        table[owner[a:b], token[a:b] - low] = 1
        shared += table @ table.T
    linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    if second is not None:
        linked[len(first) :, len(first) :] = False
        linked[: len(first), : len(first)] &= within
    np.fill_diagonal(linked, True)
    label, before = np.arange(n), None
    while before is None or (label != before).any():
        before, label = label, np.where(linked, label[None, :], n).min(1)
    moved = np.flatnonzero(label != np.arange(n))
    return moved, label[moved]


def _blocks(clusters: DataFrame, percent: int) -> DataFrame:
    """Add each document's ``block`` in its cluster, and the ``others`` it is compared with.

    A cluster of up to ``BLOCK`` documents and ``BLOCK_SHINGLES`` is one
    block. In a larger one, sizes are put into bands, so that similar sets are
    in the same band or in neighbouring ones, and a band with many documents,
    or long ones, is split by hash. A
    block's own documents are compared when it meets the next block.
    """
    band = F.floor(F.log("size") / _band_width(percent)).cast("int") + 1
    load = F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_SHINGLES)
    counts = clusters.groupBy("cluster", band.alias("band")).agg(load.alias("load"))
    parts = counts.groupBy("cluster").agg(F.ceil(F.max("load")).cast("int").alias("parts"), F.sum("load").alias("load"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    alone = F.col("load") <= 1
    near = F.sequence((band - 1) * F.col("parts"), (band + 2) * F.col("parts") - 1)
    return (
        clusters.join(parts, "cluster")
        .withColumn("block", F.when(alone, 0).otherwise(band * F.col("parts") + part))
        .withColumn("others", F.when(alone, F.array(F.lit(0))).otherwise(F.array_remove(near, F.col("block"))))
        .select("doc_id", "text_key", "cluster", "block", "others")
    )


def _links(documents: DataFrame, clusters: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Edges (a, b) that connect what is similar within each cluster, not every similar pair."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], _lists(shingle_sets(batch.column(4), shingle))],
                names=["doc_id", "cluster", "block", "others", "tokens"],
            )

    sets = (
        attached(documents, clusters, "inner", few=True)
        .select(*(f"__found.{c}" for c in ("doc_id", "cluster", "block", "others")), "text")
        .transform(map_slices, read, "doc_id bigint, cluster bigint, block int, others array<int>, tokens array<bigint>")
    )
    paired = (
        sets.withColumn("other", F.explode("others"))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("others", "other")
    )

    def compare(group: pa.Table) -> pa.Table:
        block = group["block"].to_numpy()
        ids = group["doc_id"].to_numpy()
        flat = group["tokens"].combine_chunks()
        flat = flat if isinstance(flat, pa.ListArray) else pa.concat_arrays(flat.chunks)
        ends = flat.offsets.to_numpy()
        values = flat.values.to_numpy()
        sets = [values[a:b] for a, b in zip(ends[:-1], ends[1:])]
        low, high = group["low"][0].as_py(), group["high"][0].as_py()
        one, two = np.flatnonzero(block == low), np.flatnonzero(block == high)
        across = [sets[i] for i in two] if low != high else None
        order = one if across is None else np.concatenate([one, two])
        i, j = _similar_pairs([sets[k] for k in one], across, percent, within=high == low + 1)
        return pa.table({"a": ids[order[j]], "b": ids[order[i]]})

    return paired.groupBy("cluster", "low", "high").applyInArrow(compare, "a bigint, b bigint")


def similar_groups(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group ``documents`` (doc_id, text) whose sets of word runs are similar, directly or through others.

    A text's set holds its distinct runs of ``shingle`` words, split at white
    space, A-Z in lower case; a shorter text is one run. Two texts are similar
    when the shingles in both are at least ``percent`` of those in either.
    Returns (doc_id, text_key, n_shingles, group): the least doc_id that can be
    reached, and text_key, the text's ``xxhash64``. A text without words has
    an empty set and is alone. Rows that share a doc_id count as connected;
    one without a doc_id only joins the group of equal sets.

    Equal sets are compared once, by their first document. What may be similar
    is put into clusters (see ``_clusters``), and
    whole sets are compared only within a cluster, in blocks (see ``_blocks``).
    Each pair of blocks gives as many links as it takes to connect its
    documents, never all similar pairs.
    """
    signed_sets = stored(_signatures(documents, shingle, percent))
    keys = ["size", "sum", "xor"]
    named = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_key"))
    equal = stored(signed_sets.where("size > 0").groupBy(*keys).agg(F.min(named).alias("head"))).where("head is not null")
    heads = equal.select("head.doc_id", "head.text_key", "size")

    def blocks() -> DataFrame:
        clusters = _clusters(documents, signed_sets, heads.select("doc_id", "text_key"), shingle, percent)
        return _blocks(heads.join(clusters, "doc_id"), percent)

    clusters = settled(documents.sparkSession, blocks)
    groups = least_connected(_links(documents, clusters, shingle, percent))
    labels = (
        equal.select(*keys, F.col("head.doc_id").alias("node"))
        .join(groups, "node", "left")
        .select(*keys, F.coalesce("label", "node").alias("group"))
    )
    return signed_sets.drop("prefix").join(labels, keys, "left").select(
        "doc_id", "text_key", F.col("size").cast("long").alias("n_shingles"), F.coalesce("group", "doc_id").alias("group")
    )
