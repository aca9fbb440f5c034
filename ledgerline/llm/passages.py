"""Removal of passages that repeat across documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.similar import _lists
from ledgerline.llm.tables import attached, map_slices
from ledgerline.llm.words import SPACED, Words, byte_table, mix, signed, sliding
from ledgerline.session import stored

_TABLE = byte_table(SPACED)
#: Words in an anchor.
ANCHOR = 8


def anchors(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of the anchors of each text: equal runs of ``length`` words have an equal anchor at the same place.

    An anchor is a run of ``ANCHOR`` words with the least hash of all those in
    some run of ``length`` words.
    """
    at, hashes = words.windows(ANCHOR)
    width = length - ANCHOR + 1
    if len(at) < width:
        return at[:0], hashes[:0]
    owner = np.searchsorted(words.first, at, "right")
    least = np.where(owner[: len(at) - width + 1] == owner[width - 1 :], sliding(hashes, width), 0)
    edge = np.zeros(width - 1, np.uint64)
    chosen = sliding(np.concatenate([edge, least, edge]), width, np.maximum) == hashes
    return at[chosen], hashes[chosen]


def _marks(documents: DataFrame, length: int) -> DataFrame:
    """Number of words, two checksums of their sequence, and anchors of every document."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch.column(2), _TABLE)
            place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], words.counts())
            placed = np.append(mix(words.hashes + mix(place.astype(np.uint64))), np.uint64(0))
            full = words.counts() > 0
            both = []
            for ufunc in (np.add, np.bitwise_xor):
                both.append(np.zeros(batch.num_rows, np.uint64))
                if full.any():
                    both[-1][full] = ufunc.reduceat(placed, words.first[:-1][full])
            at, hashes = anchors(words, length)
            ends = np.searchsorted(at, words.first)
            rows = list(zip(ends[:-1], ends[1:]))
            start = np.repeat(words.first[:-1], np.diff(ends))
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:2],
                    pa.array(words.counts().astype(np.int32)),
                    *(pa.array(signed(x)) for x in both),
                    _lists([hashes[a:b] for a, b in rows]),
                    _lists([(at - start).astype(np.uint64)[a:b] for a, b in rows]),
                ],
                names=["doc_id", "text_key", "words", "sum", "xor", "anchors", "places"],
            )

    return documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text").transform(
        map_slices,
        mark,
        "doc_id bigint, text_key bigint, words int, sum bigint, xor bigint, anchors array<bigint>, places array<bigint>",
    )


def _factors(documents: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """Runs of ``length`` words around the anchors of each document that start in an earlier one: (doc_id, text_key, starts)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch.column(3), _TABLE)
            near = batch.column(2)
            ends = near.offsets.to_numpy()
            place = near.values.to_numpy()[ends[0] : ends[-1]] + np.repeat(words.first[:-1], np.diff(ends))
            change = np.zeros(len(words.hashes) + 2, np.int32)
            owner_start = np.repeat(words.first[:-1], np.diff(ends))
            np.add.at(change, np.maximum(place + ANCHOR - length, owner_start), 1)
            np.add.at(change, place + 1, -1)
            wanted = np.cumsum(change) > 0
            at, hashes = words.windows(length)
            chosen = wanted[at]
            at, hashes = at[chosen], hashes[chosen]
            owner = np.searchsorted(words.first, at, "right") - 1
            for low in range(0, len(at), 100_000):
                part = slice(low, low + 100_000)
                rows = pa.array(owner[part])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(rows),
                        batch.column(1).take(rows),
                        pa.array((at - words.first[owner])[part].astype(np.int32)),
                        pa.array(signed(hashes[part])),
                    ],
                    names=["doc_id", "text_key", "start", "run"],
                )

    runs = stored(
        attached(documents, places, "inner")
        .select("__found.doc_id", "__found.text_key", "__found.places", "text")
        .transform(map_slices, read, "doc_id bigint, text_key bigint, start int, run bigint")
    )
    first = runs.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return (
        runs.join(first, "run")
        .where("doc_id > first")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list("start").alias("starts"))
    )


def remove_repeated_passages(documents: DataFrame, length: int = 50) -> DataFrame:
    """Remove from each text the words in any run of ``length`` words that starts in a document with a smaller doc_id, too.

    Words are parted by white space and compared as they are. All runs are
    judged on ``documents`` as given. Returns (doc_id, n_words, n_removed,
    text) for every row, where ``text`` holds the words that stay, joined by
    single spaces; a null text has none. Rows without a doc_id lose nothing,
    nor do rows with the same doc_id to each other. Other columns are ignored.

    Documents are parsed against the collection as in relative Lempel-Ziv
    compression: a factor grows for as long as the words read on like an
    earlier document. The reference is indexed by anchors, about one in 22
    words, which equal runs share. Where a document has no anchor in common
    with another one, no factor can be long enough. Around the others, every
    run is looked up in the index of runs, dealt out by hash into blocks; so
    factors are also found where they meet. Documents whose words all equal
    an earlier one's are one factor each and are not indexed again.
    """
    marks = stored(_marks(documents, length))
    named = marks.where("doc_id is not null").where(F.col("words") >= length)
    sequence = ["words", "sum", "xor"]
    originals = stored(named.groupBy(*sequence).agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("last")))
    copied = originals.where("original < last")
    copies = named.join(copied, sequence).where("doc_id > original").select("doc_id", "text_key").distinct()
    copies = stored(copies)
    heads = named.join(copies, ["doc_id", "text_key"], "left_anti")
    found = heads.select("doc_id", "text_key", F.explode(F.arrays_zip("anchors", "places")).alias("x")).select(
        "doc_id", "text_key", F.col("x.anchors").alias("anchor"), F.col("x.places").alias("place")
    )
    shared = found.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("z")).where("a < z")
    places = stored(
        found.join(shared, "anchor").groupBy("doc_id", "text_key").agg(F.collect_set("place").alias("places"))
    )
    none = F.lit(None).cast("array<int>")
    factors = stored(
        _factors(documents, places, length).unionByName(copies.select("doc_id", "text_key", none.alias("starts")))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            for text, found, starts in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                words = (text or b"").split()
                kept = words
                if found and starts is None:
                    kept = []
                elif found:
                    change = np.zeros(len(words) + 1, np.int32)
                    np.add.at(change, starts, 1)
                    np.add.at(change, np.array(starts) + length, -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
                texts.append(b" ".join(kept))
                counts.append(len(words))
                removed.append(len(words) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(counts, pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array(texts, pa.binary()).cast(pa.string()),
                ],
                names=["doc_id", "n_words", "n_removed", "text"],
            )

    return (
        attached(documents, factors)
        .select("doc_id", F.col("text").cast("binary"), F.col("__found").isNotNull().alias("found"), "__found.starts")
        .transform(map_slices, cut, "doc_id bigint, n_words bigint, n_removed bigint, text string")
    )
