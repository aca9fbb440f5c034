"""Search for benchmark passages in training documents."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import map_slices
from ledgerline.llm.words import ALPHANUMERIC, Words, byte_table
from ledgerline.session import stored

#: Benchmark text whose windows are held in memory at a time.
BLOCK_BYTES = 16 << 20
_TABLE = byte_table(ALPHANUMERIC, lower=True)
SCHEMA = "doc_id bigint, text string, n_words bigint, spans array<struct<start:int,end:int>>, items array<string>"


def _phrase(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: int, n: int) -> bytes:
    """``n`` words as compared: lower case, single spaces."""
    places = zip(starts[first : first + n].tolist(), ends[first : first + n].tolist())
    return b" ".join(data[start:end].tobytes() for start, end in places).lower()


def index_passages(items: list[tuple[str | None, str]], n: int) -> tuple:
    """The items' ids, the first word of each, their words (bytes, starts, ends), and their windows by length.

    Windows are two arrays: sorted hashes, and the word that each window
    begins with. So the index takes about five times the text it is of.
    """
    words = Words(pa.array([text for _, text in items], pa.string()), _TABLE)
    lengths = np.minimum(words.counts(), n)
    found = {}
    for length in np.unique(lengths[lengths > 0]).tolist():
        at, hashes = words.windows(length)
        own = lengths[np.searchsorted(words.first, at, "right") - 1] == length
        at, hashes = at[own], hashes[own]
        order = np.argsort(hashes, kind="stable")
        found[length] = hashes[order], at[order].astype(np.int32)
    text = words.data, words.starts.astype(np.int32), words.ends.astype(np.int32)
    return [item for item, _ in items], words.first, text, found


class PassageSearch:
    """Finds indexed windows in texts; a table of hash prefixes rules out most places at once."""

    def __init__(self, items: list[str | None], first: np.ndarray, text: tuple, windows: dict[int, tuple]):
        self.items, self.first, self.text, self.windows, self.filters = items, first, text, windows, {}
        for length, (hashes, _) in windows.items():
            self.filters[length] = np.zeros(1 << 22, bool)
            self.filters[length][hashes >> np.uint64(42)] = True
        self.behind = lru_cache(1 << 14)(self._behind)

    def _behind(self, length: int, value: int) -> dict[bytes, set[str]]:
        """The exact windows with a hash, and the items that each is from: none if they have no id."""
        hashes, places = self.windows[length]
        low, high = (np.searchsorted(hashes, np.uint64(value), side) for side in ("left", "right"))
        found: dict[bytes, set[str]] = defaultdict(set)
        for place in places[low:high].tolist():
            item = self.items[int(np.searchsorted(self.first, place, "right")) - 1]
            found[_phrase(*self.text, place, length)].update({item} - {None})
        return dict(found)

    def hits(self, words: Words) -> Iterator[tuple[int, int, set[str]]]:
        """(first word, length, items) of each window that occurs, verified word by word."""
        for length, (known, _) in self.windows.items():
            at, hashes = words.windows(length)
            maybe = np.flatnonzero(self.filters[length][hashes >> np.uint64(42)])
            near = np.minimum(np.searchsorted(known, hashes[maybe]), len(known) - 1)
            same = maybe[known[near] == hashes[maybe]]
            for first, value in zip(at[same].tolist(), hashes[same].tolist()):
                phrase = _phrase(words.data, words.starts, words.ends, first, length)
                if (items := self.behind(length, value).get(phrase)) is not None:
                    yield first, length, items


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_passages(documents: DataFrame, benchmark: DataFrame, n: int = 10) -> DataFrame:
    """Mark the words of ``documents`` (doc_id, text) that occur in ``benchmark`` (item_id, text).

    Both sides are compared in lower case, word by word, without punctuation.
    Any ``n`` consecutive words of an item count, and the whole of an item
    that has fewer. Returns for every document its number of words, the merged
    ``spans`` of word positions hit, and the ``items`` they come from. A null
    or empty text has no words; an item without any matches nothing. An item
    whose item_id is null is searched for like any other, but only ``spans``
    show it, as ``items`` can't name it. Repeated rows are each searched,
    other columns ignored.

    The windows of a block of items go to every executor as a hash set, at
    most ``BLOCK_BYTES`` of text at a time (one longer item stands alone);
    a larger benchmark is searched for block after block in the same pass.
    """
    items = stored(benchmark.select(F.col("item_id").cast("string"), F.col("text")).dropna(subset="text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    sc = documents.sparkSession.sparkContext
    found = documents.select(
        "doc_id", "text", F.lit(0).cast("long").alias("n_words"), *(F.lit(None).alias(c) for c in ("spans", "items"))
    )

    def searched(df: DataFrame, block: int) -> DataFrame:
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        index = sc.broadcast(index_passages([tuple(r) for r in chosen.collect()], n))
        last = block == blocks - 1

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = PassageSearch(*index.value)
            for batch in batches:
                words = Words(batch.column(1), _TABLE)
                spans = [[(s["start"], s["end"]) for s in x or ()] for x in batch.column(3).to_pylist()]
                names = [set(x or ()) for x in batch.column(4).to_pylist()]
                for first, length, item in passages.hits(words):
                    row = int(np.searchsorted(words.first, first, "right")) - 1
                    spans[row].append((first - int(words.first[row]), first - int(words.first[row]) + length))
                    names[row] |= item
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.nulls(batch.num_rows, pa.string()) if last else batch.column(1),
                        pa.array(words.counts(), pa.int64()),
                        pa.array(
                            [[{"start": s, "end": e} for s, e in _merged(x)] for x in spans],
                            pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])),
                        ),
                        pa.array([sorted(x) for x in names], pa.list_(pa.string())),
                    ],
                    names=["doc_id", "text", "n_words", "spans", "items"],
                )

        return df.transform(map_slices, search, SCHEMA)

    found = found.select(
        "doc_id", "text", "n_words", F.col("spans").cast("array<struct<start:int,end:int>>"), F.col("items").cast("array<string>")
    )
    return reduce(searched, range(blocks), found).drop("text")
