"""Removal of line runs that repeat earlier ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import attached, map_slices
from ledgerline.llm.words import SPACED, Words, byte_table, mix, signed, windows
from ledgerline.session import settled, stored

_TABLE = byte_table(SPACED)


def text_lines(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """(text, line, words, hash) of each line that has words; white space around words is ignored."""
    words = Words(texts, _TABLE)
    if not len(words.starts):
        return (np.zeros(0, np.int64),) * 4
    feeds = np.concatenate([[0], np.cumsum(words.data == 10)])
    owner, line = words.owners(), feeds[words.starts]
    new = np.flatnonzero(np.concatenate([[True], (line[1:] != line[:-1]) | (owner[1:] != owner[:-1])]))
    counts = np.diff(np.append(new, len(line)))
    place = np.arange(len(line)) - np.repeat(new, counts)
    value = np.add.reduceat(mix(words.hashes + mix(place.astype(np.uint64))), new)
    return owner[new], line[new] - feeds[words.text_starts[owner[new]]], counts, signed(mix(value))


def least_runs(owner: np.ndarray, words: np.ndarray, value: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """(first line, line after the last, hash) of the shortest runs with ``min_words`` from, and up to, each line."""
    least = max(min_words, 1)
    sums = np.concatenate([[0], np.cumsum(words)])
    lines = np.arange(len(words))
    ends = np.searchsorted(sums, sums[:-1] + least)
    starts = np.searchsorted(sums, sums[1:] - least, "right") - 1
    start, end = np.concatenate([lines, starts]), np.concatenate([ends, lines + 1])
    inside = (start >= 0) & (end <= len(words))
    start, end = start[inside], end[inside]
    inside = owner[start] == owner[end - 1]
    start, end = np.unique(np.stack([start[inside], end[inside]]), axis=1)
    bounds = np.append(np.flatnonzero(np.diff(owner, prepend=-1)), len(owner))
    hashes, found = np.zeros(len(words), np.uint64), np.zeros(len(start), np.uint64)
    for length in np.unique(end - start).tolist():
        at, hashed = windows(value.view(np.uint64), bounds, length)
        hashes[at] = hashed
        chosen = end - start == length
        found[chosen] = hashes[start[chosen]]
    return start, end, signed(found)


def repeated_line_runs(documents: DataFrame, min_words: int = 8) -> DataFrame:
    """The line runs of ``documents`` (doc_id, text) that also start earlier, by doc_id and then line.

    Returns (doc_id, text_key, ``spans``): the ranges of lines to delete,
    counted from 0, where text_key is the text's ``xxhash64``. Lines without
    words are skipped over, and white space within a line doesn't count. Runs
    of any number of lines count if they have ``min_words`` or more, so a
    short line goes only as part of a longer repeat. Rows without doc_id or
    words have no ranges; equal rows are never each other's copies.

    Only the shortest runs with enough words are compared, from each line on
    and up to each line. That finds all: every line of a longer repeat lies in
    one of these that is within the repeat, and so is repeated as well. They
    have at most ``min_words`` lines. Spark takes each run's first place
    before it shuffles; the join that hands it back is split when a run is
    very frequent.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, line, words, value = text_lines(batch.column(2))
            start, end, run = least_runs(owner, words, value, min_words)
            ids = [batch.column(i).take(pa.array(owner[start])) for i in (0, 1)]
            ints = [pa.array(x.astype(np.int32)) for x in (line[start], line[end - 1])]
            yield pa.RecordBatch.from_arrays([*ids, *ints, pa.array(run)], names=["doc_id", "text_key", "line", "last", "run"])

    texts = documents.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    runs = stored(texts.transform(map_slices, read, "doc_id bigint, text_key bigint, line int, last int, run bigint"))
    place = F.struct("doc_id", "text_key", "line")
    first = runs.groupBy("run").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = runs.join(first, "run").where(F.col("first") < place)
    return _merged(later.groupBy("doc_id", "text_key", "line").agg(F.max("last").alias("last")))


def _merged(ranges: DataFrame) -> DataFrame:
    """Join ranges that overlap or touch, and list them by text."""
    text = Window.partitionBy("doc_id", "text_key").orderBy("line")
    reached = F.max("last").over(text.rowsBetween(Window.unboundedPreceding, -1))
    return (
        ranges.withColumn("new", (F.coalesce(reached, F.lit(-2)) < F.col("line") - 1).cast("int"))
        .withColumn("run", F.sum("new").over(text))
        .groupBy("doc_id", "text_key", "run")
        .agg(F.min("line").alias("start"), (F.max("last") + 1).alias("end"))
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )


def delete_repeated_lines(documents: DataFrame, min_words: int = 8) -> DataFrame:
    """``documents`` with repeated line runs deleted from ``text``; the first copy of each stays.

    All rows and columns are kept; a text of which nothing is left is empty.
    See ``repeated_line_runs`` for what is deleted.
    """
    found = settled(documents.sparkSession, lambda: repeated_line_runs(documents, min_words))
    spans = F.array_sort(F.col("__found.spans"))
    starts, ends = spans["start"], spans["end"]

    def between(lines: Column) -> Column:
        """The lines from each deleted range's end to the next one's start."""
        first, last = F.concat(F.array(F.lit(0)), ends), F.concat(starts, F.array(F.size(lines)))
        return F.flatten(F.zip_with(first, last, lambda i, j: F.slice(lines, i + 1, j - i)))

    # Inside a lambda the text is split once, not for each range.
    kept = F.transform(F.array(F.split("text", "\n")), between)[0]
    text = F.when(F.col("__found").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return attached(documents, found).withColumn("text", text).drop("__found")
