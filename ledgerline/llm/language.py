"""Language identification by rank-order profiles of letter n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import map_slices
from ledgerline.llm.words import text_bytes

#: Letters in lower case; any other ASCII character parts words and is one symbol.
_SYMBOL = np.array([b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)], np.int64)
UNKNOWN = "und"


def gram_counts(texts: pa.Array, owners: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(owner, gram, count) of the one- to three-byte grams of each text, ordered by owner and gram.

    ``owners`` puts texts together; by default each text is its own. Runs of
    spaces are kept out, so punctuation and layout hardly count.
    """
    data, at = text_bytes(texts)
    owners = np.arange(len(texts)) if owners is None else owners
    symbols = _SYMBOL[data]
    text = np.repeat(np.arange(len(texts)), np.diff(at))
    keep = np.ones(len(symbols), bool)
    keep[1:] = (symbols[1:] != 32) | (symbols[:-1] != 32) | (text[1:] != text[:-1])
    symbols, text = symbols[keep], text[keep]
    owner = owners[text] << 26
    grams = [owner[symbols != 32] | symbols[symbols != 32]]
    same = text[1:] == text[:-1]
    two = (symbols[:-1] << 8) | symbols[1:]
    grams.append((owner[1:] | (1 << 24) | two)[same])
    grams.append((owner[2:] | (2 << 24) | (two[:-1] << 8) | symbols[2:])[same[1:] & same[:-1]])
    keys = np.sort(np.concatenate(grams))
    begins = np.flatnonzero(np.concatenate([[len(keys) > 0], keys[1:] != keys[:-1]])[: len(keys)])
    counts = np.diff(np.append(begins, len(keys)))
    return keys[begins] >> 26, keys[begins] & ((1 << 26) - 1), counts


def language_profiles(labelled: DataFrame, size: int = 400) -> pd.DataFrame:
    """The ``size`` most frequent grams of each lang of ``labelled`` (text, lang), ranked.

    Counts cover every labelled text. Ties go to the smaller gram. Rows
    without text or lang add nothing. The result has ``size`` rows a language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(1).dictionary_encode()
            owner, gram, n = gram_counts(batch.column(0), langs.indices.to_numpy(zero_copy_only=False).astype(np.int64))
            names = langs.dictionary.take(pa.array(owner))
            yield pa.RecordBatch.from_arrays([names, pa.array(gram), pa.array(n)], names=["lang", "gram", "n"])

    counts = (
        labelled.select("text", "lang").dropna().transform(map_slices, count, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < size)
    return top.select("lang", "gram", "rank").toPandas()


def _has_letter(text: str | None) -> bool:
    return text is not None and (text.isalpha() or any(c.isalpha() for c in text))


def identify_language(documents: DataFrame, profiles: pd.DataFrame) -> DataFrame:
    """Predict ``lang_pred`` for each of ``documents`` (doc_id, text) from the text alone.

    A text's most frequent grams are compared with each language's profile:
    the out-of-place distance adds up how far each gram's rank is from its
    rank there, or the profile's size if it is missing. The smallest distance
    wins, ties going to the first language by name. ``score`` is 1 for equal
    ranks and 0 for no gram in common. A text that is null or has no letter,
    and any text when there are no profiles, is ``und`` with score 0. Whole
    texts count; repeated rows are each judged, other columns ignored.
    """
    langs = sorted(profiles["lang"].unique())
    size = int(profiles["rank"].max()) + 1 if langs else 1
    grams = np.sort(profiles["gram"].unique().astype(np.int64))
    ranks = np.full((len(grams) + 1, len(langs)), -1, np.int64)
    for column, lang in enumerate(langs):
        own = profiles[profiles["lang"] == lang]
        ranks[np.searchsorted(grams, own["gram"].to_numpy(np.int64)), column] = own["rank"]

    def judge(texts: pa.Array) -> tuple[list[str], np.ndarray]:
        owner, gram, n = gram_counts(texts)
        order = np.argsort((owner << 32) - n, kind="stable")
        owner, gram = owner[order], gram[order]
        rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
        top = rank < size
        owner, gram, rank = owner[top], gram[top], rank[top]
        row = np.minimum(np.searchsorted(grams, gram), len(grams) - 1)
        there = np.where((grams[row] == gram)[:, None], ranks[row], -1)
        out = np.where(there < 0, size, np.abs(there - rank[:, None]))
        totals = np.stack([np.bincount(owner, out[:, c], len(texts)) for c in range(len(langs))], 1)
        worst = np.maximum(np.bincount(owner, minlength=len(texts)), 1) * size
        return [langs[i] for i in totals.argmin(1)], 1 - totals.min(1) / worst

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            lettered = np.array([_has_letter(t) for t in texts.to_pylist()], bool)
            if langs:
                names, scores = judge(texts)
            else:
                names, scores, lettered = [UNKNOWN] * len(texts), np.zeros(len(texts)), lettered & False
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([x if ok else UNKNOWN for x, ok in zip(names, lettered)]),
                    pa.array(np.where(lettered, scores, 0.0)),
                ],
                names=["doc_id", "lang_pred", "score"],
            )

    return documents.select("doc_id", "text").transform(map_slices, predict, "doc_id bigint, lang_pred string, score double")
