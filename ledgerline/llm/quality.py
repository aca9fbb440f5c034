"""Text quality by a Kneser-Ney model of the words of trusted text, and of the spelling of new ones."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import map_slices, small_side, stored_in_parts
from ledgerline.llm.words import ALPHANUMERIC, Words, byte_table, signed, text_bytes
from ledgerline.session import settled, stored

ORDER = 4
#: Classes of bytes: a text's start, a-z, capitals, digits, spaces, line feeds, full stop, comma, other
#: punctuation, other symbols, first bytes beyond ASCII, and eight classes of the bytes that follow those.
CLASSES = 44
#: Grams whose weights every task holds, and the bits that tell which grams there are (16 MB).
FREQUENT, SEEN_BITS = 1_000_000, 27
#: Text that a task scores at a time; the arrays for it take many times as much.
SCORED_BYTES = 1 << 18
#: Marks before the first and after the last word of a text.
START, END = np.uint64(0x5BD1E9955BD1E995), np.uint64(0x2545F4914F6CDD1D)
_WORDS = byte_table(ALPHANUMERIC)
MEASURES = ("surprise", "spelling")


def _classes() -> np.ndarray:
    out = np.full(256, 34, np.int32)
    out[97:123] = np.arange(1, 27)
    out[65:91] = 27
    out[48:58] = 28
    out[[9, 11, 12, 13, 32]] = 29
    out[10], out[46], out[44] = 30, 31, 32
    out[[ord(c) for c in "?!;:'\"-()"]] = 33
    out[192:] = 35
    out[128:192] = 36 + np.arange(64) % 8
    return out


_CLASS = _classes()


def gram_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The class of each byte with the three before it, as one number, and where each text begins."""
    data, at = text_bytes(texts)
    own = _CLASS[data]
    codes = own.copy()
    place = np.arange(len(data), dtype=np.int32) - np.repeat(at[:-1], np.diff(at)).astype(np.int32)
    for back in range(1, ORDER):
        before = np.where(place[back:] >= back, own[:-back], 0)
        codes[back:] += before * CLASSES**back
    return codes, at


def _discounts(counts: DataFrame) -> list[float]:
    """The three discounts of modified Kneser-Ney smoothing, from how many grams occur 1 to 4 times."""
    n = counts.agg(*(F.sum((F.col("n") == i).cast("double")) for i in range(1, 5))).first()
    n1, n2, n3, n4 = (max(x or 0, 1.0) for x in n)
    y = n1 / (n1 + 2 * n2)
    return [min(max(d, 0.1), top) for d, top in zip((1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3), (0.9, 1.8, 2.7))]


def train_model(trusted: DataFrame) -> np.ndarray:
    """Log-probabilities of every gram of ``ORDER`` byte classes, learnt from all texts of ``trusted``.

    Every task counts the grams of its texts; Spark adds the counts up. From
    the longest grams down, each shorter gram counts the different classes
    seen before it. Then, from the shortest up, a gram's count is joined with
    its context's counts and with the shorter gram's probability, all dealt
    out by gram. The table has ``CLASSES ** ORDER`` entries however much text
    there is, 15 MB. Null texts add nothing; without any text all grams are
    equally likely.
    """
    size = CLASSES**ORDER

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            grams, n = np.unique(gram_codes(batch.column(0))[0], return_counts=True)
            total[grams] += n
        seen = np.flatnonzero(total)
        for i in range(0, len(seen), 100_000):
            part = seen[i : i + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(total[part])], names=["gram", "n"])

    longest = trusted.select("text").dropna().transform(map_slices, count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    counts = [stored(longest)]
    for order in range(ORDER - 1, 0, -1):
        counts.insert(0, counts[0].groupBy((F.col("gram") % CLASSES**order).alias("gram")).agg(F.count("*").alias("n")))

    lower, table = None, np.full(1, 1.0 / CLASSES)
    for order, grams in enumerate(counts, 1):
        d1, d2, d3 = _discounts(grams)
        discount = F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)
        context = F.expr(f"gram div {CLASSES}").alias("context")
        contexts = grams.groupBy(context).agg(F.sum("n").alias("total"), F.sum(discount).alias("taken"))
        known = grams.withColumn("context", context).join(contexts, "context")
        shorter = F.lit(1.0 / CLASSES)
        if lower is not None:
            known = known.withColumn("suffix", F.col("gram") % CLASSES ** (order - 1)).join(lower, "suffix")
            shorter = F.col("p")
        p = (F.col("n") - discount + F.col("taken") * shorter) / F.col("total")
        level = stored(known.select("gram", p.alias("p"), "context", (F.col("taken") / F.col("total")).alias("left")))
        lower = level.select(F.col("gram").alias("suffix"), "p")
        table = _with_unseen(table, level, order)
    return np.log(table, out=table).astype(np.float32)


def _with_unseen(shorter: np.ndarray, level: DataFrame, order: int) -> np.ndarray:
    """All probabilities of an order: unseen grams get what their context leaves of the shorter gram's."""
    contexts = level.groupBy("context").agg(F.first("left").alias("left")).toArrow()
    left = np.ones(CLASSES ** (order - 1))
    left[contexts["context"].to_numpy()] = contexts["left"].to_numpy()
    out = np.repeat(left, CLASSES)
    out.reshape(-1, len(shorter))[:] *= shorter
    for seen in level.select("gram", "p").toArrow().to_batches():
        out[seen["gram"].to_numpy()] = seen["p"].to_numpy()
    return out


class _Compressed:
    """Bytes of an array that are sent compressed and arrive as they were, so that a task holds them once."""

    def __init__(self, array: np.ndarray):
        self.array = array

    def __reduce__(self) -> tuple:
        return pa.decompress, (pa.compress(np.ascontiguousarray(self.array), codec="zstd", asbytes=True), self.array.nbytes, "zstd")


def _packed(*arrays: np.ndarray) -> list[tuple[str, _Compressed]]:
    """Arrays as they are sent to tasks; each executor keeps a file of them."""
    return [(a.dtype.str, _Compressed(a)) for a in arrays]


def _unpacked(packed: list[tuple[str, pa.Buffer]]) -> list[np.ndarray]:
    return [np.frombuffer(data, kind) for kind, data in packed]


@dataclass
class TextModel:
    """A word model: weights by gram, and what lets a task score most grams without the table.

    ``spelling`` holds the log-probabilities of ``train_model``, ``unknown``
    the log of the chance that a word is new. ``frequent`` are the commonest
    grams with their weights, ``seen`` a bit for each gram there is.
    """

    weights: DataFrame
    spelling: Broadcast
    frequent: Broadcast
    seen: Broadcast
    unknown: float

    def release(self) -> None:
        """Delete what was sent to the executors; the model can't be used any more."""
        for sent in (self.spelling, self.frequent, self.seen):
            sent.destroy()


def _pairs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, word before, word) of every word and of every text's end; the first one follows a start mark."""
    texts = np.arange(len(words.first) - 1)
    owner = np.repeat(texts, words.counts() + 2)
    tokens = np.empty(len(owner), np.uint64)
    tokens[np.arange(len(words.hashes)) + 2 * words.owners() + 1] = words.hashes
    tokens[words.first[:-1] + 2 * texts], tokens[words.first[1:] + 2 * texts + 1] = START, END
    inside = np.flatnonzero(owner[1:] == owner[:-1])
    return owner[inside], tokens[inside], tokens[inside + 1]


def _pair_gram(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return ((before << np.uint64(1)) | (before >> np.uint64(63))) ^ word


def train_words(trusted: DataFrame) -> TextModel:
    """Learn the words of ``trusted`` and which follow each other, without a fixed vocabulary.

    This is a Kneser-Ney model of word pairs, which backs off to single words,
    and for new words to their spelling. A text's log-probability is a sum of
    one weight per gram, be it a word or a pair: a word's weight has its own
    log-probability and what it leaves to unseen successors; a pair's weight
    is what it adds to that. So texts can be scored by one join. The table
    grows with the text; words are told apart by 64-bit hashes.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, before, word = _pairs(Words(batch.column(0), _WORDS))
            _, at, n = np.unique(_pair_gram(before, word), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(signed(before[at])), pa.array(signed(word[at])), pa.array(n)], names=["before", "word", "n"])

    unknown = 0.0

    def learn() -> DataFrame:
        nonlocal unknown
        texts = trusted.select("text").where(F.octet_length("text") > 0)
        pairs = stored(texts.transform(map_slices, count, "before bigint, word bigint, n bigint").groupBy("before", "word").agg(F.sum("n").alias("n")))
        words = stored(pairs.groupBy("word").agg(F.count("*").alias("n")))

        taken = _discount(words)
        total, left = words.agg(F.sum("n"), F.sum(taken)).first()
        unknown = float(np.log(left / total)) if total else 0.0
        single = words.select("word", "n", ((F.col("n") - taken) / F.lit(float(total or 1))).alias("p"))
        taken = _discount(pairs)
        contexts = stored(pairs.groupBy("before").agg(F.sum("n").alias("total"), F.sum(taken).alias("taken")))
        left_over = F.log(F.col("taken") / F.col("total"))
        alone = single.join(contexts, F.col("word") == F.col("before"), "full").select(
            F.coalesce("word", "before").alias("gram"),
            (F.coalesce(F.log("p"), F.lit(0.0)) + F.coalesce(left_over, F.lit(0.0))).cast("float").alias("weight"),
            F.greatest("n", "total").alias("n"),
        )
        p = (F.col("n") - taken + F.col("taken") * F.col("p")) / F.col("total")
        turned = F.shiftleft("before", 1).bitwiseOR(F.shiftrightunsigned("before", 63))

        def weigh(pairs: DataFrame) -> DataFrame:
            return pairs.join(contexts, "before").join(single.drop("n"), "word").select(
                turned.bitwiseXOR(F.col("word")).alias("gram"), (F.log(p) - left_over - F.log("p")).cast("float").alias("weight"), "n"
            )

        return alone.unionByName(stored_in_parts(pairs, "word", weigh))

    weights = settled(trusted.sparkSession, learn)
    sc = trusted.sparkSession.sparkContext
    spelling = sc.broadcast(_packed(train_model(trusted)))
    frequent = sc.broadcast(_packed(*_frequent(weights)))
    return TextModel(weights.select("gram", "weight"), spelling, frequent, sc.broadcast(_packed(_seen(weights))), unknown)


def _discount(counts: DataFrame) -> Column:
    d1, d2, d3 = _discounts(counts)
    return F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)


def _frequent(weights: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """At most ``FREQUENT`` of the commonest grams, in order, and their weights."""
    level = F.floor(F.log2("n") * 8)
    least, held = None, 0
    for row in sorted(weights.groupBy(level.alias("level")).count().collect(), reverse=True):
        held += row[1]
        if held > FREQUENT:
            break
        least = row[0]
    found = weights.where(level >= least if least is not None else F.lit(False)).select("gram", "weight").toArrow()
    grams = found.column(0).to_numpy().view(np.uint64)
    order = np.argsort(grams)
    return grams[order], found.column(1).to_numpy()[order]


def _seen(weights: DataFrame) -> np.ndarray:
    """A bit for the first ``SEEN_BITS`` bits of each gram; it only spares joins, so it may fill up."""
    place = F.shiftrightunsigned("gram", 64 - SEEN_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(gram, {64 - SEEN_BITS}) & 63 as int))")
    found = weights.groupBy(F.shiftrightunsigned(place, 6).cast("int").alias("at")).agg(F.bit_or(bit).alias("bits"))
    out = np.zeros(1 << (SEEN_BITS - 6), np.uint64)
    for part in found.toArrow().to_batches():
        out[part["at"].to_numpy()] = part["bits"].to_numpy().view(np.uint64)
    return out


def surprise(documents: DataFrame, model: TextModel) -> DataFrame:
    """(text_key, surprise, spelling) of each different text that isn't empty; text_key is its ``xxhash64``.

    The surprise is the mean negative log-probability of a byte, whose
    exponential is the perplexity; ``spelling`` is the same if all words are
    taken as new. Tasks add up the weights of frequent grams; the counts of
    the others are joined with the model's table, a share of the texts at a time.
    """
    spelling, frequent, seen, unknown = model.spelling, model.frequent, model.seen, model.unknown

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights = _unpacked(frequent.value)
        (spelt_as,), (bits,) = _unpacked(spelling.value), _unpacked(seen.value)
        for batch in batches:
            keys = batch.column(0).to_numpy()
            words = Words(batch.column(1), _WORDS)
            codes, at = gram_codes(batch.column(1))
            sums = np.concatenate([[0.0], np.cumsum(spelt_as[codes], dtype=np.float64)])
            spelt = sums[words.ends] - sums[words.starts]
            whole = sums[at[1:]] - sums[at[:-1]]
            local = whole - np.bincount(words.owners(), spelt, len(keys))
            owner, before, word = _pairs(words)
            marks = np.arange(len(keys))
            # A word that the model lacks is spelt; a pair that it lacks adds nothing.
            grams = np.concatenate([words.hashes, np.full(len(keys), START), np.full(len(keys), END), _pair_gram(before, word)])
            owner = np.concatenate([words.owners(), marks, marks, owner])
            lacking = np.zeros(len(grams))
            lacking[: len(spelt)] = spelt + unknown
            # In order, neighbours are looked up in the same part of the table, which is several times faster.
            order = np.argsort(grams)
            grams, owner, lacking = grams[order], owner[order], lacking[order]
            if len(known):
                near = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                hit = known[near] == grams
                local += np.bincount(owner[hit], weights[near[hit]], len(keys))
                grams, owner, lacking = grams[~hit], owner[~hit], lacking[~hit]
            place = grams >> np.uint64(64 - SEEN_BITS)
            maybe = (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
            local += np.bincount(owner[~maybe], lacking[~maybe], len(keys))
            grams, owner, lacking = grams[maybe], owner[maybe], lacking[maybe]
            order = np.argsort(owner, kind="stable")
            grams, owner, lacking = grams[order], owner[order], lacking[order]
            new = np.flatnonzero(np.concatenate([[True], (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])])[: len(grams)])
            n = np.diff(np.append(new, len(grams)))
            lacking = np.add.reduceat(lacking, new) if len(new) else lacking
            # Each text's own sum goes along under its key, which is no gram.
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([keys, signed(grams[new])])),
                    pa.array(np.concatenate([keys, keys[owner[new]]])),
                    pa.array(np.concatenate([0 * marks, n]).astype(np.int32)),
                    pa.array(np.concatenate([local, lacking]).astype(np.float32)),
                    pa.array(np.concatenate([whole, 0 * n]).astype(np.float32)),
                    pa.array(np.concatenate([np.diff(at), 0 * n]).astype(np.int32)),
                ],
                names=["gram", "text_key", "n", "lacking", "spelt", "bytes"],
            )

    texts = documents.where(F.octet_length("text") > 0).select(F.xxhash64("text").alias("text_key"), "text")
    value = F.coalesce(F.col("n") * F.col("weight"), F.col("lacking")).cast("double")

    def score(texts: DataFrame) -> DataFrame:
        counts = texts.transform(map_slices, count, "gram bigint, text_key bigint, n int, lacking float, spelt float, bytes int", SCORED_BYTES)
        return (
            counts.join(model.weights, "gram", "left")
            .groupBy("text_key")
            .agg((-F.sum(value) / F.sum("bytes")).alias("surprise"), (-F.sum("spelt") / F.sum("bytes")).alias("spelling"))
        )

    return stored_in_parts(texts, "text_key", score)


def _with_surprise(documents: DataFrame, model: TextModel) -> DataFrame:
    """``documents`` with ``__bytes``, the text's size, and the struct ``__found`` of its ``surprise``, null for a null or empty text."""
    scores = surprise(documents, model)
    found = small_side(scores.select(F.struct("*").alias("__found")), scores)
    keyed = documents.withColumns({"__text_key": F.xxhash64("text"), "__bytes": F.octet_length("text")})
    return keyed.join(found, F.col("__text_key") == F.col("__found.text_key"), "left").drop("__text_key")


@dataclass
class QualityModel:
    """A language model of trusted text, the units of both measures and, by language, what is usual and accepted."""

    text: TextModel
    units: tuple[float, float]
    limits: DataFrame


def _excess(found: Column, usual: Column, size: Column, units: tuple[float, float] = (1.0, 1.0)) -> list[Column]:
    """How far a text is above the usual, in surprise and in spelling, by what both vary by chance."""
    chance = F.sqrt(1 / size + usual["doubt"])
    return [(found[k] - usual[k]) / chance / F.lit(unit) for k, unit in zip(MEASURES, units)]


def fit_quality(trusted: DataFrame, quantile: float = 0.99) -> QualityModel:
    """Learn from all of ``trusted`` (doc_id, text, lang) what good text looks like.

    Two thirds of the documents train the language model. The others, which
    it hasn't seen, set the limits: each language's median surprise, and the
    given quantile of the excess over it. The excess is divided by what the
    mean of a text of its length, and a median of so few texts, vary by
    chance. A quantile of few texts says little, so it is drawn towards that
    of all languages, the more the fewer there are; each language has at least
    one text held out. The same is done for the spelling alone, which shows odd words
    where many good words are new, too; the greater excess counts, each in
    units of its quantile over all texts. Other languages, and null, get the
    limits of all texts together.
    """
    order = F.xxhash64("doc_id", "text")
    full = F.octet_length("text") > 0
    least = stored(trusted.where(full).groupBy(F.col("lang").alias("__lang")).agg(F.min(order).alias("__least")))
    trusted = trusted.where(full).join(small_side(least), F.col("lang").eqNullSafe(F.col("__lang")))
    spare = (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0) | (order == F.col("__least"))
    text = train_words(trusted.where(~F.coalesce(spare, F.lit(False))))
    held_out = _with_surprise(trusted.where(spare), text)
    scores = stored(held_out.select("lang", F.struct(*(f"__found.{k}" for k in MEASURES)).alias("found"), F.col("__bytes").alias("n")))

    def compared(scores: DataFrame, together: bool = False) -> DataFrame:
        medians = [F.percentile_approx(f"found.{k}", 0.5).alias(k) for k in MEASURES]
        doubt = F.lit(np.pi / 2) * F.sum(1 / F.col("n")) / F.count("*") / F.count("*")
        usual = scores.groupBy("lang").agg(F.struct(*medians, doubt.alias("doubt")).alias("usual"))
        usual = usual.withColumnRenamed("lang", "__lang")
        return scores.join(F.broadcast(usual) if together else usual, F.col("lang").eqNullSafe(F.col("__lang"))).drop("__lang")

    own = compared(scores)
    measured = F.col("found"), F.col("usual"), F.col("n")
    found = own.agg(*(F.percentile_approx(x, quantile, 10_000) for x in _excess(*measured))).first()
    units = tuple(max(x or 0.0, 1e-6) for x in found)
    both = own.where("lang is not null").unionByName(compared(scores.withColumn("lang", F.lit(None).cast("string")), together=True))
    most = F.percentile_approx(F.greatest(*_excess(*measured, units)), quantile, 10_000)
    shared = own.agg(most).first()[0] or 0.0
    enough = 1 / max(1 - quantile, 1e-6)
    n = F.count("*")
    # How much texts of a language differ is itself unknown from a few; as in Student's t, that widens the limit.
    drawn = (n * most + enough * shared * (1 + 4 / n)) / (n + enough)
    limits = both.groupBy("lang", "usual").agg(drawn.alias("most"))
    return QualityModel(text, units, stored(limits))


def judge_quality(documents: DataFrame, model: QualityModel, into: str = "quality") -> DataFrame:
    """Add a struct named ``into``: ``perplexity``, ``excess``, the limit ``most``, and whether to ``keep`` the text.

    All rows and other columns stay. A null or empty text has no perplexity
    and is kept, as is everything if there was no trusted text.
    """
    lang = F.col("lang") if "lang" in documents.columns else F.lit(None)
    limits = model.limits.select(F.coalesce("lang", F.lit("")).alias("__lang"), F.struct("usual", "most").alias("__limit"), "lang")
    own = small_side(limits.where("lang is not null").drop("lang"), model.limits)
    shared = limits.where("lang is null").select(F.col("__limit").alias("__shared"))
    judged = _with_surprise(documents, model.text).join(own, lang == F.col("__lang"), "left").join(F.broadcast(shared), F.lit(True), "left")
    limit = F.coalesce("__limit", "__shared")
    excess = F.when(F.col("__found").isNotNull(), F.greatest(*_excess(F.col("__found"), limit["usual"], F.col("__bytes"), model.units)))
    verdict = F.struct(
        F.exp("__found.surprise").alias("perplexity"),
        excess.alias("excess"),
        limit["most"].alias("most"),
        F.coalesce(excess <= limit["most"], F.lit(True)).alias("keep"),
    )
    return judged.withColumn(into, verdict).drop("__found", "__bytes", "__lang", "__limit", "__shared")
