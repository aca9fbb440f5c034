import random
import re

import pytest

from ledgerline.llm import decontamination
from ledgerline.llm.decontamination import find_passages

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").encode().lower())


def brute(docs, items, n):
    out = {}
    for doc_id, text in docs.items():
        own, hit, names = words(text), set(), set()
        for item_id, passage in items:
            w = words(passage)
            k = min(n, len(w))
            wanted = {tuple(w[i : i + k]) for i in range(len(w) - k + 1)} if k else set()
            for i in range(len(own) - k + 1):
                if tuple(own[i : i + k]) in wanted:
                    hit |= set(range(i, i + k))
                    names.add(str(item_id))
        out[doc_id] = (len(own), len(hit), sorted(names))
    return out


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_hits_equal_a_direct_search(spark, documents, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["One", "two,", "thrée", "4", "x-y"]) for _ in range(n))
    items = [(i, text(rng.choice([2, 4, 5, 9]))) for i in range(12)] + [(50, ""), (51, None), (52, "..."), (50, "x y 4 4")]
    docs = {i: text(rng.randrange(40)) for i in range(60)} | {100: None, 101: "", 102: "--", 103: items[3][1]}
    table = spark.createDataFrame(items, "item_id int, text string")
    got = {
        r.doc_id: (r.n_words, sum(s.end - s.start for s in r.spans), r["items"])
        for r in find_passages(documents(docs), table, 4).collect()
    }
    assert got == brute(docs, items, 4)


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id int, text string")
    assert find_passages(documents({1: "a b"}), none).first().spans == []
    assert find_passages(documents({}), none).count() == 0


def test_items_without_an_id_are_found(spark, documents):
    items = spark.createDataFrame([(None, "a b c d"), (1, "c d e"), (None, None)], "item_id int, text string")
    got = {r.doc_id: (r.spans, r["items"]) for r in find_passages(documents({1: "x a b c d", 2: "a b c d e", 3: "b c"}), items, 3).collect()}
    assert got == {1: ([(1, 5)], []), 2: ([(0, 5)], ["1"]), 3: ([], [])}
