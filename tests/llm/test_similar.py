import random

import numpy as np
import pytest

from ledgerline.llm import similar
from ledgerline.llm.similar import _blocks as blocks
from ledgerline.llm.similar import part_keys, similar_groups


def brute(docs, shingle, percent):
    sets = {}
    for i, text in docs.items():
        w = (text or "").lower().split()
        runs = [tuple(w[k : k + shingle]) for k in range(len(w) - shingle + 1)] if len(w) >= shingle else [tuple(w)] if w else []
        sets[i] = set(runs)
    group = {i: i for i in docs}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in docs:
        for j in docs:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                group[b] = a
    return {i: (len(sets[i]), root(i)) for i in docs}


@pytest.mark.parametrize("shingle, percent, block, shingles", [(3, 90, 512, 1 << 20), (5, 80, 4, 1 << 20), (5, 80, 512, 400)])
def test_groups_equal_a_comparison_of_all_pairs(documents, monkeypatch, shingle, percent, block, shingles):
    monkeypatch.setattr(similar, "BLOCK", block)
    monkeypatch.setattr(similar, "BLOCK_SHINGLES", shingles)
    monkeypatch.setattr(similar, "COLUMNS", 64)
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(300)]
    common = [rng.choice(vocabulary) for _ in range(15)]
    docs = {}
    for family in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([12, 60, 200]))] + common
        for _ in range(rng.choice([1, 2, 12])):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            docs[len(docs) * 3 % 1009] = " ".join(words)
    docs |= {2000: None, 2001: "", 2002: "A b", 2003: "a  B", 2004: "a", 2005: docs[0].upper(), 2006: "x y " * 20000}
    got = {r.doc_id: (r.n_shingles, r.group) for r in similar_groups(documents(docs), shingle, percent).collect()}
    assert got == brute(docs, shingle, percent)
    assert len({g for _, g in got.values()}) < len(docs)


def test_odd_rows(documents):
    text = "a few words that are the same in all of these rows"
    rows = [(None, text), (4, text), (4, text), (3, text), (3, "something else entirely different from it")]
    got = sorted((r.doc_id or 0, r.group) for r in similar_groups(documents(rows)).collect())
    assert got == [(0, 3), (3, 3), (3, 3), (4, 3), (4, 3)]
    assert similar_groups(documents([])).count() == 0


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_similar_sets_share_a_key_that_neither_leaves_out(percent):
    rng = np.random.default_rng(3)
    similar_pairs = 0
    for size in [*range(1, 40), *range(40, 400, 9)] * 6:
        base = rng.integers(0, 1 << 64, size, dtype=np.uint64)
        new = rng.integers(0, 1 << 64, rng.integers(0, size // 9 + 2), dtype=np.uint64)
        sets = [np.unique(base), np.unique(np.concatenate([base[rng.integers(0, size // 9 + 1) :], new]))]
        common = len(np.intersect1d(*sets))
        if 100 * common < percent * len(np.union1d(*sets)):
            continue
        similar_pairs += 1
        # As frequent as can be: what both have is left out first, in the same order.
        both = np.intersect1d(*(np.concatenate([k for _, k in part_keys(s, percent)]) for s in sets))
        kept = [np.concatenate([k[np.lexsort((k, ~np.isin(k, both)))][spare:] for spare, k in part_keys(s, percent)]) for s in sets]
        assert len(np.intersect1d(*kept))
    assert similar_pairs > 100


def test_common_phrases_do_not_put_different_texts_into_one_cluster(documents, monkeypatch):
    rng = random.Random(5)
    phrases = [" ".join(f"p{k}w{i}" for i in range(25)) for k in range(6)]
    docs = {i: " ".join([*rng.sample(phrases, 2), *(f"w{rng.randrange(10**6)}" for _ in range(60))]) for i in range(300)}
    docs[300] = docs[7] + " end"
    sizes = []

    def measured(clusters, percent):
        sizes.extend(r["count"] for r in clusters.groupBy("cluster").count().collect())
        return blocks(clusters, percent)

    monkeypatch.setattr(similar, "_blocks", measured)
    got = {r.doc_id: r.group for r in similar_groups(documents(docs)).collect()}
    assert got == {i: i for i in range(300)} | {300: 7}
    assert max(sizes) < 60
