import random

from ledgerline.llm.passages import remove_repeated_passages


def brute(docs, length):
    words = {i: (t or "").split() for i, t in docs.items()}
    first = {}
    for i in sorted(docs):
        for k in range(len(words[i]) - length + 1):
            first.setdefault(tuple(words[i][k : k + length]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - length + 1):
            if first[tuple(w[k : k + length])] < i:
                gone |= set(range(k, k + length))
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def test_removed_words_equal_a_direct_search(documents):
    rng = random.Random(11)
    draw = lambda n: [rng.choice("abcdefghijklmnopqrstuvwxyz") + rng.choice("xyz") for _ in range(n)]
    passages = [draw(rng.choice([18, 20, 21, 35, 60])) for _ in range(8)]
    docs = {}
    for i in range(120):
        parts = []
        for _ in range(rng.randrange(5)):
            p = rng.choice(passages)
            cut = rng.randrange(5)
            parts += draw(rng.randrange(30)) + p[cut:]
        docs[i * 7 % 127] = "\n".join(parts) if i % 2 else "  ".join(parts)
    docs |= {500: docs[7], 501: docs[7], 502: None, 503: "", 504: "same " * 30000, 505: "same " * 40, 506: "same " * 19}
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(documents(docs), 20).collect()}
    assert got == brute(docs, 20)


def test_odd_rows(documents):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(None, text), (2, text), (2, text), (2, "x " + text), (5, text + " y")]
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(documents(rows)).collect())
    assert got == [(0, 0), (2, 0), (2, 0), (2, 0), (5, 60)]
    assert remove_repeated_passages(documents([])).count() == 0
