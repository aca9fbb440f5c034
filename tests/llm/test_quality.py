import pickle
import random

import numpy as np
import pyarrow as pa

from ledgerline.llm import quality
from ledgerline.llm.quality import CLASSES, ORDER, fit_quality, judge_quality, surprise, train_model, train_words

WORDS = "the a of river stone garden light morning walks under quiet old bridge and sees small boats".split()


def sentence(rng, n=60):
    return " ".join(rng.choice(WORDS) for _ in range(n)) + "."


def test_probabilities_add_up_to_one(spark):
    df = spark.createDataFrame([(sentence(random.Random(i)),) for i in range(40)], "text string")
    table = np.exp(train_model(df).astype(float)).reshape(-1, CLASSES)
    assert table.size == CLASSES**ORDER
    assert np.allclose(table.sum(1), 1, atol=1e-3)


def test_held_out_junk_is_rejected_and_good_text_kept(spark):
    rng = random.Random(5)
    trusted = spark.createDataFrame(
        [(i, sentence(rng), "en") for i in range(600)], "doc_id long, text string, lang string"
    )
    model = fit_quality(trusted)
    good = [(i, sentence(rng), rng.choice(["en", "xx", None])) for i in range(200)]
    junk = [(1000 + i, "".join(rng.choice("#$qz!XK 9") for _ in range(300)), "en") for i in range(100)]
    odd = [(5000, None, "en"), (5001, "", None)]
    rows = judge_quality(spark.createDataFrame(good + junk + odd, trusted.schema), model).collect()
    kept = {r.doc_id for r in rows if r.quality.keep}
    assert len(rows) == 302 and {5000, 5001} <= kept
    assert not any(i in kept for i, *_ in junk)
    assert sum(i in kept for i, *_ in good) >= 190


def test_nothing_to_learn_from(spark, documents):
    model = fit_quality(documents([]))
    assert [r.quality.keep for r in judge_quality(documents({1: "abc"}), model).collect()] == [True]
    assert judge_quality(documents([]), model).count() == 0


def test_words_count_and_not_only_their_spelling(spark, documents, monkeypatch):
    rng = random.Random(2)
    words = ["".join(rng.choice(["ka", "lo", "mi", "tu"]) for _ in range(6)) for _ in range(400)]
    known, new = words[:200], words[200:]
    text = lambda own: " ".join(rng.choice(own) for _ in range(80))
    trusted = documents({i: text(known) for i in range(100)})
    tried = documents([(i, text(known if i < 20 else new)) for i in range(40)] + [(50, ""), (51, None), (52, "..."), (53, "...")])
    found = []
    for frequent in (1_000_000, 50, 0):
        monkeypatch.setattr(quality, "FREQUENT", frequent)
        model = train_words(trusted)
        found.append({r.text_key: r.surprise for r in surprise(tried, model).collect()})
    assert len(found[0]) == 41
    for other in found[1:]:
        assert other.keys() == found[0].keys()
        assert np.allclose([other[k] for k in found[0]], list(found[0].values()), atol=1e-4)
    keys = {r.doc_id: r.key for r in tried.selectExpr("doc_id", "xxhash64(text) as key").collect()}
    assert max(found[0][keys[i]] for i in range(20)) < min(found[0][keys[i]] for i in range(20, 40))


def test_languages_with_few_trusted_texts(spark):
    rng = random.Random(4)
    own = {n: ["".join(rng.choice(f"{w}aeiour") for _ in range(rng.randrange(2, 8))) for _ in range(60)] for n, w in ((1, "bk"), (2, "dl"), (4, "fm"), (10, "gn"))}
    text = lambda n: " ".join(rng.choice(own[n]) for _ in range(rng.randrange(30, 200))) + "."
    rows = [(i, sentence(rng, rng.randrange(30, 200)), "en") for i in range(400)]
    rows += [(1000 * n + i, text(n), f"few{n}") for n in own for i in range(n)]
    schema = "doc_id long, text string, lang string"
    model = fit_quality(spark.createDataFrame(rows, schema))
    clean = spark.createDataFrame([(10**6 * n + i, text(n), f"few{n}") for n in own for i in range(100)], schema)
    kept = {r.lang: r["count"] for r in judge_quality(clean, model).where("quality.keep").groupBy("lang").count().collect()}
    assert all(kept.get(f"few{n}", 0) >= 90 for n in own), kept


def test_tasks_hold_the_model_once():
    sent = [np.arange(100_000, dtype=np.uint64), np.zeros(0, np.float32)]
    data = pickle.dumps(quality._packed(*sent))
    assert len(data) < sent[0].nbytes / 2
    arrived = pickle.loads(data)
    before = pa.total_allocated_bytes()
    arrays = quality._unpacked(arrived)
    assert pa.total_allocated_bytes() == before
    assert all(np.array_equal(a, b) and a.dtype == b.dtype for a, b in zip(arrays, sent, strict=True))
