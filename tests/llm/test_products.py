import numpy as np
import pytest

from ledgerline.llm import products
from ledgerline.llm.products import largest_products

SCHEMA = "vec_id bigint, vector array<bigint>, length string"


def by_hand(ids, x, asked, k):
    """All inner products, in plain whole numbers."""
    out = []
    for q in asked:
        scores = x @ x[q]
        best = sorted((-int(s), int(i)) for s, i in zip(scores, ids) if i != ids[q])[:k]
        out += [(int(ids[q]), rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.0, 1.0])
def test_same_as_all_products(spark, monkeypatch, spread):
    for name, value in (("QUERIES", 50), ("FIRST", 100), ("GROWTH", 3), ("TOGETHER", 7)):
        monkeypatch.setattr(products, name, value)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((15, 8))
    x = centres[rng.integers(0, 15, 2000)] + 0.1 * rng.standard_normal((2000, 8))
    x *= np.exp(spread * rng.standard_normal(2000))[:, None] * 20
    x = np.floor(x).astype(np.int64)
    x[500:900], x[1200:1210] = x[3], 0
    ids = rng.permutation(2000)
    df = spark.createDataFrame([(int(i), v.tolist(), "") for i, v in zip(ids, x)], SCHEMA).repartition(5)
    got = largest_products(df.where("vec_id % 17 = 0"), df)
    assert sorted(map(tuple, got.collect())) == by_hand(ids, x, np.flatnonzero(ids % 17 == 0), 5)


def test_odd_rows(spark):
    rows = [(1, [1, 2], ""), (2, [-3, 0], ""), (3, None, ""), (None, [9, 9], ""), (4, [], ""), (5, [0, 0], ""), (5, [0, 0], "")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, largest_products(df.where("vec_id < 5"), df, 3).collect()))
    assert got == [(1, 1, 5, 0), (1, 2, 5, 0), (1, 3, 2, -3), (2, 1, 5, 0), (2, 2, 5, 0), (2, 3, 1, -3)]
    assert largest_products(df.where("false"), df).count() == largest_products(df, df.where("false")).count() == 0
    with pytest.raises(ValueError):
        largest_products(df, spark.createDataFrame([(1, [2**52, 0], "")], SCHEMA))
