import numpy as np

from ledgerline.llm import neighbours
from ledgerline.llm.neighbours import nearest_vectors

SCHEMA = "vec_id bigint, embedding array<float>, copy string"


def test_recall_against_all_inner_products(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 700)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 60)
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((20, 24))
    x = (centres[rng.integers(0, 20, 3000)] + 0.3 * rng.standard_normal((3000, 24))).astype(np.float32)
    x[1000:1500] = x[7]
    df = spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(x)], SCHEMA)
    got = {}
    for r in nearest_vectors(df.where("vec_id % 20 = 0"), df, 10).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert len(got) == 150
    hits = 0
    for q, rows in got.items():
        rows.sort()
        scores = x.astype(float) @ x[q].astype(float)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(3000), -scores.round(9)))[:10]
        hits += len(set(best) & {v for _, v, _ in rows})
        assert [r for r, _, _ in rows] == list(range(1, 11)) and q not in {v for _, v, _ in rows}
        assert np.allclose([s for _, _, s in rows], scores[[v for _, v, _ in rows]])
        assert rows == sorted(rows, key=lambda r: (-r[2], r[1]))
    assert hits / 1500 >= 0.95


def test_odd_vectors_take_no_part(spark):
    inf, nan = float("inf"), float("nan")
    odd = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0], [1.0, 2.0, 3.0]]
    rows = [(i, v, "") for i, v in enumerate(odd)] + [(None, [1.0, 1.0], ""), (20, [1.0, 1.0], ""), (21, [2.0, 0.0], ""), (22, [1.0, 1.0], "")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in nearest_vectors(df, df, 20).collect())
    assert got == [(20, 1, 21, 2.0), (20, 2, 22, 2.0), (21, 1, 20, 2.0), (21, 2, 22, 2.0), (22, 1, 20, 2.0), (22, 2, 21, 2.0)]
    assert nearest_vectors(df.where("false"), df).count() == nearest_vectors(df, df.where("false")).count() == 0
