import numpy as np
import pytest

from ledgerline.llm.spectrum import eigenvectors
from ledgerline.llm.whitening import fit_whitening, whiten

SCHEMA = "vec_id bigint, vector array<bigint>, deviation string"


@pytest.mark.parametrize(
    "values", [[9.0, 4.0, 1.0, 0.25], [5.0] * 8 + [1.0] * 8, [1 + 1e-9 * i for i in range(12)], [3.0] + [0.0] * 9, [0.0] * 3, [2.0]]
)
def test_eigenvectors_of_known_spectra(values):
    q, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values),) * 2))
    matrix = q * values @ q.T
    got, vectors = eigenvectors(matrix)
    assert np.allclose(got, sorted(values, reverse=True), rtol=0, atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * got, rtol=0, atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), rtol=0, atol=1e-13)


def test_whitened_as_by_plain_arithmetic(spark):
    rng = np.random.default_rng(2)
    x = np.floor(rng.standard_normal((400, 6)) @ rng.standard_normal((6, 6)) * 50).astype(int) + 1_000_000
    rows = [(i, v.tolist(), "") for i, v in enumerate(np.vstack([x, np.repeat(x[:1], 300, 0)]))] + [(None, None, "")]
    df = spark.createDataFrame(rows, SCHEMA)
    model = fit_whitening(df, 4)
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / 400)
    want = (centred @ axes / np.sqrt(values))[:, ::-1][:, :4]
    got = whiten(df, model).collect()
    assert len(got) == 701 and model.count == 400 and model.error < 1e-9
    assert np.allclose(model.explained, values[::-1][:4] / values.sum())
    for row in got:
        if row.vec_id is None:
            assert row.whitened is None and row.deviation is None
            continue
        i = row.vec_id if row.vec_id < 400 else 0
        assert np.allclose(np.abs(row.whitened), np.abs(want[i]), atol=1e-8)
        assert row.deviation == sum((400 * int(a) - int(s)) ** 2 for a, s in zip(x[i], x.sum(0)))


def test_few_directions_large_values_and_no_rows(spark):
    rows = [(i, [i * 10**9, 7], "") for i in range(5)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = whiten(df, fit_whitening(df, 2)).orderBy("vec_id").collect()
    assert np.allclose(np.abs([r.whitened[0] for r in got]), np.abs(np.arange(5) - 2) / np.sqrt(2))
    assert [len(r.whitened) for r in got] == [1] * 5 and [r.deviation for r in got] == [None, None, 0, None, None]
    same = df.where("vec_id = 3")
    assert [r.whitened for r in whiten(same, fit_whitening(same, 2)).collect()] == [[]]
    assert fit_whitening(df.where("false"), 2) is None and whiten(df, None).count() == 5
