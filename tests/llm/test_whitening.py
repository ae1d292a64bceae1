"""Whitened vectors against covariances worked out with plain integers."""

import numpy as np

from locusframe.llm.whitening import products, whiten


def test_products_are_exact():
    rng = np.random.default_rng(1)
    for low, high, rows in [(0, 2, 1), (-40, 40, 130), (10**6, 10**6 + 70, 4096), (-(2**40), 2**40, 65)]:
        values = rng.integers(low, high, size=(rows, 5))
        full = np.pad(values, ((0, 0), (1, 0)), constant_values=1).astype(object)
        assert (products(values) == full.T @ full).all()


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    mixed = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 30).astype(int) + 1_000_000
    rows = [(i, v.tolist(), 1) for i, v in enumerate(mixed)]
    rows += [(1000 + i, v, 1) for i, (_, v, _) in enumerate(rows[:150])]  # copies count once in the fit
    odd = [(5000, None, 1), (5001, [], 1), (5002, [1, None, 3, 4, 5, 6], 1), (5003, [1, 2], 1), (None, rows[0][1], 1), (0, rows[1][1], 1)]
    got = whiten(spark.createDataFrame(rows + odd, "vec_id long, embedding array<long>, component int"), components=4).toPandas()
    assert len(got) == (len(rows) + 2) * 4

    distinct = np.unique(mixed, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert set(got.n) == {n} and got.identity_error.nunique() == 1 and got.identity_error.max() < 1e-9
    own = got[got.vec_id.between(1000, 1149)].sort_values(["vec_id", "component"])
    scores = own.whitened.to_numpy().reshape(-1, 4)
    want = (mixed[:150] - sums / n) @ vectors[:, :4] / np.sqrt(values[:4])
    signs = np.sign((scores * want).sum(axis=0))
    assert np.allclose(scores * signs, want, atol=1e-8)
    assert np.allclose(own.explained[:4], values[:4] / values.sum())
    assert own.deviation[::4].astype(object).tolist() == [int(((n * v - sums) ** 2).sum()) for v in mixed[:150]]


def test_without_variance(spark):
    schema = "vec_id long, embedding array<long>"
    same = whiten(spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], schema)).collect()
    assert [(r.n, int(r.deviation), r.whitened, r.explained, r.identity_error) for r in same] == [(1, 0, None, 0.0, 0.0)] * 4
    line = whiten(spark.createDataFrame([(1, [3, 4]), (2, [5, 4])], schema)).collect()
    assert sorted((r.vec_id, r.component, r.whitened and abs(r.whitened), r.explained) for r in line) == [
        (1, 1, 1.0, 1.0), (1, 2, None, 0.0), (2, 1, 1.0, 1.0), (2, 2, None, 0.0)
    ]
    assert whiten(spark.createDataFrame([(1, None)], schema)).count() == 0
