"""Whitened vectors and eigenpairs against numpy's own decomposition."""

import numpy as np
import pytest

from casebook.llm.feast import greatest_eigenpairs
from casebook.llm.whitening import whiten


@pytest.mark.parametrize("spectrum", [
    np.linspace(1, 0.1, 40), np.geomspace(1, 1e-9, 40), np.r_[1, 1 - 1e-9, 0.5, 0.5 - 1e-9, np.full(36, 0.1)],
    np.r_[np.full(6, 2.0), np.zeros(34)], np.r_[3.0, np.zeros(39)]])
@pytest.mark.parametrize("k", [1, 4, 12])
def test_eigenpairs(spectrum, k):
    q = np.linalg.qr(np.random.default_rng(3).standard_normal((40, 40)))[0]
    v = (q * spectrum) @ q.T
    e, x = greatest_eigenpairs(v, k)
    want = spectrum[:k][spectrum[:k] > 0]
    assert len(e) == len(want) and np.allclose(e, want, rtol=1e-5 if spectrum[0] / want[-1] > 1e6 else 1e-12)
    assert np.abs(v @ x - x * e).max() < 1e-13 * spectrum[0] and np.abs(x.T @ x - np.eye(len(e))).max() < 1e-12


def test_whitened_vectors_equal_numpy(spark):
    rng = np.random.default_rng(9)
    x = np.floor(rng.standard_normal((800, 12)) * rng.uniform(20, 300, 12) + 1000).astype(int)
    x = np.concatenate([x, np.repeat(x[:1], 500, axis=0)])
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(-1, None, 0), (-2, [], 0), (-3, [1, None], 0), (-4, [1] * 13, 0)]
    got = whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>, n int").repartition(5)).toPandas()
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    v = np.cov(fit.T, bias=True)
    e, axes = (a[..., ::-1] for a in np.linalg.eigh(v))
    got = got.sort_values(["vec_id", "component"])
    assert got.vec_id.tolist() == [i for i in range(len(x)) for _ in range(4)] and set(got.n) == {n}
    assert got.deviation[got.component == 1].tolist() == ((n * x - sums) ** 2).sum(1).tolist()
    assert np.allclose(got.explained.to_numpy().reshape(-1, 4), e[:4] / e.sum(), rtol=1e-9)
    want, have = (x - sums / n) @ axes[:, :4] / np.sqrt(e[:4]), got.whitened.to_numpy().reshape(-1, 4)
    assert np.allclose(np.abs(want), np.abs(have), atol=1e-9) and 0 <= got.identity_error.max() < 1e-9


def test_odd_vectors(spark):
    frame = lambda rows: spark.createDataFrame(rows, "vec_id long, vector array<long>")
    assert whiten(frame([])).count() == 0 and whiten(frame([(1, [3, 4]), (2, [3, 4])])).count() == 0
    # Two vectors have one component; numbers beyond a long have no deviation.
    got = whiten(frame([(None, [0, 0]), (1, [5_000_000_000, 0]), (1, [5_000_000_000, 0])])).collect()
    assert [(r.component, r.deviation, abs(round(r.whitened, 9))) for r in got] == [(1, None, 1)] * 3
