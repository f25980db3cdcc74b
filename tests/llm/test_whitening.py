"""Whitening against numpy on whole matrices. All vectors are made up."""

import numpy as np
import pytest

from lanecast.llm import whitening


def table(spark, rows):
    return spark.createDataFrame(rows, "id long, v array<double>, component string")


def by_component(rows, k):
    return np.array([[r.whitened for r in rows if r.component == c] for c in range(1, k + 1)]).T


def test_cross_products_are_exact():
    rng = np.random.default_rng(1)
    for low, high, n in ((-9, 9, 130), (0, 1, 7), (-(2**50), 2**50, 65), (5, 6, 64)):
        steps = rng.integers(low, high, (n, 5))
        products, sums = whitening.cross_products(steps)
        whole = steps.astype(object)
        assert (products == whole.T @ whole).all() and (sums == whole.sum(0)).all()


def test_whitened_values(spark, monkeypatch):
    monkeypatch.setattr(whitening, "CELLS", 40)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(60, 4)) @ rng.normal(size=(4, 4))
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    bad = [(100, None, None), (101, [1.0, None, 0.0, 0.0], ""), (102, [float("nan"), 0.0, 0.0, 0.0], ""), (103, [float("inf")] * 4, "")]
    # A repeated row counts twice, and a short vector ends in zeros.
    rows += [rows[0], (None, [1.0, 2.0], "x")]
    used = np.array([r[1] + [0.0] * (4 - len(r[1])) for r in rows])
    out = whitening.whitened(table(spark, rows + bad), "v", "id", "component", components=3).collect()
    assert len(out) == 3 * len(rows)
    assert {r.row.component for r in out} == {"x"}
    x = np.floor(64 * used).astype("int64") + 1_000_000
    n, total = len(x), x.sum(0)
    assert sorted(r.deviation for r in out if r.component == 1) == sorted(((n * x - total) ** 2).sum(1).tolist())
    covariance = np.cov(x.T, bias=True)
    values = np.linalg.eigvalsh(covariance)[::-1]
    shares = {r.component: r.explained for r in out}
    assert np.allclose([shares[k] for k in (1, 2, 3)], values[:3] / values.sum(), rtol=1e-9)
    white = by_component(out, 3)
    assert np.abs(np.cov(white.T, bias=True) - np.eye(3)).max() < 1e-9
    assert {r.n for r in out} == {n} and max(r.identity_error for r in out) < 1e-9


def test_nothing_varies_or_nothing_is_there(spark):
    same = whitening.whitened(table(spark, [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")]), "v", "id").collect()
    assert {(r.whitened, r.deviation, r.explained) for r in same} == {(None, 0, 0.0)} and len(same) == 4
    for rows in ([], [(1, None, "")], [(1, [], "")]):
        none = whitening.whitened(table(spark, rows), "v", "id")
        assert none.collect() == [] and none.columns[0] == "row"


def test_deviation_beyond_the_long_range_is_null(spark):
    rows = [(i, [1e12 * i, 0.0], "") for i in range(3)]
    out = whitening.whitened(table(spark, rows), "v", "id", components=1).orderBy("row.id").collect()
    assert [r.deviation for r in out] == [None, 0, None]


@pytest.mark.parametrize("name", ["odd", "sf0001"])
def test_embeddings(spark, request, name):
    out = whitening.whitened_embeddings(spark, request.getfixturevalue(name))
    assert out.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    first = out.first()
    assert out.count() == 32 * first.n and first.identity_error < 1e-4
