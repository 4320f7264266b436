"""Whitened embeddings, held against a plain eigenvalue decomposition."""

import random

import numpy as np
import pytest

from placeframe.llm.feast import count_above, cuts, largest, tridiagonal
from placeframe.llm.whitening import fit_whitening, whiten, whitened_embeddings


def spectra():
    rng = np.random.default_rng(5)
    turn, _ = np.linalg.qr(rng.standard_normal((40, 40)))
    yield "random", np.cov(rng.standard_normal((40, 90)))
    yield "equal values", turn * np.repeat([9.0, 5, 3, 1], 10) @ turn.T
    yield "few directions", turn * np.r_[np.arange(7.0, 0, -1), np.zeros(33)] @ turn.T
    yield "steep", turn * 10.0 ** -np.arange(40) @ turn.T
    yield "nothing", np.zeros((4, 4))
    yield "one", np.array([[3.0]])


@pytest.mark.parametrize("matrix", [pytest.param(m, id=name) for name, m in spectra()])
def test_largest_eigenvalues(matrix):
    values, vectors = largest(matrix, 12)
    want = np.linalg.eigvalsh(matrix)[::-1][:12]
    assert values == pytest.approx(want, abs=1e-12)
    assert vectors.T @ vectors == pytest.approx(np.eye(len(want)), abs=1e-12)
    assert matrix @ vectors == pytest.approx(vectors * values, abs=1e-12)


def test_inertia_counts():
    matrix = np.cov(np.random.default_rng(2).standard_normal((30, 50)))
    values = np.linalg.eigvalsh(matrix)
    shifts = np.linspace(-1, 4, 50)
    assert list(count_above(*tridiagonal(matrix), shifts)) == [(values > s).sum() for s in shifts]
    found = cuts(matrix, 20)
    assert [n for _, _, n in found] == [((values > low) & (values <= high)).sum() for low, high, _ in found]
    assert sum(n for _, _, n in found) >= 20


def test_whitened_vectors(spark):
    rng = np.random.default_rng(1)
    rows = (rng.standard_normal((300, 5)) * [9, 4, 2, 1, 0] + [1000, 0, 5, 0, 7]).tolist()
    odd = [None, [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] * 5, [1.0, 2.0], []]
    df = spark.createDataFrame([(v, i, "a") for i, v in enumerate(rows + rows[:9] + odd)],
                               "vector array<double>, `a.b` int, Whitened string")
    model = fit_whitening(df, "vector", 10)
    got = whiten(df, "vector", model)
    assert got.columns == ["vector", "a.b", "whitened"]
    out = np.array([r.whitened for r in got.collect()])
    assert out.shape == (309, 4)
    assert np.cov(out.T, bias=True) == pytest.approx(np.eye(4), abs=1e-9)
    data = np.array(rows + rows[:9])
    values, vectors = np.linalg.eigh(np.cov(data.T, bias=True))
    want = (data - data.mean(0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.abs(out) == pytest.approx(np.abs(want), abs=1e-9)
    assert model.explained == pytest.approx(values[::-1][:4] / values.sum())
    assert model.identity_error < 1e-9


def test_nothing_to_fit(spark):
    df = spark.createDataFrame([(None,), ([None],)], "vector array<double>")
    assert fit_whitening(df, "vector") is None
    assert whiten(df, "vector", None).collect() == []
    same = spark.createDataFrame([([2.0, 3.0],)] * 3, "vector array<double>")
    assert [r.whitened for r in whiten(same, "vector", fit_whitening(same, "vector")).collect()] == [[]] * 3


def test_embedding_table(spark, tmp_path):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 1) for _ in range(40)]) for i in range(200)] + [(200, None), (None, [0.5] * 40)]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitened_embeddings(spark, str(tmp_path)).toPandas()
    kept = [(i, [int(np.floor(64 * float(np.float32(c)))) + 10**6 for c in v]) for i, v in rows if v]
    n, sums = len(kept), [sum(column) for column in zip(*(x for _, x in kept))]
    assert len(got) == 32 * n and set(got.component) == set(range(1, 33)) and set(got.n) == {n}
    deviations = {i: sum((n * a - s) ** 2 for a, s in zip(x, sums)) for i, x in kept if i is not None}
    assert got.dropna(subset="vec_id").set_index("vec_id").deviation.to_dict() == deviations
    wide = got.dropna(subset="vec_id").pivot(index="vec_id", columns="component", values="whitened")
    assert np.cov(wide.T, bias=True) == pytest.approx(np.eye(32), abs=0.1)
    assert got.identity_error.max() < 1e-9
