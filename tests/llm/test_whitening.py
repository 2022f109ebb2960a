import numpy as np
import pytest

from shiftledger.llm import whitening as W

SCHEMA = "vec_id long, vector array<double>, whitened string"


def symmetric(values, seed=0):
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return (q * values) @ q.T


@pytest.mark.parametrize("values", [
    [3.0, 2.0, 1.0], [5.0, 5.0, 5.0], [1.0, 1.0, 2.0, 2.0], [1e6] + [1.0] * 5 + [0.5], [4.0, 1.0, 0.0, 0.0], [7.0],
    list(np.linspace(1, 2, 64)), [1e-9, 1.0, 1e9], [0.0, 0.0], [2.0, 0.0, -2.0]])
def test_components_are_eigenvectors(values):
    a = symmetric(values)
    found, vectors = W.components(a)
    size = max(1e-300, np.abs(values).max())
    assert np.allclose(found, sorted(values, reverse=True), rtol=0, atol=1e-13 * size * len(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.abs(a @ vectors - vectors * found).max() <= 1e-13 * size * len(values)


def test_diagonal_and_nearly_equal_values():
    for a in (np.diag([1.0, 2.0, 3.0]), np.diag([1.0, 1.0 + 1e-9, 5.0]), np.eye(4)):
        found, vectors = W.components(a)
        assert np.abs(a @ vectors - vectors * found).max() < 1e-14 and np.allclose(found, sorted(np.diag(a))[::-1], atol=1e-14)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(1)
    x = np.floor(rng.normal(size=(700, 8)) @ rng.normal(size=(8, 8)) * 50) + 1_000_000
    x[:200] = x[0]  # many equal rows
    rows = [(i, [float(c) for c in v], "clash") for i, v in enumerate(x)]
    odd = [(900, None, ""), (901, [], ""), (902, [1.0], ""), (903, [float("nan")] * 8, ""), (904, [None] * 8, "")]
    df, model = W.whitened_components(spark.createDataFrame(rows + odd, SCHEMA), 5)
    out = {r.vec_id: r.whitened for r in df.collect()}
    assert set(out) == set(range(700)) and model.n == 700 and list(model.sums) == list(x.sum(axis=0))
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    got = np.array([out[i] for i in range(700)])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-8)
    assert np.allclose(model.explained, values[::-1][:5] / values.sum())
    assert W.identity_error(df, model) < 1e-9


def test_tables_without_variance(spark):
    for rows in ([], [(1, [2.0, 3.0], "")], [(i, [1e6 + 0.1, 3.0], "") for i in range(50)], [(1, None, "")]):
        df, model = W.whitened_components(spark.createDataFrame(rows, SCHEMA))
        assert all(r.whitened == [] for r in df.collect()) and W.identity_error(df, model) == 0


def test_components_without_variance_are_left_out(spark):
    rng = np.random.default_rng(2)
    a = rng.normal(size=400)
    rows = [(i, [float(v), float(2 * v), 5.0], "") for i, v in enumerate(a)]
    df, model = W.whitened_components(spark.createDataFrame(rows, SCHEMA))
    assert model.turn.shape == (3, 1) and model.explained == pytest.approx([1]) and W.identity_error(df, model) < 1e-9
