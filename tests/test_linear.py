"""Linear jobs checked against NumPy solutions of the stated objectives."""

from __future__ import annotations

import numpy as np
import pytest

from ferrule.plans import house as h
from ferrule.plans.common import HOUSE_FEATURES


@pytest.fixture(scope="module")
def design(spark, sf_dir):
    pdf = h.house_design(spark, sf_dir).toPandas()
    return pdf[HOUSE_FEATURES].to_numpy(float), pdf["unit_price"].to_numpy(float)


def test_loss_and_gradient(spark, sf_dir, design):
    x, y = design
    theta = np.ones(5)
    e = x @ theta - y
    row = h.house_ridge_loss(spark, sf_dir).first()
    assert row.n == len(y)
    assert np.isclose(row.loss, np.linalg.norm(e) / len(y) + 0.01 * np.linalg.norm(theta))
    assert np.isclose(row.loss_sq, e @ e / len(y) + 0.01 * theta @ theta)
    grad = {r["index"]: r["gradient"] for r in h.house_ridge_gradient(spark, sf_dir).collect()}
    np.testing.assert_allclose([grad[i] for i in range(5)], 2 * x.T @ e / len(y) + 0.02 * theta)


def test_ridge_matches_normal_equations(spark, sf_dir, design):
    x, y = design
    a = np.hstack([x, np.ones((len(y), 1))])
    pen = np.eye(6)
    pen[5, 5] = 0
    sol = np.linalg.solve(a.T @ a + 1.0 * pen, a.T @ y)
    got = {r.feature: r.weight for r in h.house_ridge_fit(spark, sf_dir).collect()}
    np.testing.assert_allclose([got[f] for f in HOUSE_FEATURES] + [got["intercept"]], sol, rtol=1e-8)


def test_lasso_optimality(spark, sf_dir, design):
    x, y = design
    got = {r.feature: r.weight for r in h.house_lasso_fit(spark, sf_dir, alpha=0.5).collect()}
    w = np.array([got[f] for f in HOUSE_FEATURES])
    b = got["intercept"]
    r = y - x @ w - b
    assert abs(r.mean()) < 1e-8
    g = x.T @ r / len(y)
    for j in range(5):
        if abs(w[j]) > 1e-8:
            assert np.isclose(g[j], 0.5 * np.sign(w[j]), atol=1e-6)
        else:
            assert abs(g[j]) <= 0.5 + 1e-6


def test_batch_descent_first_steps(spark, sf_dir, design):
    x, y = design
    rows = h.house_batch_gradient_descent(spark, sf_dir, iterations=3).collect()
    theta = np.zeros(5)
    for r in rows:
        theta = theta - 0.1 * (2 * x.T @ (x @ theta - y) / len(y) + 0.02 * theta)
        np.testing.assert_allclose(r.theta, theta)
        e = x @ theta - y
        assert np.isclose(r.loss_sq, e @ e / len(y) + 0.01 * theta @ theta)


def test_grid_search_matches_brute_force(spark, sf_dir):
    import pandas as pd
    hs = pd.read_parquet(f"{sf_dir}/house_sales.parquet")
    train = hs[hs.sheet == "train"].sort_values("sale_no").reset_index(drop=True)
    n = len(train)
    q, rem = divmod(n, 10)
    sizes = [q + 1] * rem + [q] * (10 - rem)
    train["fold"] = np.repeat(np.arange(10), sizes)
    design = h.house_design(spark, sf_dir).toPandas().merge(train[["sale_no", "fold"]], on="sale_no")
    x, y, f = design[HOUSE_FEATURES].to_numpy(float), design.unit_price.to_numpy(float), design.fold.to_numpy()
    got = h.house_grid_search_cv(spark, sf_dir).toPandas().sort_values("alpha")
    for alpha, mean_mse in zip(got.alpha[:5], got.mean_mse[:5]):
        mses = []
        for k in range(10):
            tr, va = f != k, f == k
            a = np.hstack([x[tr], np.ones((tr.sum(), 1))])
            pen = alpha * np.eye(6)
            pen[5, 5] = 0
            sol = np.linalg.solve(a.T @ a + pen, a.T @ y[tr])
            pred = np.hstack([x[va], np.ones((va.sum(), 1))]) @ sol
            mses.append(np.mean((y[va] - pred) ** 2))
        assert np.isclose(mean_mse, np.mean(mses), rtol=1e-7)
    assert got.chosen.sum() == 1
