"""Least-squares solvers from sufficient statistics against NumPy solutions and
optimality conditions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.models import gram


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(7)
    n = 400
    x = rng.normal(size=(n, 3)) * [1.0, 10.0, 0.1] + [1000.0, -5.0, 0.0]
    y = 3.0 + x @ [0.5, -0.2, 8.0] + rng.normal(size=n)
    pdf = pd.DataFrame({"a": x[:, 0], "b": x[:, 1], "c": x[:, 2], "y": y, "fold": np.arange(n) % 4})
    return spark.createDataFrame(pdf), x, y, pdf["fold"].to_numpy()


def _feats():
    return [F.col("a"), F.col("b"), F.col("c")]


def test_moments_merge_equals_direct(data):
    df, x, y, fold = data
    by = gram.moments_by_group(df, _feats(), F.col("y"), F.col("fold"))
    total = gram.Moments.total([by[k] for k in sorted(by)])
    xc = x - x.mean(0)
    assert total.n == len(y)
    assert np.allclose(total.cxx, xc.T @ xc) and np.allclose(total.cxy, xc.T @ (y - y.mean()))


def test_ols_and_ridge_match_numpy(data):
    df, x, y, _ = data
    m = gram.moments_by_group(df, _feats(), F.col("y"))[None]
    design = np.column_stack([np.ones(len(y)), x])
    want = np.linalg.lstsq(design, y, rcond=None)[0]
    fit = gram.ols(m)
    assert np.allclose([fit.intercept, *fit.coef], want)
    xc, yc = x - x.mean(0), y - y.mean()
    ridge_w = np.linalg.solve(xc.T @ xc + 10.0 * np.eye(3), xc.T @ yc)
    assert np.allclose(gram.ridge(m, 10.0).coef, ridge_w)


def test_elastic_net_meets_optimality_conditions(data):
    df, x, y, _ = data
    m = gram.moments_by_group(df, _feats(), F.col("y"))[None]
    l1, l2 = 0.3, 0.2
    fit = gram.elastic_net(m, l1, l2)
    n = len(y)
    resid = y - fit.intercept - x @ fit.coef
    grad = -(x - x.mean(0)).T @ resid / n + l2 * fit.coef
    for g, w in zip(grad, fit.coef):
        if w != 0:
            assert g == pytest.approx(-l1 * np.sign(w), abs=1e-6)
        else:
            assert abs(g) <= l1 + 1e-6
    assert abs(resid.mean()) < 1e-8


def test_lasso_alpha_max_zeroes_everything(data):
    df, *_ = data
    m = gram.moments_by_group(df, _feats(), F.col("y"))[None]
    amax = gram.lasso_alpha_max(m)
    assert np.all(gram.elastic_net(m, amax * 1.0000001, 0.0).coef == 0)
    assert np.any(gram.elastic_net(m, amax * 0.9, 0.0).coef != 0)


def test_scaled_penalty_equals_fitting_standardised_features(data):
    df, x, y, _ = data
    m = gram.moments_by_group(df, _feats(), F.col("y"))[None]
    s = x.std(0, ddof=1)
    direct = gram.elastic_net(m, 0.1, 0.05, scale=s)
    ms = gram.moments_by_group(df.select(*[(F.col(c) / float(v)).alias(c) for c, v in zip("abc", s)], "y"),
                               _feats(), F.col("y"))[None]
    on_scaled = gram.elastic_net(ms, 0.1, 0.05)
    assert np.allclose(direct.coef * s, on_scaled.coef, atol=1e-8)


def test_validation_mse_from_moments(data):
    df, x, y, fold = data
    pairs = gram.fold_pairs(gram.moments_by_group(df, _feats(), F.col("y"), F.col("fold")))
    for f, tr, va in pairs:
        fit = gram.ols(tr)
        mask = fold == f
        direct = np.mean((y[mask] - fit.intercept - x[mask] @ fit.coef) ** 2)
        assert fit.mse(va) == pytest.approx(direct, rel=1e-9)
