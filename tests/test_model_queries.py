"""Model-selection jobs against brute-force NumPy fits on the same folds."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.plans import wine


def _design(rows, names):
    cols = {n: np.array([r[f"z_{n}"] for r in rows]) for n in names}
    return cols


def _sets(cols, second):
    a, b = cols["fixed_acidity"], cols["pH"]
    s, d = cols["residual_sugar"], cols["density"]
    return {
        "set1": np.column_stack([cols["citric_acid"], s, b]),
        "set2": np.column_stack([cols[c] for c in second]),
        "set3": np.column_stack([a, b, a * b]),
        "set4": np.column_stack([s, d, s * s, s * d, d * d]),
    }


@pytest.fixture(scope="module")
def regression_rows(spark, sf01):
    p = wine.prepare(spark, sf01, "regression")
    return p.train.collect()


def test_alcohol_feature_sets_match_numpy(spark, sf01, regression_rows):
    rows = regression_rows
    names = ["fixed_acidity", "pH", "residual_sugar", "density", "citric_acid", "volatile_acidity",
             "total_sulfur_dioxide", "type_num"]
    cols = _design(rows, names)
    y = np.array([r["alcohol"] for r in rows])
    fold = np.array([r["fold"] for r in rows])
    sets = _sets(cols, ["volatile_acidity", "residual_sugar", "total_sulfur_dioxide", "density", "type_num"])
    got = {r["feature_set"]: r for r in wine.wine_alcohol_feature_set_cv(spark, sf01).collect()}
    for name, x in sets.items():
        d = np.column_stack([np.ones(len(y)), x])
        tr, va = [], []
        for f in range(5):
            w = np.linalg.lstsq(d[fold != f], y[fold != f], rcond=None)[0]
            tr.append(np.mean((y[fold != f] - d[fold != f] @ w) ** 2))
            va.append(np.mean((y[fold == f] - d[fold == f] @ w) ** 2))
        assert got[name]["train_rmse"] == pytest.approx(np.sqrt(np.mean(tr)), rel=1e-8)
        assert got[name]["cv_rmse"] == pytest.approx(np.sqrt(np.mean(va)), rel=1e-8)
    assert sum(r["chosen"] for r in got.values()) == 1


def test_ridge_matches_closed_form(spark, sf01, regression_rows):
    rows = regression_rows
    x = np.column_stack([[r[f"z_{n}"] for r in rows] for n in wine.RIDGE_FEATURES])
    y = np.array([r["alcohol"] for r in rows])
    fold = np.array([r["fold"] for r in rows])

    def fit(xs, ys, alpha):
        xm, ym = xs.mean(0), ys.mean()
        w = np.linalg.solve((xs - xm).T @ (xs - xm) + alpha * np.eye(xs.shape[1]), (xs - xm).T @ (ys - ym))
        return ym - xm @ w, w

    cv = []
    for alpha in wine.RIDGE_ALPHAS:
        errs = []
        for f in range(5):
            b, w = fit(x[fold != f], y[fold != f], alpha)
            errs.append(np.mean((y[fold == f] - b - x[fold == f] @ w) ** 2))
        cv.append(np.mean(errs))
    best = int(np.argmin(cv))
    b, w = fit(x, y, wine.RIDGE_ALPHAS[best])
    got = {r["term"]: r["value"] for r in wine.wine_alcohol_ridge(spark, sf01).collect()}
    assert got["alpha"] == wine.RIDGE_ALPHAS[best] and got["cv_mse"] == pytest.approx(cv[best], rel=1e-9)
    assert got["intercept"] == pytest.approx(b, rel=1e-9)
    assert np.allclose([got[n] for n in wine.RIDGE_FEATURES], w, rtol=1e-8, atol=1e-12)


def _newton(d, y, iters=60):
    b = np.zeros(d.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-d @ b))
        h = d.T @ (d * (p * (1 - p))[:, None]) + 1e-12 * np.eye(d.shape[1])
        b = b - np.linalg.solve(h, d.T @ (p - y))
    return b


def _mean_logloss(d, y, b):
    p = 1 / (1 + np.exp(-d @ b))
    return float(np.mean(-np.log(np.clip(np.where(y == 1, p, 1 - p), 1e-15, 1 - 1e-15))))


def test_colour_feature_sets_match_numpy_newton(spark, sf01):
    p = wine.prepare(spark, sf01, "colour")
    rows = p.train.collect()
    names = ["fixed_acidity", "pH", "residual_sugar", "density", "citric_acid", "volatile_acidity",
             "total_sulfur_dioxide", "alcohol"]
    cols = _design(rows, names)
    y = np.array([float(r["type_num"]) for r in rows])
    fold = np.array([r["fold"] for r in rows])
    sets = _sets(cols, ["volatile_acidity", "residual_sugar", "total_sulfur_dioxide", "density", "alcohol"])
    got = {r["feature_set"]: r for r in wine.wine_color_feature_set_cv(spark, sf01).collect()}
    for name, x in sets.items():
        d = np.column_stack([np.ones(len(y)), x])
        tr, va = [], []
        for f in range(5):
            b = _newton(d[fold != f], y[fold != f])
            tr.append(_mean_logloss(d[fold != f], y[fold != f], b))
            va.append(_mean_logloss(d[fold == f], y[fold == f], b))
        assert got[name]["train_logloss"] == pytest.approx(np.mean(tr), rel=1e-6)
        assert got[name]["cv_logloss"] == pytest.approx(np.mean(va), rel=1e-6)


def _kkt_ok(grad, coef, l1, tol):
    for g, w in zip(grad, coef):
        if w != 0:
            if abs(g + l1 * np.sign(w)) > tol:
                return False
        elif abs(g) > l1 + tol:
            return False
    return True


def test_lasso_and_elastic_net_meet_optimality(spark, sf01, regression_rows):
    y = np.array([r["alcohol"] for r in regression_rows])
    for job, names in ((wine.wine_alcohol_lasso, wine.LASSO_FEATURES), (wine.wine_alcohol_elastic_net,
                                                                        wine.ENET_FEATURES)):
        terms = {r["term"]: r["value"] for r in job(spark, sf01).collect()}
        x = np.column_stack([[r[f"z_{n}"] for r in regression_rows] for n in names])
        w = np.array([terms[n] for n in names])
        ratio = terms.get("l1_ratio", 1.0)
        l1, l2 = terms["alpha"] * ratio, terms["alpha"] * (1 - ratio)
        resid = y - terms["intercept"] - x @ w
        grad = -(x - x.mean(0)).T @ resid / len(y) + l2 * w
        assert abs(resid.mean()) < 1e-8
        assert _kkt_ok(grad, w, l1, 1e-7)


@pytest.mark.parametrize("job, names, ratio", [
    (wine.wine_color_logistic_lasso, wine.LOGISTIC_LASSO_FEATURES, 1.0),
    (wine.wine_color_logistic_ridge, wine.LOGISTIC_RIDGE_FEATURES, 0.0),
    (wine.wine_color_logistic_elastic_net, wine.LOGISTIC_ENET_FEATURES, None),
])
def test_penalised_logistic_models_meet_optimality(spark, sf01, job, names, ratio):
    rows = wine.prepare(spark, sf01, "colour").train.collect()
    terms = {r["term"]: r["value"] for r in job(spark, sf01).collect()}
    ratio = terms["l1_ratio"] if ratio is None else ratio
    x = np.column_stack([[r[f"z_{n}"] for r in rows] for n in names])
    y = np.array([float(r["type_num"]) for r in rows])
    b = np.array([terms["intercept"], *[terms[n] for n in names]])
    d = np.column_stack([np.ones(len(y)), x])
    grad = d.T @ (1 / (1 + np.exp(-d @ b)) - y)
    assert abs(grad[0]) < 1e-4
    assert _kkt_ok(grad[1:] + (1 - ratio) / terms["C"] * b[1:], b[1:], ratio / terms["C"], 1e-4)
