"""Least-squares models from sufficient statistics.

For squared-error models (ordinary least squares, ridge, lasso and elastic
net) the objective depends on the data only through the count, the means and
the centred cross-products of features and label. One Spark aggregation per
group (for example per cross-validation fold) collects those numbers; every
fit and every validation error of a whole penalty grid is then solved from
p x p matrices on the driver. A 5-fold search over thousands of penalties
costs one pass over the data instead of one pass per fit.

The moments are reduced per task from Arrow batches with NumPy and merged
with a numerically stable pairwise update, so large means do not swamp small
variances; the driver receives only p x p matrices.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.models.partials import combine_partials


@dataclass
class Moments:
    """Count, means and centred sums of squares and cross-products of (X, y)."""

    n: float
    mean_x: np.ndarray
    mean_y: float
    cxx: np.ndarray  # sum (x - mean_x)(x - mean_x)'
    cxy: np.ndarray  # sum (x - mean_x)(y - mean_y)
    cyy: float       # sum (y - mean_y)^2

    def __add__(self, other: "Moments") -> "Moments":
        if self.n == 0:
            return other
        if other.n == 0:
            return self
        n = self.n + other.n
        dx = other.mean_x - self.mean_x
        dy = other.mean_y - self.mean_y
        f = self.n * other.n / n
        return Moments(
            n,
            self.mean_x + dx * other.n / n,
            self.mean_y + dy * other.n / n,
            self.cxx + other.cxx + f * np.outer(dx, dx),
            self.cxy + other.cxy + f * dx * dy,
            self.cyy + other.cyy + f * dy * dy,
        )

    @staticmethod
    def total(parts: Sequence["Moments"]) -> "Moments":
        out = parts[0]
        for p in parts[1:]:
            out = out + p
        return out

    @property
    def p(self) -> int:
        return len(self.mean_x)


def _merge_moments(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Combine two flat [n, mean(q), M2(q x q)] partials (pairwise update, stable)."""
    q = int(round((-1 + np.sqrt(1 + 4 * (len(a) - 1))) / 2))
    na, nb = a[0], b[0]
    if na == 0:
        return b
    if nb == 0:
        return a
    n = na + nb
    ma, mb = a[1:1 + q], b[1:1 + q]
    d = mb - ma
    mean = ma + d * (nb / n)
    m2 = a[1 + q:] + b[1 + q:] + np.outer(d, d).ravel() * (na * nb / n)
    return np.concatenate([[n], mean, m2])


def _block_moments(block: np.ndarray) -> np.ndarray:
    mean = block.mean(axis=0)
    centred = block - mean
    return np.concatenate([[float(len(block))], mean, (centred.T @ centred).ravel()])


def moments_by_group(df: DataFrame, features: Sequence[Column], label: Column, group: Column | None = None
                     ) -> dict:
    """Moments of (features, label) per integer value of ``group``, in one pass.

    Rows with a NULL feature, label or group are left out. Each task reduces
    its Arrow batches to centred cross-products with NumPy; partials merge
    with the pairwise update, so large means do not swamp small variances.
    Returns {group value (None without a group): Moments}.
    """
    p = len(features)
    q = p + 1
    names = [f"__x{i}" for i in range(p)] + ["__y"]
    cols = [f.cast("double").alias(n) for f, n in zip(features, names)] + [label.cast("double").alias("__y")]
    cols.append((group if group is not None else F.lit(0)).cast("long").alias("__g"))
    src = df.select(*cols)
    for n in names + ["__g"]:
        src = src.filter(F.col(n).isNotNull())

    def per_batch(pdf):
        data = pdf[names].to_numpy(dtype=float)
        keys = pdf["__g"].to_numpy()
        return {int(k): _block_moments(data[keys == k]) for k in np.unique(keys)}

    out = {}
    for k, v in combine_partials(src, per_batch, _merge_moments).items():
        n = v[0]
        mean = v[1:1 + q]
        m2 = v[1 + q:].reshape(q, q)
        out[k if group is not None else None] = Moments(
            n, mean[:p].copy(), float(mean[p]), m2[:p, :p].copy(), m2[:p, p].copy(), float(m2[p, p]))
    return out


@dataclass
class LinearFit:
    intercept: float
    coef: np.ndarray

    def sse(self, m: Moments) -> float:
        """Sum of squared errors of this fit on the rows summarised by ``m``."""
        w = self.coef
        bias = m.mean_y - self.intercept - float(m.mean_x @ w)
        return float(m.cyy - 2 * w @ m.cxy + w @ m.cxx @ w + m.n * bias * bias)

    def mse(self, m: Moments) -> float:
        return max(self.sse(m), 0.0) / m.n


def _finish(m: Moments, w: np.ndarray) -> LinearFit:
    return LinearFit(float(m.mean_y - m.mean_x @ w), w)


def ols(m: Moments) -> LinearFit:
    """Least squares with an intercept (minimum-norm solution if singular)."""
    w = np.linalg.lstsq(m.cxx, m.cxy, rcond=None)[0]
    return _finish(m, w)


def ridge(m: Moments, alpha: float) -> LinearFit:
    """Minimise RSS + alpha * |w|^2 with an unpenalised intercept (exact solution)."""
    w = np.linalg.solve(m.cxx + alpha * np.eye(m.p), m.cxy)
    return _finish(m, w)


def elastic_net(m: Moments, l1: float, l2: float, w0: np.ndarray | None = None, scale: np.ndarray | None = None,
                tol: float = 1e-12, max_sweeps: int = 100_000) -> LinearFit:
    """Minimise RSS/(2n) + l1 * |s*w|_1 + l2/2 * |s*w|^2 by cyclic coordinate descent.

    ``scale`` s (default 1) puts the penalty on the coefficients of features
    multiplied by s, as when features are standardised before fitting; the
    returned coefficients are on the original feature scale. A feature with
    zero scale gets coefficient 0. ``w0`` warm-starts the descent.
    """
    p = m.p
    s = np.ones(p) if scale is None else np.asarray(scale, dtype=float)
    live = s > 0
    safe = np.where(live, s, 1.0)
    # Work on scaled features u = x / s, whose coefficients are v = s * w.
    g = m.cxx / np.outer(safe, safe) / m.n
    c = m.cxy / safe / m.n
    if l1 == 0:
        # No L1 term: the minimiser solves (G + l2 I) v = c exactly.
        idx = np.flatnonzero(live & (np.diag(g) > 0))
        v = np.zeros(p)
        if idx.size:
            sub = g[np.ix_(idx, idx)] + l2 * np.eye(idx.size)
            v[idx] = np.linalg.lstsq(sub, c[idx], rcond=None)[0]
        return _finish(m, np.where(live, v / safe, 0.0))
    usable = live & (np.diag(g) > 0)
    v = np.zeros(p) if w0 is None else np.asarray(w0, dtype=float) * safe
    v[~usable] = 0.0
    loose = max(tol, 1e-7)
    for sweep in range(max_sweeps):
        biggest = 0.0
        for j in np.flatnonzero(usable):
            rho = c[j] - g[j] @ v + g[j, j] * v[j]
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (g[j, j] + l2)
            biggest = max(biggest, abs(new - v[j]))
            v[j] = new
        scale_v = 1.0 + np.max(np.abs(v))
        if biggest <= loose * scale_v:
            exact = _polish(g, c, v, l1, l2, usable)
            if exact is not None:
                v = exact
                break
            if biggest <= tol * scale_v:
                break
            loose = max(loose * 0.01, tol)
    else:
        raise RuntimeError(f"coordinate descent did not converge in {max_sweeps} sweeps")
    return _finish(m, np.where(live, v / safe, 0.0))


def _polish(g: np.ndarray, c: np.ndarray, v: np.ndarray, l1: float, l2: float, usable: np.ndarray):
    """The exact minimiser for the active set and signs of ``v``, if it satisfies the optimality conditions.

    With the nonzero set A and its signs s fixed, the minimiser solves
    (G_AA + l2 I) v_A = c_A - l1 s_A. It is the optimum when the signs hold and
    every other coordinate has |c_j - G_j v| <= l1.
    """
    active = np.flatnonzero((v != 0) & usable)
    out = np.zeros_like(v)
    if active.size:
        signs = np.sign(v[active])
        try:
            out[active] = np.linalg.solve(g[np.ix_(active, active)] + l2 * np.eye(active.size),
                                          c[active] - l1 * signs)
        except np.linalg.LinAlgError:
            return None
        if np.any(np.sign(out[active]) != signs):
            return None
    rest = np.flatnonzero(usable & (out == 0))
    slack = np.abs(c[rest] - g[rest] @ out)
    if np.all(slack <= l1 * (1 + 1e-9) + 1e-15):
        return out
    return None


def lasso_alpha_max(m: Moments, l1_ratio: float = 1.0) -> float:
    """Smallest alpha at which every lasso / elastic-net coefficient is zero."""
    return float(np.max(np.abs(m.cxy)) / (m.n * l1_ratio))


def alpha_path(alpha_max: float, count: int, ratio: float = 1e-3) -> np.ndarray:
    """``count`` penalties evenly spaced in log from ``alpha_max`` down to ``alpha_max * ratio``."""
    return np.geomspace(alpha_max, alpha_max * ratio, count)


def fold_pairs(by_fold: dict) -> list[tuple[object, Moments, Moments]]:
    """(fold, training moments, validation moments) for every fold."""
    folds = sorted(k for k in by_fold if k is not None)
    out = []
    for f in folds:
        train = Moments.total([by_fold[g] for g in folds if g != f])
        out.append((f, train, by_fold[f]))
    return out
