"""Histogram, density, box-plot numbers and grouped lines against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tessera.operators import distributions as D


def test_histogram_edges_and_last_bin(spark):
    vals = [0.0, 1.0, 2.5, 5.0, 9.99, 10.0, None]
    df = spark.createDataFrame([("a", v) for v in vals] + [("b", 3.0)], "g string, v double")
    rows = D.histogram(df, "v", by="g", bins=10).collect()
    got = {(r["g"], r["bin"]): r["count"] for r in rows}
    assert len(rows) == 20
    assert got[("a", 1)] == 1 and got[("a", 2)] == 1 and got[("a", 3)] == 1 and got[("a", 6)] == 1
    assert got[("a", 10)] == 2 and got[("b", 4)] == 1 and got[("b", 5)] == 0
    counts, _ = np.histogram([v for v in vals if v is not None], bins=10, range=(0, 10))
    assert [got[("a", b)] for b in range(1, 11)] == counts.tolist()


def test_histogram_constant_values_fill_bin_one(spark):
    df = spark.createDataFrame([("a", 2.0), ("a", 2.0)], "g string, v double")
    got = {r["bin"]: r["count"] for r in D.histogram(df, "v", by="g").collect()}
    assert got[1] == 2 and sum(got.values()) == 2


def test_kernel_density_matches_brute_force(spark):
    vals = [1.0, 2.0, 2.0, 4.0, 7.0]
    df = spark.createDataFrame([("a", v) for v in vals] + [("c", 3.0), ("c", 3.0)], "g string, v double")
    rows = D.kernel_density(df, "v", by="g", grid_points=50).collect()
    assert {r["g"] for r in rows} == {"a"}
    x = np.array(vals)
    h = x.std(ddof=1) * len(x) ** -0.2
    lo, hi = x.min() - (x.max() - x.min()) / 2, x.max() + (x.max() - x.min()) / 2
    grid = np.linspace(lo, hi, 50)
    want = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(1) / (len(x) * h * math.sqrt(2 * math.pi))
    got = sorted((r["k"], r["x"], r["density"]) for r in rows)
    assert np.allclose([g[1] for g in got], grid) and np.allclose([g[2] for g in got], want)


def test_box_stats_whiskers_are_data_values(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 100.0]
    df = spark.createDataFrame([("a", v) for v in vals], "g string, v double")
    r = D.box_stats(df, "v", by="g").first()
    q1, med, q3 = np.percentile(vals, [25, 50, 75])
    iqr = q3 - q1
    assert (r["q1"], r["median"], r["q3"]) == (q1, med, q3)
    assert r["lower_whisker"] == min(v for v in vals if v >= q1 - 1.5 * iqr)
    assert r["upper_whisker"] == max(v for v in vals if v <= q3 + 1.5 * iqr)
    assert r["n_outliers"] == 1


def test_grouped_ols_matches_polyfit_and_nulls_constant_x(spark):
    rng = np.random.default_rng(1)
    x = np.tile(np.arange(11.0), 3)
    y = 12 + 2 * x + rng.normal(size=x.size)
    rows = [("a", float(a), float(b)) for a, b in zip(x, y)] + [("k", 1.0, 2.0), ("k", 1.0, 3.0)]
    got = {r["g"]: r for r in D.grouped_ols(spark.createDataFrame(rows, "g string, x double, y double"), "x", "y",
                                            "g").collect()}
    slope, intercept = np.polyfit(x, y, 1)
    assert got["a"]["slope"] == pytest.approx(slope) and got["a"]["intercept"] == pytest.approx(intercept)
    assert got["k"]["slope"] is None and got["k"]["n"] == 2


def test_approx_quartiles_are_ordered_data_values(spark):
    vals = [float(v) for v in range(1000)]
    df = spark.createDataFrame([("s", v) for v in vals], "g string, v double")
    r = D.approx_quartiles(df, "v", "g", accuracy=1000).first()
    assert r["n"] == 1000 and r["q25"] <= r["q50"] <= r["q75"]
    for q, p in ((r["q25"], 0.25), (r["q50"], 0.5), (r["q75"], 0.75)):
        assert q in vals and abs((q + 1) - math.ceil(p * 1000)) <= 10
