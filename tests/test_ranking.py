"""Ranks, quantiles and resampled slopes against NumPy."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from tessera.operators.distributions import grouped_lines
from tessera.operators.ranking import exact_quantiles, ranked
from tessera.operators.resampling import resampled_slopes, slopes
from tessera.plans import students
from tests.helpers import same_rows


def test_ranks_follow_the_order_across_partitions(spark):
    table = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("v"), F.when(F.col("id") % 10 > 0, F.col("id") % 3).alias("k")).repartition(11)
    rows = ranked(spark, table, [F.desc_nulls_last("k"), F.asc("v")], "place").collect()
    want = sorted(rows, key=lambda r: (r["k"] is None, -(r["k"] or 0), r["v"]))
    assert [r["place"] for r in want] == [*range(1, 5001)]
    assert ranked(spark, table.where("false"), [F.asc("v")]).count() == 0


def test_quantiles_of_hot_and_small_groups(spark):
    draw = np.random.default_rng(1)
    groups = {"hot": draw.normal(size=6000), "ties": draw.integers(0, 4, 500).astype(float), "one": np.array([3.0]), "two": np.array([1.0, 2.0])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("one", None), ("one", float("nan")), (None, 1.0), ("none", None)]
    table = spark.createDataFrame(rows, "g string, v double").repartition(7)
    shares = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = {r["g"]: r["quantiles"] for r in exact_quantiles(spark, table, "v", "g", shares).collect()}
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert np.allclose(got[g], np.quantile(values, shares), rtol=0, atol=1e-12)


def test_lines_use_rows_with_both_values(spark):
    nan = float("nan")
    rows = [("a", 1.0, 2.0, 1.0), ("a", 2.0, 4.5, None), ("a", 4.0, 8.0, nan), ("a", nan, 9.0, 2.0), ("b", 1.0, 1.0, 5.0), ("b", 1.0, 3.0, 5.0)]
    table = spark.createDataFrame(rows, "k string, x double, y double, z double")
    got = {(r["k"], r["y"]): (r["n"], r["slope"], r["intercept"]) for r in grouped_lines(table, [("x", "y"), ("x", "z")], "k").collect()}
    slope, intercept = np.polyfit([1, 2, 4], [2, 4.5, 8], 1)
    assert np.allclose(got["a", "y"], (3, slope, intercept))
    assert got["a", "z"] == (1, None, None) and got["b", "y"] == (2, None, None)


def test_slopes_equal_a_fit_of_copied_rows():
    draw = np.random.default_rng(2)
    x, y, counts = draw.integers(0, 20, 30), draw.integers(0, 20, 30), draw.multinomial(50, np.full(30, 1 / 30), 40)
    counts[0] = np.where(np.arange(30) == 3, 50, 0)
    got = slopes(x, y, counts)
    assert np.isnan(got[0])
    for row, slope in zip(counts[1:], got[1:]):
        assert abs(slope - np.polyfit(np.repeat(x, row), np.repeat(y, row), 1)[0]) < 1e-9


def test_resampling_meets_the_distribution_over_all_resamples(spark, scratch):
    # A school so small that all its resamples can be listed; one with equal grades; and one student alone.
    grades = {"s": [(5, 6), (8, 8), (11, 14), (3, 1), (12, 10)], "flat": [(7, 1), (7, 9)], "one": [(4, 4)]}
    rows = [(s, a, b) for s, each in grades.items() for a, b in each]
    table = spark.createDataFrame(rows, "school string, G1 int, G3 int")
    table.write.parquet(f"{scratch}/students.parquet")
    got = {r["school"]: r for r in students.student_slope_resampling(spark, scratch).collect()}
    every = np.array([np.bincount(p, minlength=5) for p in product(range(5), repeat=5)])
    true = slopes(*np.array(grades["s"]).T, every)
    true = true[~np.isnan(true)]
    low, high = got["s"]["low_95"], got["s"]["high_95"]
    assert (true < low - 1e-9).mean() <= 0.035 and (true <= low + 1e-9).mean() >= 0.015
    assert (true > high + 1e-9).mean() <= 0.035 and (true >= high - 1e-9).mean() >= 0.015
    assert abs(got["s"]["p_above_one"] - (true > 1 + 1e-9).mean()) < 0.03 and 4900 < got["s"]["resamples"] <= 5000
    assert tuple(got["flat"])[1:] == (2, None, 0, None, None, None) == (2, *tuple(got["one"])[2:])


def test_one_seed_gives_the_same_slopes_under_any_partitioning(spark, sf01):
    table = spark.read.parquet(f"{sf01}/students.parquet")
    first, again, other = (resampled_slopes(t, "G1", "G3", "school", 300, seed).collect() for t, seed in ((table, 1), (table.repartition(13, "age"), 1), (table, 2)))
    assert same_rows(first, again, places=15) and not same_rows(first, other)
