"""Descriptive statistics compared with pandas and NumPy on small built tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tessera.operators import summaries as SM


@pytest.fixture
def grades(spark):
    rows = [("GP", "F", "yes", 10.0), ("GP", "M", "no", 12.0), ("GP", "F", "yes", 15.0),
            ("MS", "F", None, 8.0), ("MS", "M", "no", None), (None, "F", "yes", 11.0), ("MS", "M", "no", 9.0)]
    return spark.createDataFrame(rows, "school string, sex string, internet string, g double")


def test_describe_matches_pandas(grades):
    got = {r["school"]: r for r in SM.describe(grades, ["g"], by="school", name_column=None).collect()}
    pdf = grades.toPandas()
    for school, grp in pdf.dropna(subset=["school"]).groupby("school"):
        d = grp["g"].describe()
        r = got[school]
        assert r["count"] == d["count"]
        assert r["mean"] == pytest.approx(d["mean"])
        assert r["q25"] == pytest.approx(d["25%"]) and r["q50"] == pytest.approx(d["50%"])
        assert r["q75"] == pytest.approx(d["75%"]) and r["max"] == d["max"]
        assert (r["std"] is None and np.isnan(d["std"])) or r["std"] == pytest.approx(d["std"])


def test_describe_all_null_group_has_count_zero(spark):
    df = spark.createDataFrame([("a", None), ("b", 1.0)], "k string, v double")
    got = {r["k"]: r for r in SM.describe(df, ["v"], by="k", name_column=None).collect()}
    assert got["a"]["count"] == 0 and got["a"]["mean"] is None and got["a"]["q50"] is None


def test_crosstab_has_zero_cells_and_margins(grades):
    got = {(r[0], r[1]): r[2] for r in SM.crosstab(grades, "school", "internet").collect()}
    assert got[("MS", "yes")] == 0
    assert got[("GP", "All")] == 3 and got[("MS", "All")] == 2
    assert got[("All", "no")] == 3 and got[("All", "All")] == 5


def test_crosstab_rejects_a_real_all_level(spark):
    df = spark.createDataFrame([("All", "x"), ("b", "y")], "a string, b string")
    with pytest.raises(ValueError):
        SM.crosstab(df, "a", "b")


def test_three_way_crosstab_has_no_subtotals(grades):
    rows = SM.crosstab(grades, ["school", "sex"], "internet").collect()
    keys = {(r[0], r[1], r[2]) for r in rows}
    assert ("GP", "All", "All") not in keys
    assert ("All", "All", "yes") in keys and ("All", "All", "All") in keys


def test_grouped_stat_rejects_unknown_names(grades):
    with pytest.raises(ValueError):
        SM.grouped_stat(grades, "g", "school", stats=["mean", "mode"])


def test_grouped_stat_median_is_midpoint(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 10.0), ("a", 20.0)], "k string, v double")
    r = SM.grouped_stat(df, "v", "k").first()
    assert r["median"] == 6.0 and r["var"] == pytest.approx(np.var([1, 2, 10, 20], ddof=1))


def test_correlation_matrix_laws(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=50)
    pdf = pd.DataFrame({"x": x, "y": 2 * x + rng.normal(size=50), "c": np.ones(50)})
    pdf.loc[3, "y"] = np.nan
    df = spark.createDataFrame(pdf).replace(float("nan"), None)
    got = {(r["x"], r["y"]): r["r"] for r in SM.correlation_matrix(df, ["x", "y", "c"]).collect()}
    assert got[("x", "x")] == 1.0 and got[("x", "y")] == got[("y", "x")]
    assert got[("x", "y")] == pytest.approx(pdf[["x", "y"]].corr().iloc[0, 1])
    assert got[("c", "x")] is None and got[("c", "c")] is None


def test_value_counts_breaks_ties_by_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "v string")
    assert [tuple(r) for r in SM.value_counts(df, "v").collect()] == [("c", 2, 1), ("a", 1, 2), ("b", 1, 3)]


def test_tail_probability_two_sided_uses_the_median(spark):
    df = spark.createDataFrame([(float(v),) for v in [100, 200, 300, 300, 400]], "x double")
    r = SM.tail_probability(df, "x", 300).first()
    assert (r["n"], r["median"], r["p_above"], r["p_below"]) == (5, 300.0, 0.2, 0.4)
    assert r["p_two_sided"] == pytest.approx(2 * 0.8)


def test_top_k_ranks_with_ties_broken(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, None), (4, 7.0)], "k int, v double")
    got = [(r["k"], r["rank"]) for r in SM.top_k(df, [F.desc_nulls_last("v"), F.asc("k")], 3).collect()]
    assert got == [(4, 1), (1, 2), (2, 3)]


def test_non_missing_counts_treat_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, "b")], "x double, s string")
    got = {r["column"]: (r["rows"], r["non_missing"], r["missing"]) for r in SM.non_missing_counts(df).collect()}
    assert got == {"x": (3, 1, 2), "s": (3, 2, 1)}


def test_pivot_stats_keeps_empty_cells(spark):
    df = spark.createDataFrame([("grass", "dome", 1.0), ("turf", "open", 3.0), ("turf", "open", 5.0)],
                               "surface string, roof string, v double")
    got = {(r[0], r[1]): (r["mean"], r["std"]) for r in SM.pivot_stats(df, "v", "surface", "roof").collect()}
    assert got[("grass", "open")] == (None, None)
    assert got[("grass", "dome")] == (1.0, None) and got[("turf", "open")][0] == 4.0


def test_pivot_stats_keeps_levels_that_only_meet_null(spark):
    df = spark.createDataFrame([("grass", None, 1.0), ("turf", "open", 3.0), (None, "dome", 5.0)],
                               "surface string, roof string, v double")
    got = {(r[0], r[1]): r["mean"] for r in SM.pivot_stats(df, "v", "surface", "roof").collect()}
    assert got == {("grass", "open"): None, ("grass", "dome"): None, ("turf", "open"): 3.0, ("turf", "dome"): None}


def test_crosstab_takes_any_number_of_levels(spark):
    df = spark.range(12_000).selectExpr("id AS level", "id % 2 AS side")
    cells = SM.crosstab(df, "side", "level", margins=False)
    assert cells.agg({"count": "sum"}).first()[0] == 12_000 and cells.count() == 24_000
