"""Joins with duplicate, unmatched and NULL keys; stacking; de-duplication."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators import relational as R


def test_inner_join_keeps_duplicates_on_both_sides(spark):
    left = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, v int")
    right = spark.createDataFrame([("a", "Y"), ("a", "Y"), ("b", "N"), (None, "Y")], "k string, f string")
    out = R.inner_join_filtered(left, right, "k", F.col("f") == "Y")
    assert sorted(r["v"] for r in out.collect()) == [1, 1, 2, 2]


def test_semi_join_keys_are_distinct(spark):
    left = spark.createDataFrame([("a",), ("a",), ("b",), ("c",)], "k string")
    right = spark.createDataFrame([("a",), ("a",), ("c",), ("d",)], "k string")
    assert sorted(r["k"] for r in R.semi_join_keys(left, right, "k").collect()) == ["a", "c"]


def test_left_join_totals_stops_fan_out_and_keeps_unmatched(spark):
    base = spark.createDataFrame([("p1",), ("p1",), ("p2",)], "k string")
    keys = spark.createDataFrame([("p1",), ("p1",), ("p1",), ("p2",)], "k string")
    right = spark.createDataFrame([("p1", 10), ("p1", 5)], "k string, ab int")
    got = {r["k"]: r["ab"] for r in R.left_join_totals(base, keys, right, "k", ["ab"]).collect()}
    assert got == {"p1": 30, "p2": None}


def test_outer_merge_one_key_column_and_null_safe(spark):
    a = spark.createDataFrame([("x", 1), (None, 2)], "k string, a int")
    b = spark.createDataFrame([("y", 3), (None, 4)], "k string, b int")
    plain = R.outer_merge(a, b, "k")
    assert plain.columns == ["k", "a", "b"] and plain.count() == 4
    safe = R.outer_merge(a, b, "k", null_safe=True)
    assert safe.count() == 3
    assert {(r["k"], r["a"], r["b"]) for r in safe.collect()} == {("x", 1, None), ("y", None, 3), (None, 2, 4)}


def test_union_tagged_stacks_by_name_and_keeps_duplicates(spark):
    a = spark.createDataFrame([(1.0, 2.0), (1.0, 2.0)], "x double, y double")
    b = spark.createDataFrame([(3.0, 4.0)], "y double, x double")
    out = R.union_tagged([(a, {"type": "red", "type_num": 1}), (b, {"type": "white", "type_num": 0})])
    rows = sorted((r["x"], r["y"], r["type"], r["type_num"]) for r in out.collect())
    assert rows == [(1.0, 2.0, "red", 1), (1.0, 2.0, "red", 1), (4.0, 3.0, "white", 0)]


def test_drop_copies_keeps_one_row_per_key(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "id long, v string")
    assert R.drop_copies(df, ["id"]).count() == 2


def test_exclude_levels_keeps_missing_values(spark):
    from tessera.operators.cleaning import exclude_levels, replace_sentinel

    df = spark.createDataFrame([("1",), ("WildCard",), (None,), ("SuperBowl",)], "week string")
    assert sorted(r[0] or "" for r in exclude_levels(df, "week", ["WildCard", "SuperBowl"]).collect()) == ["", "1"]
    s = spark.createDataFrame([(-200.0, 1.0), (3.0, -200.0)], "a double, b double")
    assert [tuple(r) for r in replace_sentinel(s, ["a", "b"], -200).collect()] == [(None, 1.0), (3.0, None)]


def test_from_pandas_turns_nan_into_null(spark):
    import numpy as np
    import pandas as pd

    from tessera.operators.checks import DataCheck
    from tessera.sources.pandas_bridge import from_pandas

    pdf = pd.DataFrame({"x": [1.0, np.nan, 2000.0], "s": ["a", None, "b"]})
    df = from_pandas(spark, pdf)
    assert [r["x"] for r in df.collect()] == [1.0, None, 2000.0]
    flags = [r["Interval_Check_x"] for r in DataCheck(df).check_interval("x", lower=1300).df.collect()]
    assert flags == [False, None, True]
