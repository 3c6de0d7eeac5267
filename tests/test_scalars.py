"""Scalar column functions: division rules, calendar parts, recoding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.functions import scalars as S


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_divide_null_rule(spark):
    got = one(spark, S.divide("a", "b"), [(1.0, 0.0), (0.0, 0.0), (3.0, 2.0), (None, 1.0)], "a double, b double")
    assert got == [None, None, 1.5, None]


def test_divide_ieee_rule_never_gives_nan(spark):
    got = one(spark, S.divide("a", "b", "ieee"), [(1.0, 0.0), (-2.0, 0.0), (0.0, 0.0), (3.0, 2.0), (None, 0.0)],
              "a double, b double")
    assert got == [float("inf"), float("-inf"), None, 1.5, None]


def test_round_half_even(spark):
    assert one(spark, S.round_half_even("x", 0), [(0.5,), (1.5,), (2.5,)], "x double") == [0.0, 2.0, 2.0]


def test_parse_date_accepts_one_digit_fields_and_rejects_junk(spark):
    got = one(spark, S.parse_date("d"), [("3/7/2022",), ("12/31/2023",), ("13/1/2022",), (None,)], "d string")
    assert got == [dt.date(2022, 3, 7), dt.date(2023, 12, 31), None, None]


def test_day_type_from_friday_to_monday(spark):
    days = [(dt.date(2024, 1, 5),), (dt.date(2024, 1, 6),), (dt.date(2024, 1, 7),), (dt.date(2024, 1, 8),), (None,)]
    assert one(spark, S.day_type("d"), days, "d date") == ["Weekday", "Weekend", "Weekend", "Weekday", None]


def test_time_type_switches_at_noon(spark):
    got = one(spark, S.time_type("t"), [("11:59:59",), ("12:00:00",), ("00:00:00",), ("bad",)], "t string")
    assert got == ["AM", "PM", "AM", None]


def test_month_name_and_season_edges(spark):
    dates = [(dt.date(2022, m, 1),) for m in (12, 1, 2, 3, 5, 6, 8, 9, 11)]
    assert one(spark, S.season("d"), dates, "d date") == [
        "Winter", "Winter", "Winter", "Spring", "Spring", "Summer", "Summer", "Fall", "Fall"]
    assert one(spark, S.month_name("d"), dates[:2], "d date") == ["December", "January"]


def test_recode_and_level_rank(spark):
    assert one(spark, S.recode("x", {1: "a", 2: "b"}), [(1,), (3,), (None,)], "x int") == ["a", None, None]
    ranks = one(spark, S.level_rank("s", S.SEASON_ORDER), [("Fall",), ("Winter",), ("x",)], "s string")
    assert ranks == [4, 1, None]


def test_indicator_treats_null_as_zero(spark):
    got = one(spark, S.indicator(F.col("t") == "single_family"), [("single_family",), ("condos",), (None,)],
              "t string")
    assert got == [1, 0, 0]


def test_safe_log(spark):
    got = one(spark, S.safe_log("x"), [(1.0,), (0.0,), (-1.0,), (None,)], "x double")
    assert got == [0.0, None, None, None]
