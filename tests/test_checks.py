"""The check chain: flags accumulate, no row is dropped, bad arguments are
rejected by reading the schema only."""

from __future__ import annotations

import decimal
import warnings

import pytest
from pyspark.sql import types as T

from tessera.names import col
from tessera.operators.checks import CheckError, DataCheck

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("O3", T.DoubleType()),
    T.StructField("Season", T.StringType()),
    T.StructField("a.b(c)", T.DoubleType()),
    T.StructField("price", T.DecimalType(10, 2)),
])


@pytest.fixture
def table(spark):
    rows = [
        (1, 1300.0, "Fall", 0.0, decimal.Decimal("1.50")),
        (2, 1299.9, "Winter", 5.0, decimal.Decimal("0.00")),
        (3, None, None, None, None),
        (4, float("nan"), "fall", 10.0, decimal.Decimal("2.00")),
        (5, 2000.0, "Spring", -1.0, decimal.Decimal("3.25")),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def flags(df, name):
    return {r[0]: r[1] for r in df.select("id", col(name)).collect()}


def test_interval_bounds_are_inclusive_and_null_propagates(table):
    out = DataCheck(table).check_interval("O3", lower=1300).df
    assert flags(out, "Interval_Check_O3") == {1: True, 2: False, 3: None, 4: None, 5: True}
    both = DataCheck(table).check_interval("a.b(c)", lower=0, upper=5).df
    assert flags(both, "Interval_Check_a.b(c)") == {1: True, 2: True, 3: None, 4: False, 5: False}


def test_interval_accepts_decimal_and_a_zero_bound(table):
    out = DataCheck(table).check_interval("price", upper=0).df
    assert flags(out, "Interval_Check_price") == {1: False, 2: True, 3: None, 4: False, 5: False}


def test_levels_are_exact_and_null_propagates(table):
    out = DataCheck(table).check_levels("Season", ["Fall", "Winter"]).df
    assert flags(out, "Levels_Check_Season") == {1: True, 2: True, 3: None, 4: False, 5: False}
    empty = DataCheck(table).check_levels("Season", []).df
    assert flags(empty, "Levels_Check_Season") == {1: False, 2: False, 3: None, 4: False, 5: False}


def test_missing_counts_nan_and_is_never_null(table):
    out = DataCheck(table).check_missing("O3").check_missing("Season").df
    assert flags(out, "Missing_Check_O3") == {1: False, 2: False, 3: True, 4: True, 5: False}
    assert flags(out, "Missing_Check_Season") == {1: False, 2: False, 3: True, 4: False, 5: False}


def test_chain_keeps_rows_and_a_repeat_replaces_its_flag(table):
    out = (DataCheck(table).check_interval("O3", lower=1300).check_interval("O3", upper=1300)
           .check_missing("Season").df)
    assert out.count() == table.count()
    assert out.columns.count("Interval_Check_O3") == 1
    assert flags(out, "Interval_Check_O3")[5] is False


@pytest.mark.parametrize("call", [
    lambda c: c.check_interval("nope", lower=1),
    lambda c: c.check_interval("O3"),
    lambda c: c.check_interval("Season", lower=1),
    lambda c: c.check_levels("nope", ["x"]),
    lambda c: c.check_levels("O3", ["x"]),
    lambda c: c.check_missing("nope"),
    lambda c: c.min_max("Season"),
    lambda c: c.string_counts("nope"),
    lambda c: c.string_counts("Season", "O3"),
])
def test_bad_arguments_raise(table, call):
    with pytest.raises(CheckError):
        call(DataCheck(table))


def test_warn_mode_returns_the_table_unchanged(table):
    check = DataCheck(table, on_error="warn")
    with warnings.catch_warnings(record=True):
        warnings.simplefilter("always")
        out = check.check_interval("Season", lower=1)
        assert out.df.columns == table.columns
        assert check.min_max("Season") is None


def test_min_max_orders_minima_first_and_groups_null(table):
    mm = DataCheck(table).min_max(None, group_by="Season")
    assert mm.columns == ["Season", "min_id", "min_O3", "min_a.b(c)", "min_price",
                          "max_id", "max_O3", "max_a.b(c)", "max_price"]
    got = {r["Season"]: r["min_id"] for r in mm.collect()}
    assert got[None] == 3


def test_string_counts_keep_null_level(table):
    got = {(r[0], r[1]) for r in DataCheck(table).string_counts("Season").collect()}
    assert (None, 1) in got and ("fall", 1) in got
