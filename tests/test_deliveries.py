"""Check suites, and text files with inferred types."""

from __future__ import annotations

import os

import pytest

from tessera.operators.checks import CheckError
from tessera.operators.suites import Check, run_suite
from tessera.plans.deliveries import load_source_files
from tessera.sources.csv import write_csv
from tessera.sources.inference import load_typed


def test_suite_counts_and_sets_failing_rows_aside(spark, scratch):
    # Made up for the test: bounds hit exactly, missing values of both kinds, and a column name of our own.
    rows = [(1, 0.0, "a"), (2, 10.0, "A"), (3, 10.1, None), (4, float("nan"), "b"), (5, None, "a"), (5, None, "a")]
    table = spark.createDataFrame(rows, "id int, v double, _check_0 string")
    checks = [Check("t", "v", "interval", 0, 10), Check("t", "v", "interval", lower=5), Check("t", "_check_0", "levels", levels=("a",)),
              Check("t", "v", "missing"), Check("empty", "v", "missing")]
    got = run_suite(spark, {"t": table, "empty": table.where("false")}, checks, f"{scratch}/aside").collect()
    assert [tuple(r)[3:] for r in got] == [(6, 3, 1, 0.1667), (6, 3, 1, 0.1667), (6, 1, 2, 0.3333), (6, 0, 3, 0.5), (0, 0, 0, None)]
    aside = spark.read.parquet(f"{scratch}/aside/t")
    assert aside.columns == [*table.columns, "failed_checks"]
    failed = sorted((r["id"], r["failed_checks"]) for r in aside.collect())
    assert failed == [(1, ["interval(v)"]), (2, ["levels(_check_0)"]), (3, ["interval(v)"]), (4, ["levels(_check_0)", "missing(v)"]),
                      (5, ["missing(v)"]), (5, ["missing(v)"])]


@pytest.mark.parametrize("bad", [Check("t", "w", "missing"), Check("t", "s", "interval", 0), Check("t", "v", "levels", levels=("a",)),
                                 Check("t", "v", "interval"), Check("u", "v", "missing"), Check("t", "v", "range", 0)])
def test_a_bad_check_is_refused_before_any_row_is_read(spark, scratch, bad):
    # A row of this table can't be read.
    table = spark.range(1).selectExpr("CAST(raise_error('read') AS DOUBLE) AS v", "'x' AS s")
    with pytest.raises(CheckError):
        run_suite(spark, {"t": table}, [Check("t", "v", "missing"), bad], f"{scratch}/aside")
    assert not os.path.exists(f"{scratch}/aside")


def test_types_hold_every_value_unchanged(spark, scratch):
    # Made up for the test: codes, long numbers, and text with separators, quotes and line breaks.
    columns = {
        "small": ["1", "-2147483648", None], "big": ["1", "2147483648", "0"], "real number": ["1.0", "2", "-3e-5"], "code": ["007", "12", "3"],
        "long": ["12345678901234567890", "1", None], "text": ['a;b "c"\r\n', "\n;\n", " x "], "none": [None, "", None], "odd": ["NaN", "1.5", "Infinity"],
    }
    table = spark.createDataFrame([*zip(*columns.values())], ", ".join(f"`{c}` string" for c in columns))
    write_csv(table, f"{scratch}/file", sep=";")
    got = load_typed(spark, f"{scratch}/file", ";")
    assert dict(got.dtypes) == {"small": "int", "big": "bigint", "real number": "double", "code": "string", "long": "string",
                                "text": "string", "none": "int", "odd": "double"}
    assert sorted(r["text"] for r in got.collect()) == sorted(columns["text"])
    assert sorted(r["code"] for r in got.collect()) == sorted(columns["code"])
    report = {r["column_name"]: tuple(r)[4:] for r in load_source_files(spark, {"f": f"{scratch}/file"}).collect()}
    assert report == {c: (3, sum(not x for x in v), len({x for x in v if x})) for c, v in columns.items()}
