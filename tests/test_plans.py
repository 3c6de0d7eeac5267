"""Physical plans: built-in expressions only, filters and pruning reach the scan."""

from __future__ import annotations

import pytest

from tessera.plans import air, baseball, football, lineitem, students


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", [
    lineitem.lineitem_return_ratio_leaderboard, air.air_check_flags, air.air_station_month_means,
    baseball.hof_pitcher_profile, football.qb_td_int_leaderboard_ieee, students.student_crosstab_three_way,
    students.student_grade_density,
])
def test_no_python_evaluation_in_core_jobs(spark, sf01, capsys, job):
    plan = _plan(job(spark, sf01), capsys)
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_leaderboard_pushes_filters_and_prunes_columns(spark, sf01, capsys):
    plan = _plan(lineitem.lineitem_return_ratio_leaderboard(spark, sf01), capsys)
    assert "PushedFilters: [IsNotNull(l_linestatus), IsNotNull(l_shipdate), EqualTo(l_linestatus,F)" in plan
    assert ("ReadSchema: struct<l_partkey:bigint,l_quantity:double,l_returnflag:string,l_linestatus:string,"
            "l_shipdate:timestamp_ntz>") in plan
    assert "TakeOrderedAndProject" in plan


def test_station_means_aggregate_partially_before_the_shuffle(spark, sf01, capsys):
    plan = _plan(air.air_station_month_means(spark, sf01), capsys)
    assert "partial_avg" in plan or "partial_count" in plan


def test_copies_are_sought_after_the_shuffle(spark, sf01, capsys):
    text = _plan(air.clean_readings(air.read_raw(spark, sf01)), capsys)
    operators = [word for line in text.split("\n\n")[0].splitlines() for word in ("HashAggregate", "Exchange", "Scan") if word in line]
    assert operators == ["HashAggregate", "HashAggregate", "Exchange", "Scan"]
