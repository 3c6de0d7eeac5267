"""SQL text over registered tables, and the list of what is registered."""

from __future__ import annotations

import os

from tessera.plans import baseball, catalog
from tests.conftest import duck
from tests.helpers import same_rows


def test_careers_count_every_row_once(spark, scratch):
    tables = {
        "hall_of_fame": ([("a", 1990, 100.0, 40.0, "N"), ("a", 1991, 0.0, 5.0, "Y"), ("a", 1991, 0.0, 5.0, "Y"), ("b", 1980, None, None, "N")],
                         "playerID string, yearid int, ballots double, votes double, inducted string"),
        "batting": ([("a", 10, None), ("a", 5, None), ("A", 7, 1)], "playerID string, H int, HR int"),
        "pitching": ([("a", 3, 9), ("a", 4, 9)], "playerID string, W int, SO int"),
        "managers": ([("b", 50, 60)], "playerID string, W int, L int"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    got = sorted(tuple(r) for r in baseball.hof_candidate_careers(spark, scratch).collect())
    assert got == [("a", 1990, 2, 0.4, 1991, 15, None, 7, 18, None, None), ("b", 1980, 1, None, None, None, None, None, None, 50, 60)]
    own = baseball.hof_candidate_careers(spark, scratch, "SELECT count(*) AS n FROM batting JOIN pitching USING (playerID)")
    assert own.first()["n"] == 4


def test_inventory_lists_sizes_and_later_tables(spark, odd):
    spark.createDataFrame([(1.0, None), (float("nan"), "x"), (float("nan"), "x"), (1.0, None)], "v double, s string").createOrReplaceTempView("late")
    spark.createDataFrame([], "v double").createOrReplaceTempView("nothing")
    try:
        rows = [tuple(r) for r in catalog.table_inventory(spark, odd).collect()]
    finally:
        spark.catalog.dropTempView("late")
        spark.catalog.dropTempView("nothing")
    assert ("late", 2, 4, 2) in rows and ("nothing", 1, 0, 0) in rows
    assert same_rows([r for r in rows if r[0] in catalog.INPUT_TABLES], duck(odd).sql(catalog.TABLE_INVENTORY_SQL).fetchall())
