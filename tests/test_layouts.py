"""Results don't depend on how a table is stored, and follow its rows when they change."""

from __future__ import annotations

import pytest

from tests.helpers import same_rows
from tessera.plans import wine
from tessera.plans.memo import files_state
from tessera.sources.tables import load_table


def test_wine_split_is_the_same_for_other_files(spark, sf01, scratch):
    for name in ("red_wines", "white_wines"):
        load_table(spark, sf01, name).orderBy("alcohol").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    assert same_rows(wine.wine_stratified_split(spark, sf01).collect(), wine.wine_stratified_split(spark, scratch).collect())


def test_new_rows_change_what_is_remembered(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/t.parquet")
    before = files_state(spark, scratch)
    assert before == files_state(spark, scratch)
    spark.range(2).write.mode("append").parquet(f"{scratch}/t.parquet")
    assert before != files_state(spark, scratch)
