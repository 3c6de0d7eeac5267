"""Stream monitors equal a batch run, across files, late rows and restarts; the backtest equals direct fits."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from tessera.functions import scalars as S


def _files(table, folder, parts, names):
    """Write `table` as files that come to `folder` one after the other; `names` orders them."""
    os.makedirs(folder, exist_ok=True)
    for part, name in zip(parts, names):
        table.where(part).coalesce(1).write.parquet(f"{folder}-{name}")
        (file,) = [f for f in os.listdir(f"{folder}-{name}") if f.endswith(".parquet")]
        os.rename(f"{folder}-{name}/{file}", f"{folder}/{name}.parquet")


def test_times_need_no_zone(spark):
    rows = spark.sql("SELECT TIMESTAMP_NTZ'2022-03-27 01:59:59.25' AS a, TIMESTAMP_NTZ'2022-03-29 03:00:00' AS b")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")  # its clocks skip an hour in between
    try:
        got = rows.select(S.seconds_between("a", "b"), S.seconds_between("b", "a"), S.hour_start("a").cast("string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(got) == (176400.75, -176400.75, "2022-03-27 01:00:00")
