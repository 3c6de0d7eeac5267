"""Streams equal their batch results, across several batches and a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tessera.plans import air
from tests.helpers import same_rows


def _write_parts(df, folder, parts):
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{folder}/tmp_{i}")
        (name,) = [f for f in os.listdir(f"{folder}/tmp_{i}") if f.endswith(".parquet")]
        os.rename(f"{folder}/tmp_{i}/{name}", f"{folder}/part_{i}.parquet")


def test_air_stream_dedupes_across_batches_and_restarts(spark, odd, scratch):
    raw = air.read_raw(spark, odd)
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    early = raw.filter(F.col("reading_id") < 10000)
    late = raw.filter(F.col("reading_id") >= 10000)
    resent = raw.filter(F.col("reading_id") < 200)
    _write_parts(raw, src, [early, late.filter(F.col("reading_id") < 20000)])
    air.run_clean_stream(spark, src, out, ckpt)
    first = spark.read.parquet(out).count()
    _write_parts(raw, f"{scratch}/more", [late.filter(F.col("reading_id") >= 20000), resent])
    for name in os.listdir(f"{scratch}/more"):
        if name.endswith(".parquet"):
            os.rename(f"{scratch}/more/{name}", f"{src}/late_{name}")
    air.run_clean_stream(spark, src, out, ckpt)
    got = spark.read.parquet(out)
    want = air.standard_checks(air.clean_readings(raw)).df
    assert first < got.count()
    assert got.count() == want.count() == got.select("reading_id").distinct().count()
    assert same_rows(got.collect(), want.select(*got.columns).collect())
