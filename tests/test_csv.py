"""CSV hand-over: what is written is what is read back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from tessera.sources.csv import read_csv, write_csv

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("d", T.DateType()),
    T.StructField("t", T.StringType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("note", T.StringType()),
])


def test_round_trip_keeps_nulls_text_and_types(spark, scratch):
    # Made-up remarks with quotes, separators, line breaks and edge spaces.
    notes = ['plain', 'has "quotes", and, commas', 'line one\nline two\r\nthree', '  padded  ', None,
             'back\\slash "\\"', 'x' * 5000]
    rows = [(i, dt.date(2021, 1, 1 + i) if i % 3 else None, "18:00:00", 1e-4 * i if i % 2 else None, n)
            for i, n in enumerate(notes)]
    df = spark.createDataFrame(rows, SCHEMA)
    write_csv(df.repartition(3), f"{scratch}/out")
    back = read_csv(spark, f"{scratch}/out", schema=SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())
    assert back.schema == SCHEMA


def test_header_written_once_per_file(spark, scratch):
    df = spark.createDataFrame([(1, None, "a", 1.0, "n")], SCHEMA)
    write_csv(df.coalesce(1), f"{scratch}/one")
    import glob

    (path,) = glob.glob(f"{scratch}/one/part-*.csv")
    lines = open(path).read().splitlines()
    assert lines[0] == "id,d,t,x,note" and len(lines) == 2


def test_empty_string_reads_back_as_null(spark, scratch):
    df = spark.createDataFrame([(1, None, "", None, "")], SCHEMA)
    write_csv(df, f"{scratch}/e")
    row = read_csv(spark, f"{scratch}/e", schema=SCHEMA).first()
    assert row["t"] is None and row["note"] is None
