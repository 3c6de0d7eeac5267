"""Seeded ranks, splits, folds and samples: exact sizes and independence of partitioning."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tessera.operators import sampling as SP


def _table(spark, n=1000):
    rows = [(i, "red" if i % 4 == 0 else "white", float(i % 7)) for i in range(n)]
    return spark.createDataFrame(rows, "id long, type string, v double")


def _assignment(df, col):
    return {r["id"]: r[col] for r in df.select("id", col).collect()}


def test_hash_rank_is_a_permutation_per_stratum_in_every_bucket_layout(spark):
    df = _table(spark)
    one = SP.hash_rank(df, 44, ["id"], strata=["type"])
    many = SP.hash_rank(df.repartition(7), 44, ["id"], strata=["type"], bucket_rows=50)
    a, b = _assignment(one, "__rank"), _assignment(many, "__rank")
    assert a == b
    for t, n in (("red", 250), ("white", 750)):
        ranks = sorted(r["__rank"] for r in one.filter(F.col("type") == t).collect())
        assert ranks == list(range(n))


def test_quotas_sum_to_the_ceiling_and_stay_within_one(spark):
    sizes = {"a": 163, "b": 491, None: 7}
    df = spark.createDataFrame([(k,) for k, n in sizes.items() for _ in range(n)], "type string")
    q = {r["__s0"]: r["__q"] for r in SP.quotas(df, ["type"], 0.2).collect()}
    assert sum(q.values()) == math.ceil(0.2 * 661)
    assert all(abs(q[k] - 0.2 * n) < 1 for k, n in sizes.items())


def test_split_of_many_strata(spark):
    df = spark.range(36_000).select("id", (F.col("id") % 12_000).alias("group"))
    sides = SP.stratified_split(df, 44, ["id"], strata=["group"]).groupBy("group").agg(
        F.count("*").alias("n"), F.count_if(F.col("split") == "test").alias("test"))
    n, test, most, groups = sides.agg(F.sum("n"), F.sum("test"), F.max("test"), F.count("*")).first()
    assert (n, test, most, groups) == (36_000, 7_200, 1, 12_000)


def test_stratified_split_is_exact_and_repeatable(spark):
    df = _table(spark, 1003)
    s1 = SP.stratified_split(df, 44, ["id"], strata=["type"])
    s2 = SP.stratified_split(df.repartition(5), 44, ["id"], strata=["type"])
    assert _assignment(s1, "split") == _assignment(s2, "split")
    counts = {(r["type"], r["split"]): r["count"] for r in s1.groupBy("type", "split").count().collect()}
    test_total = counts[("red", "test")] + counts[("white", "test")]
    assert test_total == math.ceil(0.2 * 1003)
    assert abs(counts[("red", "test")] - 0.2 * 251) < 1


def test_folds_have_sizes_within_one(spark):
    folds = SP.assign_folds(_table(spark, 1003), 5, 44, ["id"])
    sizes = sorted(r["count"] for r in folds.groupBy("fold").count().collect())
    assert len(sizes) == 5 and sizes[-1] - sizes[0] <= 1


def test_hash_split_share(spark):
    df = spark.range(20000).withColumnRenamed("id", "pid")
    share = SP.hash_split(df, 44, "pid").agg(F.avg((F.col("split") == "test").cast("double"))).first()[0]
    assert abs(share - 0.2) < 0.03


def test_sample_n_is_exact_and_repeatable(spark):
    df = _table(spark)
    a = sorted(r["id"] for r in SP.sample_n(df, 100, 44, ["id"]).collect())
    b = sorted(r["id"] for r in SP.sample_n(df.repartition(3), 100, 44, ["id"]).collect())
    assert a == b and len(set(a)) == 100


def test_null_stratum_keeps_its_rows_in_small_buckets(spark):
    rows = [(i, None if i % 4 == 0 else "a") for i in range(1000)]
    df = spark.createDataFrame(rows, "id long, type string")
    ranked = SP.hash_rank(df, 1, ["id"], ["type"], bucket_rows=50)
    ranks = {k: sorted(r["__rank"] for r in ranked.collect() if r["type"] == k) for k in (None, "a")}
    assert ranks == {None: list(range(250)), "a": list(range(750))}
