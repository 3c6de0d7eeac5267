"""Ranks and exact quantiles over sorted partitions, without one task that sees everything.

Rows are dealt to partitions by ranges of the order and sorted within. What comes before a partition
is a sum over partitions, so a row's place is that sum plus its place within.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.names import col
from tessera.workspace import materialize, settle


def _sorted_parts(spark: SparkSession, df: DataFrame, order: Sequence[Column], job: str) -> DataFrame:
    """``df`` dealt out by ``order`` and written, with each row's partition ``_part`` and place ``_at`` in it, from 0."""
    rows = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id())
    return materialize(rows.select("*", F.shiftright("_id", 33).alias("_part"), F.col("_id").bitwiseAND((1 << 33) - 1).alias("_at")).drop("_id"), spark, job)


def ranked(spark: SparkSession, df: DataFrame, order: Sequence[Column], into: str = "rank") -> DataFrame:
    """``df`` with each row's place in ``order``, from 1. Rows that ``order`` doesn't tell apart get any of their places.

    The table is written once, sorted. One row per partition is summed up in one place.
    """
    rows = _sorted_parts(spark, df, order, "ranked-rows")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = starts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return rows.join(starts, "_part").withColumn(into, F.col("_before") + F.col("_at") + 1).select(*[col(c) for c in df.columns], into)


def exact_quantiles(spark: SparkSession, df: DataFrame, value: str, by: str, shares: Sequence[float]) -> DataFrame:
    """Quantiles of each group with linear interpolation: ``<by>``, and ``quantiles`` in the order of ``shares``.

    Each quantile lies between two values of known rank, which are picked where they stand. So a group may have any
    number of distinct values. NULL and NaN values and NULL groups are left out.
    """

    def pick() -> DataFrame:
        x = col(value).cast("double")
        counts = df.where(col(by).isNotNull() & x.isNotNull() & ~F.isnan(x)).groupBy(col(by).alias("group"), x.alias("x")).agg(F.count(F.lit(1)).alias("n"))
        rows = _sorted_parts(spark, counts, [F.col("group"), F.col("x")], "quantile-values")
        # A group's rows stand in neighbouring partitions: few sums for each group, and a window within each partition.
        parts = rows.groupBy("group", "_part").agg(F.sum("n").alias("size"))
        earlier = Window.partitionBy("group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        parts = parts.select("group", "_part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"), F.sum("size").over(Window.partitionBy("group")).alias("total"))
        within = Window.partitionBy("group", "_part").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
        rows = rows.withColumn("upto", F.sum("n").over(within)).join(parts, ["group", "_part"]).withColumn("upto", F.col("upto") + F.col("before"))
        # Value x has the ranks from upto - n to upto - 1.
        wanted = F.array(*(F.struct(F.lit(i).alias("i"), (F.lit(float(q)) * (F.col("total") - 1)).alias("at")) for i, q in enumerate(shares)))
        holds = lambda rank: (rank >= F.col("upto") - F.col("n")) & (rank < F.col("upto"))
        low, high = F.floor("at"), F.ceil("at")
        rows = rows.select("group", "x", "n", "upto", F.inline(wanted)).where(holds(low) | holds(high))
        each = rows.groupBy("group", "i").agg(F.min("x").alias("low"), F.max("x").alias("high"), F.max(F.col("at") - low).alias("share"))
        each = each.withColumn("q", F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(F.col("low") + (F.col("high") - F.col("low")) * F.col("share")))
        return each.groupBy("group").agg(F.array_sort(F.collect_list(F.struct("i", "q"))).alias("all")).select(F.col("group").alias(by), F.col("all.q").alias("quantiles"))

    return settle(spark, "quantiles", pick)
