"""Ratio leaderboard over order lines.

Per part and ship year: accepted-to-returned quantity ratio, a ratio of
sums (not a mean of ratios), for groups with enough volume, best 40 first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalars import divide
from tessera.operators.summaries import top_k
from tessera.sources.tables import load_table


def return_ratio_leaderboard(lineitem: DataFrame, first_year: int = 1996, last_year: int = 2000,
                             min_total: float = 50.0, k: int = 40) -> DataFrame:
    """Top ``k`` (part, ship year) groups by accepted/returned quantity ratio.

    The status and ship-date filters are written on the raw columns so they
    are pushed into the Parquet scan; only the five needed columns are read.
    A zero returned quantity gives a NULL ratio, which ranks last.
    """
    shipped = lineitem.filter(
        (F.col("l_linestatus") == "F")
        & (F.col("l_shipdate") >= F.lit(f"{first_year}-01-01").cast("timestamp_ntz"))
        & (F.col("l_shipdate") < F.lit(f"{last_year + 1}-01-01").cast("timestamp_ntz"))
    )
    qty = F.col("l_quantity")
    flag = F.col("l_returnflag")
    groups = shipped.groupBy("l_partkey", F.year("l_shipdate").alias("ship_year")).agg(
        F.sum(qty).alias("total_qty"),
        F.avg(qty).alias("avg_qty"),
        F.coalesce(F.sum(F.when(flag == "A", qty)), F.lit(0.0)).alias("qty_a"),
        F.coalesce(F.sum(F.when(flag == "R", qty)), F.lit(0.0)).alias("qty_r"),
    ).filter(F.col("total_qty") >= min_total)
    scored = groups.withColumn("ratio", divide(F.col("qty_a"), F.col("qty_r")))
    order = [F.desc_nulls_last("ratio"), F.asc("l_partkey"), F.asc("ship_year")]
    best = top_k(scored, order, k)
    return best.select(F.col("rank").cast("int"), "l_partkey", F.col("ship_year").cast("int"),
                       "total_qty", "avg_qty", "qty_a", "qty_r", "ratio")


def lineitem_return_ratio_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Top 40 (part, ship year) groups of shipped lines by accepted-to-returned quantity ratio."""
    return return_ratio_leaderboard(load_table(spark, folder, "lineitem"))


# Reference SQL for the leaderboard, for comparison in tests.
RETURN_RATIO_LEADERBOARD_SQL = """
WITH g AS (
  SELECT l_partkey, CAST(year(l_shipdate) AS INTEGER) AS ship_year,
         sum(l_quantity) AS total_qty, avg(l_quantity) AS avg_qty,
         coalesce(sum(CASE WHEN l_returnflag = 'A' THEN l_quantity END), 0.0) AS qty_a,
         coalesce(sum(CASE WHEN l_returnflag = 'R' THEN l_quantity END), 0.0) AS qty_r
  FROM lineitem
  WHERE l_linestatus = 'F' AND year(l_shipdate) BETWEEN 1996 AND 2000
  GROUP BY 1, 2
  HAVING sum(l_quantity) >= 50
), r AS (
  SELECT *, CASE WHEN qty_r = 0 THEN NULL ELSE qty_a / qty_r END AS ratio FROM g
)
SELECT CAST(row_number() OVER (ORDER BY ratio DESC NULLS LAST, l_partkey, ship_year) AS INTEGER) AS rank,
       l_partkey, ship_year, total_qty, avg_qty, qty_a, qty_r, ratio
FROM r
ORDER BY rank
LIMIT 40
"""
