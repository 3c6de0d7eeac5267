"""Independence tests of categorical columns, all pairs in one pass."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.names import col


def chi_square_tail(x: float, df: int) -> float:
    """The chance that a chi-square variable with ``df`` degrees of freedom is at least ``x``.

    For whole ``df`` the tail is a finite sum, with terms y^k e^-y / k! for y = x / 2, over whole k for
    even ``df``; for odd ``df`` over halves, and a normal variable's two tails.
    """
    y = x / 2
    if y <= 0:
        return 1.0
    odd = df % 2 / 2
    terms = [math.exp(k * math.log(y) - y - math.lgamma(k + 1)) for k in (i + odd for i in range(int(df / 2)))]
    return min(1.0, math.fsum(terms) + (math.erfc(math.sqrt(y)) if odd else 0.0))


def association_tests(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson's chi-square test, without continuity correction, for every pair of text columns.

    One row per pair, ``attribute_a`` before ``attribute_b`` in code-point order: chi_square, df, cramers_v, p_value, and
    p_adjusted for the number of pairs that can be tested. A pair in which one column has a single level can't; its df is 0
    and the rest NULL. NULL is a level. Rows are counted per pair of levels on each partition first.
    """
    pairs = [*combinations(sorted(columns), 2)]
    cells = F.array(*(F.struct(F.lit(a).alias("attribute_a"), F.lit(b).alias("attribute_b"), col(a).alias("a"), col(b).alias("b")) for a, b in pairs))
    keys = ["attribute_a", "attribute_b"]
    seen = df.select(F.inline(cells)).groupBy(*keys, "a", "b").agg(F.count(F.lit(1)).alias("n"))
    side = lambda name: seen.groupBy(*keys, name).agg(F.sum("n").alias(f"n_{name}")).withColumnRenamed(name, f"level_{name}")
    for name in ("a", "b"):
        level = F.col(name).eqNullSafe(F.col(f"level_{name}"))
        other = side(name).withColumnsRenamed({k: f"_{k}" for k in keys})
        seen = seen.join(other, (F.col(keys[0]) == F.col(f"_{keys[0]}")) & (F.col(keys[1]) == F.col(f"_{keys[1]}")) & level).drop(*(f"_{k}" for k in keys), f"level_{name}")
    # Levels that occur, and n * (sum of n_ab^2 / (n_a * n_b) - 1), which leaves out the cells without rows.
    tests = seen.groupBy(*keys).agg(
        F.sum("n").alias("total"), (F.sum(F.col("n") * F.col("n") / (F.col("n_a") * F.col("n_b"))) - 1).alias("share"),
        F.count_distinct(F.struct("a")).alias("levels_a"), F.count_distinct(F.struct("b")).alias("levels_b"),
    )
    freedom = ((F.col("levels_a") - 1) * (F.col("levels_b") - 1)).cast("int")
    tests = tests.withColumn("df", freedom).withColumn("chi_square", F.when(F.col("df") > 0, F.greatest(F.lit(0.0), F.col("total") * F.col("share"))))
    smaller = F.least("levels_a", "levels_b") - 1

    def tails(x: pd.Series, degrees: pd.Series) -> pd.Series:
        return pd.Series([None if pd.isna(v) else chi_square_tail(v, int(d)) for v, d in zip(x, degrees)], dtype="float64")

    tail = F.pandas_udf(tails, "double")
    testable = F.sum((F.col("df") > 0).cast("int")).over(Window.partitionBy())  # over one row per pair
    tests = tests.withColumn("p_value", tail("chi_square", "df")).withColumn("testable", testable)
    return tests.select(
        *keys, "chi_square", "df", F.when(F.col("df") > 0, F.sqrt(F.col("chi_square") / (F.col("total") * smaller))).alias("cramers_v"),
        "p_value", F.when(F.col("df") > 0, F.least(F.lit(1.0), F.col("p_value") * F.col("testable"))).alias("p_adjusted"),
    )
