"""Repeatable splits, folds and samples keyed on a seeded hash.

``rand(seed)`` depends on how the data is partitioned, so every random choice
here is a function of a seeded hash of a row key instead. The same input and
seed give the same result however Spark partitions it.

:func:`hash_rank` is the workhorse: an exact 0-based rank of every row by its
hash within a stratum, computed without putting a whole stratum into one
task. Rows are cut into hash buckets of bounded size; bucket counts give each
bucket's offset; only rows within one bucket are ranked together.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.names import col
from tessera.operators.ranking import ranked

# Target number of rows ranked together in one hash bucket.
BUCKET_ROWS = 200_000


def seeded_hash(seed: int, keys: Sequence[Column | str]) -> Column:
    """A 64-bit hash of ``seed`` and the key columns."""
    return F.xxhash64(F.lit(int(seed)), *[col(k) if isinstance(k, str) else k for k in keys])


def unit_hash(seed: int, keys: Sequence[Column | str]) -> Column:
    """A number in [0, 1) from a seeded hash of the key columns."""
    h = seeded_hash(seed, keys)
    return (F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52))


def hash_rank(df: DataFrame, seed: int, keys: Sequence[str], strata: Sequence[str] = (),
              rank_col: str = "__rank", bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add a 0-based rank of each row by seeded hash of ``keys`` within its stratum.

    Ties in the hash are broken by the key columns themselves, so the rank is
    a total order when the keys are unique. The number of hash buckets grows
    with the largest stratum so that no single task ranks more than about
    ``bucket_rows`` rows.
    """
    strata = list(strata)
    biggest = df.groupBy(*[col(s) for s in strata]).count().agg(F.max("count")).first()[0] or 0
    bits = 0 if biggest <= bucket_rows else min(40, math.ceil(math.log2(biggest / bucket_rows)))
    h = seeded_hash(seed, keys)
    withh = df.withColumn("__h", h).withColumn("__b", F.shiftright(F.col("__h"), 64 - bits) if bits else F.lit(0))
    part = [col(s) for s in strata] + [F.col("__b")]
    order = [F.col("__h")] + [col(k) for k in keys]
    local = F.row_number().over(Window.partitionBy(*part).orderBy(*order)) - 1
    if bits == 0:
        return withh.withColumn(rank_col, local).drop("__h", "__b")
    sizes = withh.groupBy(*part).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*[col(s) for s in strata]).orderBy("__b").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__off", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    offsets = offsets.withColumnsRenamed({s: f"__s{i}" for i, s in enumerate(strata)} | {"__b": "__ob"})
    same = F.col("__b") == F.col("__ob")
    for i, s in enumerate(strata):
        same = same & col(s).eqNullSafe(F.col(f"__s{i}"))  # a NULL stratum is a stratum, too
    keyed = withh.join(offsets, same).drop("__ob", *[f"__s{i}" for i in range(len(strata))])
    return keyed.withColumn(rank_col, F.col("__off") + local).drop("__h", "__b", "__off")


def quotas(df: DataFrame, strata: Sequence[str], share: float) -> DataFrame:
    """Sample size of each stratum, ``__q``, summing to ceil(share * rows); its values are ``__s0``, ``__s1`` and so on.

    Each stratum gets floor(share * n) and the remaining units go to the
    strata with the largest fractional parts, so every stratum is within one
    of share * n. There may be any number of strata.
    """
    names = [f"__s{i}" for i in range(len(strata))]
    exact = F.lit(float(share)) * F.count(F.lit(1))
    sizes = df.groupBy(*[col(s).alias(n) for s, n in zip(strata, names)]).agg(
        F.count(F.lit(1)).alias("__n"), F.floor(exact + 1e-9).alias("__base"), exact.alias("__exact"))
    total, given = sizes.agg(F.sum("__n"), F.sum("__base")).first()
    left = math.ceil(share * (total or 0) - 1e-9) - (given or 0)
    placed = ranked(df.sparkSession, sizes, [F.desc(F.col("__exact") - F.col("__base")), *map(F.col, names)], "__place")
    return placed.select(*names, (F.col("__base") + (F.col("__place") <= left).cast("long")).alias("__q"))


def stratified_split(df: DataFrame, seed: int, keys: Sequence[str], strata: Sequence[str] = (),
                     test_share: float = 0.2, split_col: str = "split") -> DataFrame:
    """Exact seeded train/test split with the same test share in every stratum.

    The test side holds ceil(test_share * n) rows in total and, in every
    stratum, within one of test_share times its size: the rows with the
    smallest seeded hashes of ``keys``.
    """
    strata = list(strata)
    rows = hash_rank(df, seed, keys, strata)
    if strata:
        same = [col(s).eqNullSafe(F.col(f"__s{i}")) for i, s in enumerate(strata)]
        rows = rows.join(quotas(df, strata, test_share), same)
    else:
        rows = rows.withColumn("__q", F.lit(math.ceil(test_share * df.count() - 1e-9)))
    side = F.when(F.col("__rank") < F.col("__q"), F.lit("test")).otherwise(F.lit("train"))
    return rows.withColumn(split_col, side).select(*[col(c) for c in df.columns if c != split_col], split_col)


def hash_split(df: DataFrame, seed: int, key: str, test_share: float = 0.2, split_col: str = "split") -> DataFrame:
    """Approximate train/test split by a threshold on a seeded hash of a unique key.

    No shuffle and no count: each row's side depends only on the seed and its key.
    """
    u = unit_hash(seed, [key])
    return df.withColumn(split_col, F.when(u < test_share, F.lit("test")).otherwise(F.lit("train")))


def assign_folds(df: DataFrame, k: int, seed: int, keys: Sequence[str], strata: Sequence[str] = (),
                 fold_col: str = "fold") -> DataFrame:
    """Assign each row to one of ``k`` folds (0..k-1) of sizes within one.

    With ``strata`` every fold keeps each stratum's share: folds are cut from
    the hash rank inside each stratum.
    """
    rows = hash_rank(df, seed, keys, strata)
    return rows.withColumn(fold_col, (F.col("__rank") % k).cast("int")).drop("__rank")


def sample_n(df: DataFrame, n: int, seed: int, keys: Sequence[str]) -> DataFrame:
    """Exactly ``n`` rows without replacement (all rows if fewer), repeatable for a seed.

    Plans as a sort with a limit, which keeps only the best n rows per
    partition before a single small merge.
    """
    h = seeded_hash(seed, keys)
    return df.withColumn("__h", h).orderBy("__h", *[col(k) for k in keys]).limit(n).drop("__h")
