"""Distribution summaries: histogram, kernel density, box-plot numbers,
grouped least squares and approximate quartiles.

These give the numbers behind the charts, as DataFrames, so any plotting
tool can draw them from a small result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.names import col
from tessera.operators.ranking import exact_quantiles
from tessera.operators.summaries import quote_name


def histogram(df: DataFrame, value: str, by: str | None = None, bins: int = 10,
              lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Counts on shared equal-width bins, one row per group and bin (empty bins included).

    Bounds default to the minimum and maximum non-NULL value over all rows;
    the two numbers are the only thing collected. Bin b (1..bins) covers
    [lower, upper); the last bin also holds ``hi``. If hi equals lo every value
    lands in bin 1. NULL values and values outside [lo, hi] are not counted.
    Output: ``<by>, bin, lower, upper, count``.
    """
    x = col(value).cast("double")
    if lo is None or hi is None:
        row = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
        lo = row["lo"] if lo is None else lo
        hi = row["hi"] if hi is None else hi
    src = df.filter(x.isNotNull())
    if by is not None:
        src = src.filter(col(by).isNotNull())
    if lo is None:  # no values at all
        lo = hi = 0.0
    lo, hi = float(lo), float(hi)
    width = (hi - lo) / bins
    lower_of = [lo + (b - 1) * width for b in range(1, bins + 1)]
    upper_of = [lo + b * width for b in range(1, bins + 1)]
    src = src.filter((x >= lo) & (x <= hi))
    if hi == lo:
        bin_expr = F.lit(1)
    else:
        guess = F.least(F.lit(bins), F.greatest(F.lit(1), (F.floor((x - lo) / width) + 1).cast("int")))
        lower_arr = F.array(*[F.lit(v) for v in lower_of])
        upper_arr = F.array(*[F.lit(v) for v in upper_of])
        # Correct floating-point misplacement against the edges we report.
        lower_g = F.element_at(lower_arr, guess)
        upper_g = F.element_at(upper_arr, guess)
        bin_expr = (
            F.when((x < lower_g) & (guess > 1), guess - 1)
            .when((x >= upper_g) & (guess < bins), guess + 1)
            .otherwise(guess)
        )
    binned = src.withColumn("__bin", bin_expr.cast("int"))
    keys = [col(by)] if by is not None else []
    levels = list(range(1, bins + 1))
    if keys:
        wide = binned.groupBy(*keys).pivot("__bin", levels).count()
    else:
        wide = binned.groupBy().pivot("__bin", levels).count()
    entries = [
        F.struct(
            F.lit(b).alias("bin"),
            F.lit(lower_of[b - 1]).alias("lower"),
            F.lit(upper_of[b - 1]).alias("upper"),
            F.coalesce(F.col(quote_name(b)), F.lit(0)).cast("bigint").alias("count"),
        )
        for b in levels
    ]
    return wide.select(*keys, F.inline(F.array(*entries)))


def kernel_density(df: DataFrame, value: str, by: str, grid_points: int = 1000,
                   bw_factor: float | None = None) -> DataFrame:
    """Gaussian kernel density per group, evaluated on a per-group grid.

    Bandwidth h = factor * sample std, with factor n^(-1/5) unless given. The
    grid runs evenly from min - range/2 to max + range/2 of the group. Groups
    with fewer than two distinct values have no density and no rows.

    The values are first collapsed to (group, value, count), so the work is
    distinct values x grid points per group, not rows x grid points.
    Output: ``<by>, k, x, density``.
    """
    x = col(value).cast("double")
    src = df.filter(col(by).isNotNull() & x.isNotNull())
    stats = src.groupBy(col(by)).agg(
        F.count(x).alias("__n"), F.stddev_samp(x).alias("__s"), F.min(x).alias("__min"), F.max(x).alias("__max")
    ).filter(F.col("__max") > F.col("__min"))
    factor = F.pow(F.col("__n").cast("double"), F.lit(-0.2)) if bw_factor is None else F.lit(float(bw_factor))
    stats = stats.select(
        col(by), "__n",
        (factor * F.col("__s")).alias("__h"),
        (F.col("__min") - (F.col("__max") - F.col("__min")) / 2).alias("__lo"),
        (F.col("__max") + (F.col("__max") - F.col("__min")) / 2).alias("__hi"),
    )
    counts = src.groupBy(col(by), x.alias("__v")).agg(F.count(F.lit(1)).alias("__c"))
    step = (F.col("__hi") - F.col("__lo")) / F.lit(grid_points - 1)
    joined = counts.join(stats, on=by, how="inner").withColumn(
        "k", F.explode(F.sequence(F.lit(0), F.lit(grid_points - 1)))
    )
    gx = F.col("__lo") + F.col("k") * step
    z = (gx - F.col("__v")) / F.col("__h")
    contrib = F.col("__c") * F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    dens = joined.groupBy(col(by), "k").agg(
        F.first(gx).alias("x"),
        (F.sum(contrib) / (F.first("__n") * F.first("__h"))).alias("density"),
    )
    return dens.select(col(by), F.col("k").cast("int").alias("k"), "x", "density")


def box_stats(df: DataFrame, value: str, by: str, whisker: float = 1.5) -> DataFrame:
    """Box-plot numbers per group: q1, median, q3, iqr, whiskers and outlier count.

    Quartiles interpolate linearly. The lower whisker is the smallest value
    >= q1 - whisker*iqr, the upper the largest <= q3 + whisker*iqr; outliers
    lie outside the whiskers. Rows are first collapsed to (group, value, count),
    so only distinct values are sorted and joined. NULL and NaN values are left out.
    """
    x = col(value).cast("double")
    counts = df.filter(col(by).isNotNull() & x.isNotNull() & ~F.isnan(x)).groupBy(col(by), x.alias("__x")).agg(F.count(F.lit(1)).alias("__n"))
    q = exact_quantiles(df.sparkSession, df, value, by, [0.25, 0.5, 0.75]).select(
        col(by), *(F.col("quantiles")[i].alias(name) for i, name in enumerate(("q1", "median", "q3")))
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_f = F.col("q1") - whisker * F.col("iqr")
    hi_f = F.col("q3") + whisker * F.col("iqr")
    return counts.join(q, on=by).groupBy(col(by), "q1", "median", "q3", "iqr").agg(
        F.min(F.when(F.col("__x") >= lo_f, F.col("__x"))).alias("lower_whisker"),
        F.max(F.when(F.col("__x") <= hi_f, F.col("__x"))).alias("upper_whisker"),
        F.coalesce(F.sum(F.when((F.col("__x") < lo_f) | (F.col("__x") > hi_f), F.col("__n"))), F.lit(0)).alias("n_outliers"),
    )


def grouped_ols(df: DataFrame, x: str, y: str, by: str | Sequence[str]) -> DataFrame:
    """Least-squares line y = intercept + slope * x fitted separately per group.

    Uses rows where both are non-NULL. slope and intercept are NULL when x is
    constant in the group. One aggregation of co-moments per group.
    """
    keys = [by] if isinstance(by, str) else list(by)
    xv, yv = col(x).cast("double"), col(y).cast("double")
    src = df
    for k in keys:
        src = src.filter(col(k).isNotNull())
    g = src.groupBy(*[col(k) for k in keys]).agg(
        F.regr_count(yv, xv).alias("n"),
        F.regr_sxy(yv, xv).alias("__sxy"),
        F.regr_sxx(yv, xv).alias("__sxx"),
        F.regr_avgx(yv, xv).alias("__mx"),
        F.regr_avgy(yv, xv).alias("__my"),
    )
    slope = F.when(F.col("__sxx") > 0, F.col("__sxy") / F.col("__sxx"))
    return g.select(
        *[col(k) for k in keys], F.col("n").cast("bigint").alias("n"),
        slope.alias("slope"), (F.col("__my") - slope * F.col("__mx")).alias("intercept"),
    )


def grouped_lines(df: DataFrame, pairs: Sequence[tuple[str, str]], by: str) -> DataFrame:
    """Least-squares lines y = intercept + slope * x of several (x, y) pairs per group, from one aggregation.

    Each line uses the rows that have both values, NaN counting as missing. One row per group and pair: ``<by>, x, y,
    n, slope, intercept``; the last two are NULL when x has fewer than two different values.
    """
    lines = []
    for i, (x, y) in enumerate(pairs):
        both = (~F.isnan(col(x))) & (~F.isnan(col(y)))
        xv, yv = F.when(both, col(x).cast("double")), F.when(both, col(y).cast("double"))
        slope = F.when(F.min(F.when(yv.isNotNull(), xv)) < F.max(F.when(yv.isNotNull(), xv)), F.regr_slope(yv, xv))
        lines.append(F.struct(
            F.lit(x).alias("x"), F.lit(y).alias("y"), F.regr_count(yv, xv).alias("n"), slope.alias("slope"),
            (F.regr_avgy(yv, xv) - slope * F.regr_avgx(yv, xv)).alias("intercept"),
        ))
    return df.groupBy(col(by)).agg(F.array(*lines).alias("__lines")).select(col(by), F.inline("__lines"))


def approx_quartiles(df: DataFrame, value: str, by: str | Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate q25, q50, q75 per group with a bounded-memory sketch.

    Each result is a value from the data whose rank is within n/accuracy of the
    exact rank, and the sketch's memory per group does not grow with n.
    Output: ``<by>, n, q25, q50, q75`` for groups with at least one value.
    """
    keys = [by] if isinstance(by, str) else list(by)
    x = col(value).cast("double")
    g = df.filter(x.isNotNull()).groupBy(*[col(k) for k in keys]).agg(
        F.count(x).alias("n"),
        F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias("__q"),
    )
    return g.select(*[col(k) for k in keys], "n",
                    F.col("__q")[0].alias("q25"), F.col("__q")[1].alias("q50"), F.col("__q")[2].alias("q75"))
