"""Aggregations and descriptive statistics.

Each operator is one Spark aggregation (partial on every partition, final
after the shuffle on the group keys), followed where needed by a reshape of
the small aggregated result. Wide results are reshaped with ``inline`` of an
array of structs, which runs on the aggregated rows, never on the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.scalars import divide
from tessera.names import col

QUARTILES = (0.25, 0.5, 0.75)

# Statistics that grouped_stat accepts, by the names users pass.
GROUPED_STATS = ("mean", "median", "std", "var", "min", "max")


def _keys(keys: str | Sequence[str] | None) -> list[str]:
    if keys is None:
        return []
    return [keys] if isinstance(keys, str) else list(keys)


def _stat_expr(stat: str, c: Column) -> Column:
    x = c.cast("double")
    return {
        "mean": F.avg(x),
        "median": F.median(x),
        "std": F.stddev_samp(x),
        "var": F.var_samp(x),
        "min": F.min(x),
        "max": F.max(x),
        "sum": F.sum(c),
        "count": F.count(c),
    }[stat]


def value_counts(df: DataFrame, column: str, drop_null: bool = True) -> DataFrame:
    """One-way frequency table: ``<column>, count, rank`` (rank 1 = most frequent).

    Ties in count are ranked by the value ascending. The ranking runs on the
    aggregated table, one row per level.
    """
    c = col(column)
    src = df.filter(c.isNotNull()) if drop_null else df
    counts = src.groupBy(c).count()
    w = Window.orderBy(F.desc("count"), F.asc_nulls_last(column))
    return counts.withColumn("rank", F.row_number().over(w)).orderBy("rank")


def _describe_aggs(c: Column, tag: str, quantiles: Sequence[float]) -> list[Column]:
    x = c.cast("double")
    return [
        F.count(x).alias(f"count{tag}"),
        F.avg(x).alias(f"mean{tag}"),
        F.stddev_samp(x).alias(f"std{tag}"),
        F.min(x).alias(f"min{tag}"),
        F.percentile(x, F.array(*[F.lit(q) for q in quantiles])).alias(f"q{tag}"),
        F.max(x).alias(f"max{tag}"),
    ]


def describe(
    df: DataFrame,
    columns: Sequence[str],
    by: str | Sequence[str] | None = None,
    name_column: str | None = "column",
) -> DataFrame:
    """Count, mean, sample std, min, q25, q50, q75 and max per column (and group).

    Quartiles interpolate linearly at position p*(n-1) of the sorted non-NULL
    values, as pandas does. Output is long: one row per group and column, with
    the column's name in ``name_column``. A group whose values are all NULL
    gets count 0 and NULL statistics. Groups keep NULL keys (SQL grouping).

    The exact percentile keeps each group's distinct values in memory; use
    :func:`tessera.operators.distributions.approx_quartiles` where the number of
    distinct values per group is unbounded.
    """
    keys = _keys(by)
    aggs = []
    for i, name in enumerate(columns):
        aggs += _describe_aggs(col(name), f"__{i}", QUARTILES)
    grouped = df.groupBy(*[col(k) for k in keys]).agg(*aggs) if keys else df.agg(*aggs)
    entries = []
    for i, name in enumerate(columns):
        t = f"__{i}"
        fields = []
        if name_column is not None:
            fields.append(F.lit(name).alias(name_column))
        fields += [
            F.col(f"count{t}").cast("bigint").alias("count"),
            F.col(f"mean{t}").alias("mean"),
            F.col(f"std{t}").alias("std"),
            F.col(f"min{t}").alias("min"),
            F.col(f"q{t}")[0].alias("q25"),
            F.col(f"q{t}")[1].alias("q50"),
            F.col(f"q{t}")[2].alias("q75"),
            F.col(f"max{t}").alias("max"),
        ]
        entries.append(F.struct(*fields))
    return grouped.select(*[col(k) for k in keys], F.inline(F.array(*entries)))


def grouped_stat(df: DataFrame, value: str, by: str | Sequence[str], stats: Sequence[str] = GROUPED_STATS,
                 drop_null_keys: bool = True) -> DataFrame:
    """Chosen statistics of ``value`` per group, one column per statistic.

    Accepted names: mean, median (exact, midpoint for an even count), std and
    var (sample), min, max. Any other name is rejected before rows are read.
    """
    bad = [s for s in stats if s not in GROUPED_STATS]
    if bad:
        raise ValueError(f"unknown statistic(s) {bad}; choose from {list(GROUPED_STATS)}")
    keys = _keys(by)
    src = df
    if drop_null_keys:
        for k in keys:
            src = src.filter(col(k).isNotNull())
    return src.groupBy(*[col(k) for k in keys]).agg(*[_stat_expr(s, col(value)).alias(s) for s in stats])


def full_grid(cells: DataFrame, rows: Sequence[str], column: str) -> DataFrame:
    """``cells`` (one per tuple of row keys and column level), completed to every pair of the non-NULL ones.

    Added pairs are NULL in all other columns. The levels are gathered within the query, whatever their number.
    """
    keys = [col(k) for k in rows]
    levels = cells.agg(F.collect_set(col(column))).scalar()
    known = cells.select(*keys).distinct()
    for k in keys:
        known = known.filter(k.isNotNull())
    grid = known.select(*keys, F.explode(levels).alias(column))
    return grid.join(cells, [*rows, column], "left")


def pivot_stats(df: DataFrame, value: str, row: str, column: str,
                stats: Sequence[str] = ("mean", "median", "std")) -> DataFrame:
    """Statistics of ``value`` over every (row level, column level) pair, long form.

    Every pair of a non-NULL row level and a non-NULL column level appears,
    including pairs with no rows, whose statistics are NULL.
    """
    return full_grid(grouped_stat(df, value, [row, column], stats, drop_null_keys=False), [row], column)


def quote_name(name: str) -> str:
    return "`" + str(name).replace("`", "``") + "`"


def crosstab(
    df: DataFrame,
    rows: str | Sequence[str],
    column: str,
    margins: bool = True,
    all_label: str = "All",
) -> DataFrame:
    """Contingency table in long form, with ``All`` margins.

    Only rows whose keys are all non-NULL count. Let P be the row-key tuples
    that occur and I the column levels that occur. The result has one row per
    (p, i) in P x I with its count (0 when the pair never occurs), and with
    ``margins``: (p, All) per p, (All, ..., i) per i and (All, ..., All).
    With several row keys there is one All row and one All column and no
    subtotals. A real level equal to ``all_label`` would be ambiguous and is
    rejected.
    """
    row_keys = _keys(rows)
    src = df
    for k in row_keys + [column]:
        src = src.filter(col(k).isNotNull())
    if margins:
        found = src.agg(*[F.max(col(k).cast("string") == all_label) for k in row_keys + [column]]).first()
        for k, real in zip(row_keys + [column], found):
            if real:
                raise ValueError(f"column {k!r} has a real level named {all_label!r}")
    keys = [col(k) for k in row_keys]
    cells = full_grid(src.groupBy(*keys, col(column)).agg(F.count("*").alias("count")), row_keys, column)
    cells = cells.select(*keys, col(column).cast("string").alias(column), F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
    if not margins:
        return cells
    typed_rows = [col(k).cast("string").alias(k) for k in row_keys]
    cells = cells.select(*typed_rows, col(column), "count")
    row_totals = cells.groupBy(*[col(k) for k in row_keys]).agg(F.sum("count").cast("bigint").alias("count")) \
        .select(*[col(k) for k in row_keys], F.lit(all_label).alias(column), "count")
    col_totals = cells.groupBy(col(column)).agg(F.sum("count").cast("bigint").alias("count")) \
        .select(*[F.lit(all_label).alias(k) for k in row_keys], col(column), "count")
    grand = cells.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("count")) \
        .select(*[F.lit(all_label).alias(k) for k in row_keys], F.lit(all_label).alias(column), "count")
    return cells.unionByName(row_totals).unionByName(col_totals).unionByName(grand)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, in long form ``x, y, r``.

    Each pair uses the rows where both values are non-NULL. r is NULL with
    fewer than two such rows or a constant column; the diagonal is exactly 1
    for a non-constant column, and r(x, y) equals r(y, x). One aggregation of
    the co-moments of all pairs.
    """
    cols = list(columns)
    aggs = []
    idx = {}
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            b = cols[j]
            x, y = col(a).cast("double"), col(b).cast("double")
            aggs += [
                F.regr_sxy(y, x).alias(f"sxy_{i}_{j}"),
                F.regr_sxx(y, x).alias(f"sxx_{i}_{j}"),
                F.regr_syy(y, x).alias(f"syy_{i}_{j}"),
                F.regr_count(y, x).alias(f"n_{i}_{j}"),
            ]
            idx[(i, j)] = idx[(j, i)] = (min(i, j), max(i, j))
    moments = df.agg(*aggs)
    entries = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            p, q = idx[(i, j)]
            t = f"{p}_{q}"
            ok = (F.col(f"n_{t}") >= 2) & (F.col(f"sxx_{t}") > 0) & (F.col(f"syy_{t}") > 0)
            if i == j:
                r = F.when(ok, F.lit(1.0))
            else:
                raw = F.col(f"sxy_{t}") / F.sqrt(F.col(f"sxx_{t}") * F.col(f"syy_{t}"))
                r = F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))
            entries.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), r.cast("double").alias("r")))
    return moments.select(F.inline(F.array(*entries)))


def grouped_totals(df: DataFrame, keys: Sequence[str], measures: Sequence[str],
                   stats: Sequence[str] = ("sum", "mean")) -> DataFrame:
    """``<stat>_<measure>`` for every measure and statistic, per group of ``keys``.

    Sums and means ignore NULLs and are NULL when a group has no value.
    """
    aggs = []
    for m in measures:
        for s in stats:
            e = F.sum(col(m)) if s == "sum" else _stat_expr(s, col(m))
            aggs.append(e.alias(f"{s}_{m}"))
    return df.groupBy(*[col(k) for k in keys]).agg(*aggs)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    The sort and limit plan as ``TakeOrderedAndProject``: each partition keeps
    its own best k before a single small merge. Pass tie-break keys in
    ``order`` so the cut is repeatable. The rank is numbered on those k rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def tail_probability(df: DataFrame, column: str, value: float) -> DataFrame:
    """Share of non-NULL values above, below and two-sidedly beyond ``value``.

    One row: ``n, median, p_above, p_below, p_two_sided``. Two-sided is
    2 * P(x >= v) when v exceeds the median, otherwise 2 * P(x <= v); it can
    exceed 1.
    """
    x = col(column).cast("double")
    v = F.lit(float(value))
    base = df.filter(x.isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.median(x).alias("median"),
        F.avg((x > v).cast("double")).alias("p_above"),
        F.avg((x < v).cast("double")).alias("p_below"),
        F.avg((x >= v).cast("double")).alias("p_ge"),
        F.avg((x <= v).cast("double")).alias("p_le"),
    )
    two = F.when(v > F.col("median"), 2 * F.col("p_ge")).otherwise(2 * F.col("p_le"))
    return base.select("n", "median", "p_above", "p_below", two.alias("p_two_sided"))


def non_missing_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows and non-missing values per column: ``column, rows, non_missing, missing``.

    A value is missing when NULL, or NaN in a floating column. One aggregation.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    names = list(columns) if columns is not None else list(fields)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, n in enumerate(names):
        c = col(n)
        present = c.isNotNull()
        if isinstance(fields[n], (T.FloatType, T.DoubleType)):
            present = present & ~F.isnan(c)
        aggs.append(F.count(F.when(present, F.lit(1))).alias(f"__nm{i}"))
    wide = df.agg(*aggs)
    entries = [
        F.struct(F.lit(n).alias("column"), F.col("__rows").alias("rows"), F.col(f"__nm{i}").alias("non_missing"))
        for i, n in enumerate(names)
    ]
    return wide.select(F.inline(F.array(*entries))).withColumn("missing", F.col("rows") - F.col("non_missing"))


def missing_rates(df: DataFrame, by: str | Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Per group and measure: ``readings``, ``missing`` (NULL count) and ``missing_share``."""
    keys = _keys(by)
    aggs = [F.count(F.lit(1)).alias("__n")]
    aggs += [F.count(F.when(col(m).isNull(), F.lit(1))).alias(f"__m{i}") for i, m in enumerate(measures)]
    wide = df.groupBy(*[col(k) for k in keys]).agg(*aggs)
    entries = [
        F.struct(F.lit(m).alias("measure"), F.col("__n").alias("readings"), F.col(f"__m{i}").alias("missing"))
        for i, m in enumerate(measures)
    ]
    out = wide.select(*[col(k) for k in keys], F.inline(F.array(*entries)))
    return out.withColumn("missing_share", divide(F.col("missing").cast("double"), F.col("readings").cast("double")))
