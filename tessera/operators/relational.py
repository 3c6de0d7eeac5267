"""Joins, stacking and de-duplication.

All joins are single-key equi-joins. Spark chooses broadcast-hash or
sort-merge from the sides' measured sizes (and AQE re-plans at run time); no
side is forced into a broadcast because none has a size bound known up front.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.names import col


def inner_join_filtered(left: DataFrame, right: DataFrame, key: str, right_filter: Column | None = None,
                        right_columns: Sequence[str] = ()) -> DataFrame:
    """Equi-join ``left`` to the rows of ``right`` that pass ``right_filter``.

    Duplicates are kept on both sides: a left row appears once per matching
    right row. The filter is applied before the join so it reaches the scan.
    """
    r = right.filter(right_filter) if right_filter is not None else right
    r = r.select(col(key), *[col(c) for c in right_columns])
    return left.join(r, on=key, how="inner")


def semi_join_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Distinct values of ``key`` in ``left`` that also occur in ``right``.

    Both sides are reduced to distinct keys before the semi-join, so repeated
    keys never fan out.
    """
    lk = left.select(col(key)).distinct()
    rk = right.select(col(key)).distinct()
    return lk.join(rk, on=key, how="left_semi")


def join_totals(left: DataFrame, right: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    """Join, then the sum of each measure per key (duplicates on either side count)."""
    joined = left.join(right, on=key, how="inner")
    return joined.groupBy(col(key)).agg(*[F.sum(col(m)).alias(m) for m in measures])


def left_join_totals(base: DataFrame, filter_keys: DataFrame, right: DataFrame, key: str,
                     measures: Sequence[str]) -> DataFrame:
    """Sums of ``right`` measures per key of ``base``, restricted to keys in ``filter_keys``.

    ``filter_keys`` is reduced to distinct keys first so it cannot multiply
    rows; ``base`` rows are kept with their duplicates; ``right`` is
    left-joined, so a key without ``right`` rows gets NULL sums.
    """
    keys = filter_keys.select(col(key)).distinct()
    kept = base.select(col(key)).join(keys, on=key, how="inner")
    joined = kept.join(right.select(col(key), *[col(m) for m in measures]), on=key, how="left")
    return joined.groupBy(col(key)).agg(*[F.sum(col(m)).alias(m) for m in measures])


def outer_merge(left: DataFrame, right: DataFrame, key: str, null_safe: bool = False) -> DataFrame:
    """Full outer join with one merged key column.

    With ``null_safe`` NULL keys match each other, as in a pandas merge.
    """
    if not null_safe:
        return left.join(right, on=key, how="full")
    lk, rk = "__left_key", "__right_key"
    l2 = left.withColumnRenamed(key, lk)
    r2 = right.withColumnRenamed(key, rk)
    joined = l2.join(r2, l2[lk].eqNullSafe(r2[rk]), "full")
    others = [c for c in joined.columns if c not in (lk, rk)]
    return joined.select(F.coalesce(col(lk), col(rk)).alias(key), *[col(c) for c in others])


def union_tagged(parts: Mapping[str, DataFrame] | Sequence[tuple[DataFrame, Mapping[str, object]]]) -> DataFrame:
    """Stack inputs by column name, adding constant tag columns to each; duplicates kept.

    ``parts`` is a sequence of ``(df, {column: value, ...})``. Columns missing
    from one input are NULL there.
    """
    items = list(parts.items()) if isinstance(parts, Mapping) else list(parts)
    out = None
    for df, tags in items:
        tagged = df.withColumns({k: F.lit(v) for k, v in tags.items()})
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def drop_copies(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per key, for tables where rows that share the key are exact copies.

    The shuffle is hashed on the key only; partial de-duplication on each
    partition runs before it.
    """
    return df.dropDuplicates(list(key))
