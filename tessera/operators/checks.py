"""Chainable data-quality checks and summaries over a DataFrame.

``DataCheck(df).check_interval(...).check_levels(...).check_missing(...).df``
appends one boolean flag column per check and drops no row. A repeated check
on the same column replaces its flag. Every argument is checked against the
schema before any row is read: checking reads only ``df.schema``.

By default a bad argument raises :class:`CheckError`. With ``on_error="warn"``
the check instead warns and returns the table unchanged (summaries return
``None``), which suits exploratory sessions.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.names import col


class CheckError(ValueError):
    """A check was asked for something the table's schema cannot give."""


def _field(df: DataFrame, name: str) -> T.StructField | None:
    for f in df.schema.fields:
        if f.name == name:
            return f
    return None


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of all columns of a numeric type, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def _is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


class DataCheck:
    """An immutable wrapper that accumulates check flags on a DataFrame."""

    def __init__(self, df: DataFrame, on_error: str = "raise"):
        if on_error not in ("raise", "warn"):
            raise ValueError("on_error must be 'raise' or 'warn'")
        self._df = df
        self._on_error = on_error

    @property
    def df(self) -> DataFrame:
        return self._df

    def _with(self, df: DataFrame) -> "DataCheck":
        return DataCheck(df, self._on_error)

    def _fail(self, message: str):
        if self._on_error == "raise":
            raise CheckError(message)
        warnings.warn(message, stacklevel=3)
        return None

    def _require(self, name: str, kind: str | None = None) -> T.StructField | None:
        f = _field(self._df, name)
        if f is None:
            return self._fail(f"column {name!r} is not in the table")
        if kind == "numeric" and not isinstance(f.dataType, T.NumericType):
            return self._fail(f"column {name!r} is {f.dataType.simpleString()}, not numeric")
        if kind == "string" and not isinstance(f.dataType, T.StringType):
            return self._fail(f"column {name!r} is {f.dataType.simpleString()}, not a string")
        return f

    # ------------------------------------------------------------------ checks
    def check_interval(self, column: str, lower: float | None = None, upper: float | None = None) -> "DataCheck":
        """Flag ``Interval_Check_<column>``: lower <= value <= upper, bounds inclusive.

        Either bound may be left out, not both. NULL and NaN values give NULL.
        """
        f = self._require(column, "numeric")
        if f is None:
            return self
        if lower is None and upper is None:
            self._fail(f"interval check on {column!r} needs a lower or an upper bound")
            return self
        c = col(column)
        cond = None
        if lower is not None:
            cond = c >= F.lit(lower)
        if upper is not None:
            up = c <= F.lit(upper)
            cond = up if cond is None else cond & up
        if _is_floating(f.dataType):
            cond = F.when(~F.isnan(c), cond)
        return self._with(self._df.withColumn(f"Interval_Check_{column}", cond))

    def check_levels(self, column: str, levels: Sequence[str]) -> "DataCheck":
        """Flag ``Levels_Check_<column>``: the value is one of ``levels`` (exact match).

        String columns only; NULL gives NULL.
        """
        if self._require(column, "string") is None:
            return self
        c = col(column)
        allowed = list(levels)
        cond = c.isin(allowed) if allowed else F.lit(False)
        return self._with(self._df.withColumn(f"Levels_Check_{column}", F.when(c.isNotNull(), cond)))

    def check_missing(self, column: str) -> "DataCheck":
        """Flag ``Missing_Check_<column>``: true for NULL (or NaN), else false; never NULL."""
        f = self._require(column)
        if f is None:
            return self
        c = col(column)
        cond = (c.isNull() | F.isnan(c)) if _is_floating(f.dataType) else c.isNull()
        return self._with(self._df.withColumn(f"Missing_Check_{column}", cond))

    # --------------------------------------------------------------- summaries
    def min_max(self, column: str | None = None, group_by: str | None = None) -> DataFrame | None:
        """Minimum and maximum of one numeric column, or of every numeric column.

        Columns are ``min_<c>`` ... then ``max_<c>`` ..., all minima before all
        maxima, optionally per ``group_by`` value (NULL is its own group).
        One aggregation, computed partially on each partition before the shuffle.
        """
        if column is not None:
            if self._require(column, "numeric") is None:
                return None
            targets = [column]
        else:
            targets = [n for n in numeric_columns(self._df) if n != group_by]
        if group_by is not None and self._require(group_by) is None:
            return None
        aggs = [F.min(col(n)).alias(f"min_{n}") for n in targets]
        aggs += [F.max(col(n)).alias(f"max_{n}") for n in targets]
        if group_by is None:
            return self._df.agg(*aggs)
        return self._df.groupBy(col(group_by)).agg(*aggs)

    def string_counts(self, column1: str, column2: str | None = None) -> DataFrame | None:
        """Rows per level of one string column, or per pair of levels of two.

        NULL is a level; pairs that never occur are absent.
        """
        if self._require(column1, "string") is None:
            return None
        cols = [column1]
        if column2 is not None:
            if self._require(column2, "string") is None:
                return None
            cols.append(column2)
        return self._df.groupBy(*[col(c) for c in cols]).count()
