"""Suites of data-quality checks over many tables, given as data.

A suite is a list of :class:`Check`. All of them are held against the tables'
schemas before any row is read. Then every table is read once: while the rows
that fail a check are written aside, the same pass counts what each check found.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalars import divide, round_half_even
from tessera.operators.checks import CheckError, DataCheck


@dataclass(frozen=True)
class Check:
    """One check of one column: ``interval`` (bounds inclusive), ``levels`` (exact) or ``missing``."""

    table: str
    column: str
    kind: str
    lower: float | None = None
    upper: float | None = None
    levels: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return f"{self.kind}({self.column})"

    def flag(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` with the check's flag as column ``name``; a check that the schema can't take raises CheckError."""
        checks = DataCheck(df)
        if self.kind == "interval":
            flagged, made = checks.check_interval(self.column, self.lower, self.upper), "Interval_Check_"
        elif self.kind == "levels":
            flagged, made = checks.check_levels(self.column, self.levels), "Levels_Check_"
        elif self.kind == "missing":
            flagged, made = checks.check_missing(self.column), "Missing_Check_"
        else:
            raise CheckError(f"{self.kind!r} is no kind of check: interval, levels or missing")
        return flagged.df.withColumnRenamed(f"{made}{self.column}", name)


def _flagged(df: DataFrame, checks: Sequence[Check]) -> tuple[DataFrame, list[Column], list[Column]]:
    """``df``'s rows as a struct ``_row`` with one flag per check; conditions for unknown values and failures."""
    mark = "_check_"
    while any(c.startswith(mark) for c in df.columns):
        mark = f"_{mark}"
    out, unknown, failed = df.withColumn(f"{mark}row", F.struct("*")), [], []
    for i, check in enumerate(checks):
        out, flag = check.flag(out, f"{mark}{i}"), F.col(f"{mark}{i}")
        missing = check.kind == "missing"
        unknown.append(F.lit(False) if missing else flag.isNull())
        failed.append(flag if missing else F.coalesce(~flag, F.lit(False)))
    return out.select(F.col(f"{mark}row").alias("_row"), *(f"{mark}{i}" for i in range(len(checks)))), unknown, failed


def run_suite(spark: SparkSession, tables: Mapping[str, DataFrame], checks: Sequence[Check], rejected: str) -> DataFrame:
    """One row per check: table_name, column_name, kind, rows, unknown, failed and failed_share.

    ``unknown`` counts NULL and NaN values in an interval or levels check, which never fail there.
    ``failed_share`` has 4 decimals, ties to even, and is NULL for a table without rows. Failing rows of
    each table go to ``<rejected>/<table>`` as Parquet, with the names of the checks they failed in
    ``failed_checks``. An unknown table or column, or a column of the wrong type, raises CheckError first.
    """
    by_table: dict[str, list[Check]] = {}
    for check in checks:
        if check.table not in tables:
            raise CheckError(f"there is no table {check.table!r}")
        by_table.setdefault(check.table, []).append(check)
    prepared = {name: _flagged(tables[name], own) for name, own in by_table.items()}

    found = []
    for name, own in by_table.items():
        flagged, unknown, failed = prepared[name]
        seen = Observation()
        counts = [F.count(F.lit(1)).alias("rows")]
        for i in range(len(own)):
            counts += [F.count_if(unknown[i]).alias(f"unknown_{i}"), F.count_if(failed[i]).alias(f"failed_{i}")]
        names = F.filter(F.array(*(F.when(f, F.lit(c.name)) for c, f in zip(own, failed))), lambda x: x.isNotNull())
        aside = flagged.observe(seen, *counts).withColumn("failed_checks", names).where(F.size("failed_checks") > 0)
        aside.select("_row.*", "failed_checks").write.parquet(f"{rejected}/{name}")
        got = seen.get
        found += [(name, c.column, c.kind, got["rows"], got[f"unknown_{i}"], got[f"failed_{i}"]) for i, c in enumerate(own)]
    report = spark.createDataFrame(found, "table_name string, column_name string, kind string, rows bigint, unknown bigint, failed bigint")
    return report.withColumn("failed_share", round_half_even(divide("failed", "rows"), 4))
