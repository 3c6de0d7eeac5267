"""First looks at newly delivered data: checks over all input tables, and what text files hold."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.suites import Check, run_suite
from tessera.sources.inference import column_report, load_typed
from tessera.sources.tables import load_table
from tessera.workspace import materialize, run_dir

#: What every delivery of the input tables must keep to.
DELIVERY_CHECKS = [
    Check("air_readings", "RH", "interval", 0, 100),
    Check("students", "G3", "interval", 0, 20),
    Check("red_wines", "quality", "interval", 3, 9),
    Check("white_wines", "quality", "interval", 3, 9),
    Check("power_readings", "Humidity", "interval", 0, 100),
    Check("house_sales", "lastSoldPrice", "interval", 1),
    Check("player_weeks", "position", "levels", levels=("QB", "RB", "WR", "TE", "K", "P", "FB")),
    Check("hall_of_fame", "inducted", "levels", levels=("Y", "N")),
    Check("house_sales", "garage", "missing"),
    Check("game_scores", "stadium", "missing"),
]


def table_check_report(spark: SparkSession, folder: str) -> DataFrame:
    """Failures of every delivery check; the failing rows are written aside, with the checks they failed."""
    tables = {name: load_table(spark, folder, name) for name in dict.fromkeys(c.table for c in DELIVERY_CHECKS)}
    return run_suite(spark, tables, DELIVERY_CHECKS, run_dir(spark, "rejected-rows"))


def load_source_files(spark: SparkSession, files: Mapping[str, str], sep: str = ";") -> DataFrame:
    """Load delimited text files with inferred types, write them as typed tables, and report their columns.

    ``files`` maps each file's name to its path. One row per file and column, as :func:`column_report` gives them.
    """
    out = None
    for name, path in files.items():
        report = column_report(materialize(load_typed(spark, path, sep), spark, f"loaded-{name}"), name)
        out = report if out is None else out.unionByName(report)
    return out


# Reference SQL for the check report, one part per check.
TABLE_CHECK_REPORT_SQL = " UNION ALL ".join(f"""
SELECT '{c.table}' AS table_name, '{c.column}' AS column_name, '{c.kind}' AS kind, count(*) AS rows,
       {"0::BIGINT" if c.kind == "missing" else f"count(*) FILTER ({missing})"} AS unknown,
       count(*) FILTER ({fails}) AS failed, round_even(count(*) FILTER ({fails}) / nullif(count(*), 0), 4) AS failed_share
FROM {c.table}"""
    for c in DELIVERY_CHECKS
    for missing in [f'"{c.column}" IS NULL' + (f" OR isnan(\"{c.column}\"::DOUBLE)" if c.kind == "interval" or c.column == "garage" else "")]
    for fails in [
        missing if c.kind == "missing"
        else f'"{c.column}" NOT IN {c.levels}' if c.kind == "levels"
        else f'NOT ({missing}) AND NOT ("{c.column}" >= {c.lower}' + (f' AND "{c.column}" <= {c.upper})' if c.upper is not None else ")")
    ]
)
