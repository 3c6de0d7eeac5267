"""Loading the Parquet input tables by name."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_stream_path(folder: str, name: str) -> str:
    """The table's path as a pattern, for a stream.

    A stream watches folders. Given as a pattern, the table's own path yields its rows whether it
    is a single file or a folder of part files.
    """
    return f"{table_path(folder, name)[:-1]}[t]"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``. Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def register_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Load each table and register it as a temporary view under its own name."""
    out = {}
    for name in names:
        df = load_table(spark, folder, name)
        df.createOrReplaceTempView(name)
        out[name] = df
    return out
