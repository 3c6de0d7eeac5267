"""The catalog as tables: registered views and their column schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.names import col

SCHEMA_TABLE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("position", T.IntegerType(), False),
    T.StructField("column_name", T.StringType(), False),
    T.StructField("data_type", T.StringType(), False),
])


def schema_table(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column: name, 1-based position, column name and simple type name.

    Only schema metadata is read; no table rows are scanned.
    """
    rows = []
    for name, df in tables.items():
        for pos, field in enumerate(df.schema.fields, start=1):
            rows.append((name, pos, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(rows, SCHEMA_TABLE_SCHEMA)


def list_tables(spark: SparkSession) -> DataFrame:
    """Registered tables and views of the current catalog, as a DataFrame."""
    return spark.sql("SHOW TABLES")


def table_sizes(spark: SparkSession) -> DataFrame:
    """Columns, rows and repeated rows of every registered table: a row beyond the first of its like is repeated.

    Rows are alike when they agree in every column, NULL with NULL and NaN with NaN.
    """
    out = spark.createDataFrame([], "table_name string, column_count int, row_count bigint, repeated_rows bigint")
    for row in list_tables(spark).collect():
        table = spark.table(".".join(f"`{part}`" for part in (row["namespace"], row["tableName"]) if part))
        kinds = table.groupBy(*[col(c) for c in table.columns]).agg(F.count("*").alias("n")).select("n")
        out = out.unionByName(kinds.agg(
            F.lit(row["tableName"]).alias("table_name"), F.lit(len(table.columns)).alias("column_count"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"), F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("repeated_rows"),
        ))
    return out
