"""The registered input tables and their column types, as a queryable table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.catalog import schema_table, table_sizes
from tessera.sources.tables import register_tables

# Input tables of the analyses in this package.
INPUT_TABLES = [
    "air_readings", "player_weeks", "students", "game_scores", "hall_of_fame", "managers",
    "pitching", "batting", "red_wines", "white_wines", "house_sales", "power_readings",
]


def table_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Register every input table under its own name and list its columns with types."""
    return schema_table(spark, register_tables(spark, folder, INPUT_TABLES))


def table_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Register every input table and list all registered tables with their size and repeated rows."""
    register_tables(spark, folder, INPUT_TABLES)
    return table_sizes(spark)


# Reference SQL for the column listing, from DuckDB's catalog with Spark's type names.
TABLE_SCHEMA_SQL = """
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END
         AS data_type
FROM information_schema.columns
WHERE table_name IN (""" + ", ".join(f"'{t}'" for t in INPUT_TABLES) + """)
"""

# Reference SQL for the sizes, one part per table.
TABLE_INVENTORY_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name,
       (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = '{t}') AS column_count,
       (SELECT count(*) FROM {t}) AS row_count,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows
""" for t in INPUT_TABLES)
