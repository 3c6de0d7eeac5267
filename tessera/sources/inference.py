"""Column types of delimited text, found by a fixed rule over all rows.

A column's type is the first of int, bigint, double and string that holds
every non-empty value unchanged. So codes such as ``007``, and numbers with more
digits than a double keeps, stay text. Dates and times stay text, too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.names import col
from tessera.sources.csv import csv_stream_options, read_csv

_WHOLE = r"^-?(0|[1-9][0-9]*)$"
#: A number with a point or exponent, a whole number that a double holds, or what Spark writes for other doubles.
_DOUBLE = r"^(-?[0-9]+\.[0-9]+([eE][-+]?[0-9]+)?|-?[0-9]+[eE][-+]?[0-9]+|-?(0|[1-9][0-9]{0,14})|NaN|-?Infinity)$"
_TYPES = [("int", T.IntegerType()), ("bigint", T.LongType()), ("double", T.DoubleType())]


def _holds(value: Column, kind: str) -> Column:
    if kind == "double":
        return value.rlike(_DOUBLE)
    return value.rlike(_WHOLE) & value.try_cast(kind).isNotNull() & (value != "-0")


def infer_schema(text: DataFrame) -> T.StructType:
    """The schema for a table of text columns, from one pass over all rows. A column without values is int."""
    if not text.columns:
        return T.StructType()
    misfits = [
        F.count_if(col(c).isNotNull() & ~F.coalesce(_holds(col(c), kind), F.lit(False))).alias(f"{i}_{kind}")
        for i, c in enumerate(text.columns) for kind, _ in _TYPES
    ]
    found = text.agg(*misfits).first()
    fields = []
    for i, c in enumerate(text.columns):
        kind = next((t for name, t in _TYPES if found[f"{i}_{name}"] == 0), T.StringType())
        fields.append(T.StructField(c, kind))
    return T.StructType(fields)


def load_typed(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Delimited text with a header, each column with its inferred type; empty fields are NULL.

    Reads the text twice, once for the types. Fields may hold separators, quotes and line breaks, so a file is
    read by one task; a delivery in many files is read by many.
    """
    text = spark.read.options(**csv_stream_options()).option("sep", sep).option("mode", "FAILFAST").csv(path)
    return read_csv(spark, path, infer_schema(text), sep)


def column_report(table: DataFrame, name: str) -> DataFrame:
    """What arrived in every column: file, position, column_name, data_type, rows, missing and distinct_values.

    Distinct values are counted as rows of (column, value), partly on each partition first, so no task sees a
    whole column. -0.0 is 0.0.
    """
    fields = table.schema.fields
    text = lambda f: (col(f.name) + F.lit(0.0) if isinstance(f.dataType, T.DoubleType) else col(f.name)).cast("string")
    cells = table.select(F.explode(F.array(*(F.struct(F.lit(i).alias("position"), text(f).alias("value")) for i, f in enumerate(fields, 1)))).alias("cell"))
    each = cells.groupBy("cell.position", "cell.value").agg(F.count(F.lit(1)).alias("n"))
    counts = each.groupBy("position").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("missing"),
        F.count("value").alias("distinct_values"),
    )
    names = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(fields, 1)]
    names = table.sparkSession.createDataFrame(names, "position int, column_name string, data_type string")
    none = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return names.join(counts, "position", "left").select(
        F.lit(name).alias("file"), "position", "column_name", "data_type", none("rows"), none("missing"), none("distinct_values"))
