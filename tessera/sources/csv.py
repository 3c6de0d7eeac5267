"""Delimited text in and out.

Writing produces a folder of part files with one header row each and no index
column. The options make the round trip exact: quotes are doubled rather than
backslash-escaped, leading and trailing spaces are kept, and reading allows
quoted values that span lines, so long free text with any characters
survives. NULL is written as an empty field and an empty string as ``""``;
on reading both come back as NULL, since Spark's reader maps an empty quoted
field to its null marker too. Use Parquet where empty strings must survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> None:
    """Write ``df`` as a CSV folder with a header and no index."""
    (df.write.mode(mode)
       .options(**_COMMON)
       .option("sep", sep)
       .option("ignoreLeadingWhiteSpace", "false")
       .option("ignoreTrailingWhiteSpace", "false")
       .option("emptyValue", '""')
       .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, sep: str = ",",
             multiline: bool = True) -> DataFrame:
    """Read delimited text with a header.

    With ``schema`` the types are declared and no inference pass runs; without
    it types are inferred, which reads the input twice. Time-of-day text such
    as ``18:00:00`` should be declared as a string, since inference would turn
    it into a timestamp on today's date.
    """
    reader = (spark.read.options(**_COMMON).option("sep", sep)
              .option("multiLine", "true" if multiline else "false")
              .option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false")
              .option("mode", "FAILFAST"))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def csv_stream_options() -> dict:
    """Reader options for a CSV file stream that match :func:`write_csv`."""
    opts = dict(_COMMON)
    opts.update({"multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    return opts
