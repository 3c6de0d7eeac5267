"""Moving small local frames into Spark, and pandas syntax over Spark data."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.names import col


def from_pandas(spark: SparkSession, pdf: pd.DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """A Spark DataFrame from a local pandas frame, with NaN turned into NULL.

    Whether ``createDataFrame`` keeps a NaN depends on the Arrow setting, and a
    NaN is not NULL: it passes ``>=`` comparisons. Converting here makes
    missing values behave the same whichever path loaded the data.
    """
    df = spark.createDataFrame(pdf, schema=schema) if schema is not None else spark.createDataFrame(pdf)
    floating = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))]
    return df.withColumns({c: F.when(~F.isnan(col(c)), col(c)) for c in floating})


def pandas_view(df: DataFrame, index_col: str | None = None):
    """pandas syntax on distributed data (pandas API on Spark); ``.to_spark()`` goes back."""
    return df.pandas_api(index_col=index_col)
