"""Row and value cleaning that Spark has no single call for.

Renames, casts, dropping and filling missing values are Spark's own
``withColumnsRenamed``, ``try_cast``, ``na.drop`` and ``na.fill``; the
operators here cover the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.names import col


def exclude_levels(df: DataFrame, column: str, levels: Sequence) -> DataFrame:
    """Drop rows whose value is one of ``levels``; rows with a missing value are kept."""
    return df.filter(~F.coalesce(col(column).isin(list(levels)), F.lit(False)))


def replace_sentinel(df: DataFrame, columns: Sequence[str], sentinel: float) -> DataFrame:
    """A code that means "no value" becomes NULL in every listed column, in one projection."""
    return df.withColumns({c: F.nullif(col(c), F.lit(sentinel)) for c in columns})
