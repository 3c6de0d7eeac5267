"""Reuse of expensive intermediate results within one Spark application.

Several jobs share one search (for example a model comparison needs every
tuned model). Within one application each search runs once, keyed by the
application, the input folder and the step, and later jobs reuse its result.
A new application, another folder, or new data in a table that the step reads
computes afresh.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import table_path

T = TypeVar("T")

_RESULTS: dict[tuple, object] = {}


def files_state(spark: SparkSession, *folders: str) -> int:
    """A number that changes when a Parquet file in ``folders`` is added, removed or rewritten."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
    state = F.xxhash64("path", "length", "modificationTime")
    return files.load([*folders]).agg(F.bit_xor(state)).first()[0] or 0


def remember(spark: SparkSession, folder: str, tables: Sequence[str], step: str, compute: Callable[[], T]) -> T:
    """``compute()`` once per (application, folder, step) while the files of ``tables`` stay as they are."""
    state = files_state(spark, *(table_path(folder, name) for name in tables))
    key = (spark.sparkContext.applicationId, folder.rstrip("/"), state, step)
    if key not in _RESULTS:
        _RESULTS[key] = compute()
    return _RESULTS[key]
