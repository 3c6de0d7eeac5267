"""Combination of per-partition partial results, a few at a time.

Model fitting needs small dense summaries of the data (cross-product
matrices, gradients, Hessians). Each task computes its partial summary from
Arrow batches with NumPy. Tasks then merge up to ``FAN_IN`` neighbouring
partials, level by level, until that many are left for the driver. So neither
a task nor the driver holds more than ``FAN_IN`` partials of a key, however
many partitions the input has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import ship_package

# Partials of one key that are merged in one place.
FAN_IN = 16

_SCHEMA = T.StructType([
    T.StructField("key", T.LongType()),
    T.StructField("r", T.IntegerType()),
    T.StructField("v", T.BinaryType()),
])

Partial = np.ndarray


def combine_partials(
    data: DataFrame,
    per_batch: Callable[[pd.DataFrame], dict[int, Partial]],
    merge: Callable[[Partial, Partial], Partial],
) -> dict[int, Partial]:
    """Apply ``per_batch`` to every Arrow batch and merge the results per key.

    ``per_batch`` maps a pandas batch to {key: flat float64 array}; ``merge``
    combines two such arrays for the same key and must be associative.
    """
    ship_package(data.sparkSession)

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict[int, Partial] = {}
        for pdf in batches:
            if len(pdf) == 0:
                continue
            for k, part in per_batch(pdf).items():
                acc[k] = part if k not in acc else merge(acc[k], part)
        ctx = TaskContext.get()
        r = ctx.partitionId() if ctx is not None else 0
        if acc:
            yield pd.DataFrame({"key": list(acc), "r": [r] * len(acc), "v": [a.tobytes() for a in acc.values()]})

    def combine(pdf: pd.DataFrame) -> pd.DataFrame:
        total = None
        for b in pdf["v"]:
            part = np.frombuffer(b, dtype=np.float64).copy()
            total = part if total is None else merge(total, part)
        return pd.DataFrame({"key": [int(pdf["key"].iloc[0])], "r": [int(pdf["r"].iloc[0])], "v": [total.tobytes()]})

    reduced = data.mapInPandas(partials, _SCHEMA)
    left = data.rdd.getNumPartitions()
    while left > FAN_IN:
        neighbours = F.floor(F.col("r") / FAN_IN).cast("int")
        reduced = reduced.withColumn("r", neighbours).groupBy("key", "r").applyInPandas(combine, _SCHEMA)
        left = -(-left // FAN_IN)
    out: dict[int, Partial] = {}
    for row in reduced.collect():
        part = np.frombuffer(row["v"], dtype=np.float64).copy()
        k = int(row["key"])
        out[k] = part if k not in out else merge(out[k], part)
    return out


def add(a: Partial, b: Partial) -> Partial:
    return a + b
