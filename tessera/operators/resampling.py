"""Bootstrap resampling of least-squares slopes, through counts instead of copied rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.names import col

#: Resamples drawn by one task at a time.
CHUNK = 250


def slopes(x: np.ndarray, y: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The slope of y on x for each row of ``counts``, which tells how often each (x, y) occurs; NaN for constant x.

    Sums of whole numbers stay whole as long as they fit, so equal slopes come out equal whatever the resample.
    """
    n = int(counts[0].sum())
    whole = np.issubdtype(x.dtype, np.integer) and np.issubdtype(y.dtype, np.integer)
    peak = max(1, int(np.abs(x).max()), int(np.abs(y).max()))
    kind = np.int64 if whole and 2 * n * n * peak * peak < 1 << 62 else np.float64
    x, y, counts = x.astype(kind), y.astype(kind), counts.astype(kind)
    sx, sy = counts @ x, counts @ y
    above, below = n * (counts @ (x * y)) - sx * sy, n * (counts @ (x * x)) - sx * sx
    drawn = counts > 0
    varies = np.where(drawn, x, x.min()).max(1) > np.where(drawn, x, x.max()).min(1)
    return np.where(varies, above / np.where(varies, below, 1), np.nan)


def resampled_slopes(df: DataFrame, x: str, y: str, by: str, resamples: int = 5000, seed: int = 44) -> DataFrame:
    """Slopes of y on x over resamples of each group's rows: ``<by>, resample, slope``.

    A resample draws as many rows as the group has, with replacement. Rows matter only by how often each (x, y) occurs, so a
    resample is one draw of those counts, and its cost grows with the distinct pairs, not with the rows. Resamples with
    constant x have no row. The draws follow from the seed, the group and the resample's number alone.
    """
    counts = df.where(col(x).isNotNull() & col(y).isNotNull()).groupBy(col(by).alias("group"), col(x).alias("x"), col(y).alias("y")).agg(F.count(F.lit(1)).alias("n"))
    chunks = F.explode(F.sequence(F.lit(0), F.lit((resamples - 1) // CHUNK)))

    def draw(table: pa.Table) -> pa.Table:
        table = table.sort_by([("x", "ascending"), ("y", "ascending")])
        group, chunk = table.column("group")[0].as_py(), table.column("chunk")[0].as_py()
        n = table.column("n").to_numpy()
        key = hashlib.sha256(repr((seed, group, chunk)).encode()).digest()
        random = np.random.default_rng(int.from_bytes(key, "big"))
        drawn = random.multinomial(n.sum(), n / n.sum(), min(CHUNK, resamples - chunk * CHUNK))
        found = slopes(table.column("x").to_numpy(), table.column("y").to_numpy(), drawn)
        kept = np.flatnonzero(~np.isnan(found))
        return pa.table({
            "group": pa.array([group] * len(kept), table.schema.field("group").type),
            "resample": (kept + chunk * CHUNK).astype(np.int32), "slope": found[kept],
        })

    schema = f"group {df.schema[by].dataType.simpleString()}, resample int, slope double"
    return counts.withColumn("chunk", chunks).groupBy("group", "chunk").applyInArrow(draw, schema).withColumnRenamed("group", by)
