"""Where jobs write the tables they hand over.

Written tables go under the shared folder that the cluster names in
``spark.checkpoint.dir``, so every executor can reach them and lineage can be
cut by reading a written table back. Each run gets a fresh sub-folder. Only
tables that a job wrote on the way to a result are deleted, once it is written.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: Folders written by the innermost :func:`settle` that is at work.
_ON_THE_WAY: ContextVar[list[str] | None] = ContextVar("on_the_way", default=None)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, read from the session's settings.

    Where it isn't set, a session that runs on this machine alone gets a new
    temporary folder; a cluster must name one.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder and re.match(r"local(\[|$)", spark.sparkContext.master):
        folder = tempfile.mkdtemp(prefix="tessera-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor can reach"
        )
    return folder.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tessera/{job}/{uuid.uuid4().hex}"


def materialize(df, spark: SparkSession, job: str):
    """Write ``df`` as Parquet under the shared folder and return the written table.

    Later stages read the files rather than recomputing the lineage, and a
    lost executor costs only re-reading the files, not redoing the upstream
    shuffles. Use it where one prepared table feeds many aggregations.
    """
    path = run_dir(spark, job)
    if (written := _ON_THE_WAY.get()) is not None:
        written.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


def settle(spark: SparkSession, job: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Write the table that ``build()`` describes, then delete those that it wrote with :func:`materialize`.

    Use it where a small result comes from large intermediate tables, which would
    otherwise stay on disk for as long as the result is in use.
    """
    written: list[str] = []
    before = _ON_THE_WAY.set(written)
    try:
        result = materialize(build(), spark, job)
        kept = written.pop()
    finally:
        _ON_THE_WAY.reset(before)
        for folder in written:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    if (outer := _ON_THE_WAY.get()) is not None:
        outer.append(kept)
    return result
