"""Making this package available to Spark's Python workers.

Operators that run NumPy or pandas inside tasks need the package importable on
every executor. On a cluster, ship it with ``--py-files``; :func:`ship_package`
does the same from a running session by zipping the installed package once
and adding it with ``SparkContext.addPyFile``.
"""

from __future__ import annotations

import os
import tempfile
import zipfile
from threading import Lock

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()
_SHIPPING = Lock()


def ship_package(spark: SparkSession) -> None:
    """Add this package to the session's Python path on every executor (once per session).

    Searches call it from several threads at once; Spark refuses a second archive of the same name.
    """
    with _SHIPPING:
        app = spark.sparkContext.applicationId
        if app in _SHIPPED:
            return
        root = os.path.dirname(os.path.abspath(__file__))
        parent = os.path.dirname(root)
        folder = tempfile.mkdtemp(prefix="tessera-pkg-")
        archive = os.path.join(folder, "tessera.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for base, _, files in os.walk(root):
                for name in files:
                    if name.endswith(".py") or name.endswith(".sql"):
                        full = os.path.join(base, name)
                        zf.write(full, os.path.relpath(full, parent))
        spark.sparkContext.addPyFile(archive)
        _SHIPPED.add(app)
