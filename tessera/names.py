"""Column-name handling.

Source tables carry names with spaces, dots, brackets, ``/`` and ``%``.
``F.col("a.b(c)")`` would parse the dot as struct access, so every operator
goes through :func:`col`, which backtick-quotes the name it is given.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Backtick-quote a column name so Spark reads it literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A column reference that treats every character of ``name`` literally."""
    return F.col(quote(name))
