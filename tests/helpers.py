"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math


def norm(v, places: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return str(v)
        return round(v, places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def same_rows(got, want, places: int = 6) -> bool:
    a = sorted((tuple(norm(x, places) for x in r) for r in got), key=repr)
    b = sorted((tuple(norm(x, places) for x in r) for r in want), key=repr)
    return a == b
