"""What a Python worker keeps from one task to the next.

Spark uses its Python workers again for other jobs. Tables that one job builds there are worth
keeping while its tasks follow each other, and would only take memory from the next job.
"""

from __future__ import annotations

import ctypes
import gc
import threading
from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa

#: A value that no task has used for so long is dropped.
IDLE_SECONDS = 5.0
_KEPT: dict[Hashable, tuple[Any, threading.Timer]] = {}


@contextmanager
def kept(key: Hashable, make: Callable[[], Any]) -> Iterator[Any]:
    """The value that this worker keeps under `key`, made if it isn't there. It isn't dropped while in use."""
    value, timer = _KEPT.pop(key, (None, None))
    if timer is None:
        value = make()
    else:
        timer.cancel()
    try:
        yield value
    finally:
        timer = threading.Timer(IDLE_SECONDS, _drop, [key])
        timer.daemon = True
        _KEPT[key] = value, timer
        timer.start()


def _drop(key: Hashable) -> None:
    _KEPT.pop(key, None)
    gc.collect()
    pa.default_memory_pool().release_unused()
    # Python frees many small objects without giving their memory back; glibc does so on request.
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)
