"""The package reaches the executors once, however many threads ask for it."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

from tessera.session import ship_package


def test_threads_ship_the_package_once():
    added = []

    def add(path):
        time.sleep(0.05)
        added.append(path)

    # A stand-in for a session that only records the files it is given.
    session = SimpleNamespace(sparkContext=SimpleNamespace(applicationId="made-up-application", addPyFile=add))
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(ship_package, [session] * 8))
    assert len(added) == 1
