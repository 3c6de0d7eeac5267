"""What workers keep between tasks."""

from __future__ import annotations

import time

from tessera.llm import kept as module
from tessera.llm.kept import kept


def test_kept_values_are_made_once_and_dropped_when_idle(monkeypatch):
    monkeypatch.setattr(module, "IDLE_SECONDS", 0.2)
    made = []
    for _ in range(3):
        with kept("table", lambda: made.append(1) or len(made)) as value:
            assert value == 1
    with kept("table", lambda: 0) as value:
        time.sleep(0.4)
        assert value == 1
    assert "table" in module._KEPT
    time.sleep(1)
    assert "table" not in module._KEPT
    with kept("table", lambda: 2) as value:
        assert value == 2
