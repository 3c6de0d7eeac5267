"""Tables that jobs write on the way to a result."""

from __future__ import annotations

import os

import pytest

from tessera.workspace import materialize, settle


def _folder(table) -> str:
    return os.path.dirname(table.inputFiles()[0]).removeprefix("file://")


def test_only_the_result_stays(spark):
    seen = {}

    def inner():
        seen["inner"] = materialize(spark.range(5), spark, "step")
        return seen["inner"].where("id > 1")

    def outer():
        seen["part"] = settle(spark, "part", inner)
        seen["folders"] = [_folder(seen["inner"]) if os.path.exists(_folder(seen["inner"])) else None, _folder(seen["part"])]
        return seen["part"].where("id > 2")

    before = materialize(spark.range(3), spark, "other")
    result = settle(spark, "whole", outer)
    assert sorted(r["id"] for r in result.collect()) == [3, 4]
    assert seen["folders"][0] is None and not os.path.exists(seen["folders"][1]) and before.count() == 3


def test_tables_go_when_a_job_fails(spark):
    folders = []

    def build():
        folders.append(_folder(materialize(spark.range(5), spark, "step")))
        raise ValueError("stopped")

    with pytest.raises(ValueError, match="stopped"):
        settle(spark, "broken", build)
    assert not os.path.exists(folders[0])
