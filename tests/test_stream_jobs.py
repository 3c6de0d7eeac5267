"""Registered stream jobs against the same work on whole tables."""

from __future__ import annotations

import os

import pytest

from tessera.plans import air
from tests.helpers import same_rows


@pytest.fixture
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_streamed_cleaning_equals_batch_cleaning(spark, small):
    stream, batch = air.air_stream_clean(spark, small), air.air_clean(spark, small)
    assert same_rows(stream.select(batch.columns).collect(), batch.collect())
