"""Partial sums merged level by level."""

from __future__ import annotations

import numpy as np

from tessera.models.partials import FAN_IN, add, combine_partials


def test_sums_over_more_partitions_than_two_levels_hold(spark):
    parts = FAN_IN * FAN_IN + 3
    data = spark.range(0, 3000, numPartitions=parts)

    def sums(pdf):
        return {int(k): np.array([float(len(v)), float(v.sum())]) for k, v in pdf["id"].groupby(pdf["id"] % 2)}

    got = combine_partials(data, sums, add)
    assert {k: v.tolist() for k, v in got.items()} == {0: [1500.0, 2248500.0], 1: [1500.0, 2250000.0]}


def test_an_empty_table_has_no_sums(spark):
    assert combine_partials(spark.range(0), lambda pdf: {0: np.array([1.0])}, add) == {}
