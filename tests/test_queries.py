"""Jobs over the shared tables compared with their reference SQL in DuckDB,
and laws for the jobs that SQL cannot state."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import air, catalog, students, wine


def test_table_schema_lists_every_column(spark, sf01):
    from tessera.plans import catalog

    rows = catalog.table_schema(spark, sf01).collect()
    by_table = {}
    for r in rows:
        by_table.setdefault(r["table_name"], []).append(r["position"])
    assert set(by_table) == set(catalog.INPUT_TABLES)
    assert all(sorted(p) == list(range(1, len(p) + 1)) for p in by_table.values())
    types = {(r["table_name"], r["column_name"]): r["data_type"] for r in rows}
    assert types[("power_readings", "reading_time")] == "timestamp_ntz"
    assert types[("students", "age")] == "int"


def test_co_quartiles_are_within_rank_tolerance(spark, sf01):
    got = {r["station"]: r for r in air.air_co_quartiles_approx(spark, sf01).collect()}
    clean = air.cleaned(spark, sf01).filter(F.col("CO_GT").isNotNull())
    values = {}
    for r in clean.select("station", "CO_GT").collect():
        values.setdefault(r[0], []).append(r[1])
    for station, vals in values.items():
        vals.sort()
        n = len(vals)
        r = got[station]
        assert r["n"] == n and r["q25"] <= r["q50"] <= r["q75"]
        for q, p in ((r["q25"], 0.25), (r["q50"], 0.5), (r["q75"], 0.75)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(k - math.ceil(p * n)) for k in ranks) <= max(1.0, 0.01 * n)


def test_wine_split_quotas(spark, sf01):
    split = wine.wine_stratified_split(spark, sf01)
    counts = {(r["type"], r["split"]): r["count"] for r in split.groupBy("type", "split").count().collect()}
    total = sum(counts.values())
    assert counts[("red", "test")] + counts[("white", "test")] == math.ceil(0.2 * total)
    for t in ("red", "white"):
        n = counts[(t, "test")] + counts[(t, "train")]
        assert abs(counts[(t, "test")] - 0.2 * n) < 1


def test_wine_standardized_uses_training_rows_only(spark, sf01):
    z = wine.wine_standardized(spark, sf01).filter(F.col("split") == "train")
    row = z.agg(F.avg("z_pH").alias("m"), F.stddev_pop("z_pH").alias("s")).first()
    assert abs(row["m"]) < 1e-9 and abs(row["s"] - 1) < 1e-9


def test_wine_lasso_path_laws(spark, sf01):
    rows = sorted(wine.wine_alcohol_lasso_path(spark, sf01).collect(), key=lambda r: r["step"])
    assert len(rows) == 100 and rows[0]["nonzero"] == 0
    assert all(a["alpha"] > b["alpha"] for a, b in zip(rows, rows[1:]))


def test_wine_probabilities_laws(spark, sf01):
    rows = wine.wine_color_probabilities(spark, sf01).collect()
    assert rows and all(abs(r["p_white"] + r["p_red"] - 1) < 1e-12 for r in rows)
    assert all(r["prediction"] == int(r["p_red"] > 0.5) for r in rows)
