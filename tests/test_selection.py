"""Grid search over a fold column against fitting each fold by hand, and metrics."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from tessera.models.selection import accuracy, grid_cv, log_loss, mae, pick_best, rmse


def test_grid_cv_equals_hand_folds(spark):
    rng = np.random.default_rng(5)
    rows = [(float(x), float(np.sin(x) + 0.1 * rng.normal()), i % 3) for i, x in enumerate(rng.uniform(0, 6, 90))]
    df = VectorAssembler(inputCols=["x"], outputCol="features").transform(
        spark.createDataFrame(rows, "x double, y double, fold int"))
    est = DecisionTreeRegressor(featuresCol="features", labelCol="y", seed=1)
    grid = [{est.maxDepth: d} for d in (1, 3)]
    ev = RegressionEvaluator(labelCol="y", metricName="mse")
    scores = grid_cv(est, grid, df, "fold", ev, parallelism=2)
    for i, params in enumerate(grid):
        for f in range(3):
            model = est.copy(params).fit(df.filter(F.col("fold") != f))
            pred = model.transform(df.filter(F.col("fold") == f)).select("y", "prediction").collect()
            want = np.mean([(r["y"] - r["prediction"]) ** 2 for r in pred])
            assert scores[i][f] == pytest.approx(want)
    assert np.mean(scores[1]) < np.mean(scores[0])


def test_pick_best_breaks_ties_by_key():
    points = [(3, 5), (2, 10), (2, 5)]
    assert pick_best(points, [1.0, 1.0, 1.0], lambda p: (p[0], -p[1])) == 1


def test_metrics_against_numpy(spark):
    y = [1, 0, 1, 1]
    p = [0.9, 0.2, 1.0, 0.4]
    df = spark.createDataFrame(list(zip(y, p)), "y int, p double")
    pred = F.when(F.col("p") > 0.5, 1).otherwise(0)
    r = df.agg(log_loss(F.col("y"), F.col("p")).alias("ll"), accuracy(F.col("y"), pred).alias("acc"),
               rmse(F.col("y"), F.col("p")).alias("rmse"), mae(F.col("y"), F.col("p")).alias("mae")).first()
    ll = -np.mean([np.log(np.clip(a if t else 1 - a, 1e-15, 1 - 1e-15)) for t, a in zip(y, p)])
    assert r["ll"] == pytest.approx(ll) and r["acc"] == 0.75
    assert r["rmse"] == pytest.approx(np.sqrt(np.mean((np.array(y) - p) ** 2)))
    assert r["mae"] == pytest.approx(np.mean(np.abs(np.array(y) - p)))
