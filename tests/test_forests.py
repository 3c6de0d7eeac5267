"""Forest depth searches from one deep forest equal fitting every depth directly."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Observation
from pyspark.sql import functions as F
from tessera.models.selection import grid_cv

DEPTHS = [2, 3, 6]
LEAVES = [1, 8]
SUBSETS = [1, 2]


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(9)
    n = 240
    x = rng.uniform(-2, 2, size=(n, 3))
    y = np.sin(2 * x[:, 0]) + 0.5 * (x[:, 1] > 0) + 0.2 * rng.normal(size=n)
    cls = (y + 0.3 * rng.normal(size=n) > 0.3).astype(int)
    rows = [(*map(float, x[i]), float(y[i]), int(cls[i]), i % 3) for i in range(n)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double, k int, fold int")
    return VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df)


def test_classification_forests_score_rows_in_a_session_that_has_observed_metrics(spark, table):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    est = RandomForestClassifier(featuresCol="features", labelCol="k", numTrees=2, seed=3)
    scores = grid_cv(est, [{est.maxDepth: 2}], table, "fold", MulticlassClassificationEvaluator(labelCol="k", metricName="logLoss"))
    assert all(s > 0 for s in scores[0])
