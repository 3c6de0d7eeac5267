"""Tree and forest searches, and the comparisons built on them, against models fitted and scored by hand.

The grids are cut to a few points and small forests, so that each test takes seconds.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from tessera.plans import wine


@pytest.fixture
def small_wine_grids(monkeypatch):
    for name, value in {"TREE_DEPTHS": [2, 4], "TREE_LEAVES": [5, 50], "FOREST_TREES": 5, "FOREST_DEPTHS": [3],
                        "FOREST_LEAVES": [5, 10], "LOGISTIC_CS": np.logspace(-1, 1, 3),
                        "ENET_CS": np.logspace(-1, 1, 2), "LOGISTIC_RATIOS": [0.5]}.items():
        monkeypatch.setattr(wine, name, value)


@pytest.fixture
def wines(spark, sf01, small_wine_grids, monkeypatch):
    """Freshly prepared tables, so that no search of another test is reused or left behind."""
    made = {task: wine._prepare(spark, sf01, task) for task in ("regression", "colour")}
    monkeypatch.setattr(wine, "prepare", lambda _spark, _folder, task: made[task])
    return made


def test_wine_tree_search_matches_fits_by_hand(spark, sf01, wines):
    got = wine.wine_alcohol_tree_search(spark, sf01).collect()
    assert [(r["max_depth"], r["min_leaf"]) for r in got] == [(2, 5), (2, 50), (4, 5), (4, 50)]
    data = wine._assembled(wines["regression"], wine.TREE_FEATURES).filter("split = 'train'")
    for r in got[:1] + got[-1:]:
        est = DecisionTreeRegressor(featuresCol="features", labelCol="alcohol", maxDepth=r["max_depth"],
                                    minInstancesPerNode=r["min_leaf"])
        errors = []
        for fold in range(5):
            scored = est.fit(data.filter(F.col("fold") != fold)).transform(data.filter(F.col("fold") == fold))
            errors.append(scored.agg(F.avg(F.pow(F.col("alcohol") - F.col("prediction"), 2))).first()[0])
        assert r["cv_mse"] == pytest.approx(np.mean(errors), rel=1e-9)
    assert [r["cv_mse"] for r in got if r["best"]] == [min(r["cv_mse"] for r in got)]


def test_alcohol_models_are_ranked_by_error_on_test_rows(spark, sf01, wines):
    got = wine.wine_alcohol_model_compare(spark, sf01).collect()
    assert {r["model"] for r in got} == {"least_squares", "lasso", "ridge", "elastic_net", "tree", "forest"}
    assert [r["rank"] for r in got] == list(range(1, 7))
    assert [r["rmse"] for r in got] == sorted(r["rmse"] for r in got)
    _, _, _, model, data = wine.forest_regression_results(wines["regression"])
    rows = model.transform(data.filter("split = 'test'")).select("alcohol", "prediction").collect()
    error = np.array([r["alcohol"] - r["prediction"] for r in rows])
    forest = next(r for r in got if r["model"] == "forest")
    assert forest["rmse"] == pytest.approx(np.sqrt(np.mean(error ** 2)))
    assert forest["mae"] == pytest.approx(np.mean(np.abs(error)))


def test_colour_models_are_ranked_by_log_loss_on_test_rows(spark, sf01, wines):
    got = wine.wine_color_model_compare(spark, sf01).collect()
    assert {r["model"] for r in got} == {"logistic", "logistic_lasso", "logistic_ridge", "logistic_elastic_net", "tree",
                                         "forest"}
    assert [r["logloss"] for r in got] == sorted(r["logloss"] for r in got)
    _, _, _, model, data = wine.tree_colour_results(wines["colour"])
    rows = model.transform(data.filter("split = 'test'")).select("type_num", "probability").collect()
    red = np.array([r["probability"][1] for r in rows])
    label = np.array([r["type_num"] for r in rows])
    tree = next(r for r in got if r["model"] == "tree")
    assert tree["logloss"] == pytest.approx(
        -np.mean(np.log(np.clip(np.where(label == 1, red, 1 - red), 1e-15, 1 - 1e-15))))
    assert tree["accuracy"] == pytest.approx(np.mean((red > 0.5) == label))
