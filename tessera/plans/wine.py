"""Wine chemistry: stacking, stratified split, standardisation and model selection.

Two tasks share one prepared table (red and white samples stacked, split
80/20 with the same test share per colour, features z-scored with training
statistics only):

* regression of ``alcohol``: least-squares feature sets, lasso, ridge and
  elastic net solved from per-fold sufficient statistics, plus MLlib trees
  and forests;
* classification of colour (``type_num``, 1 for red): unpenalised and
  penalised logistic models fitted in batches, plus MLlib trees and forests.

All scores are cross-validated on the training rows; test rows never reach a
fit and are used only to compare the refitted models.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.models import gram
from tessera.models import logistic as LG
from tessera.models.forests import depth_grid_cv as forest_depth_grid_cv
from tessera.models.trees import depth_leaf_grid_cv
from tessera.models.selection import accuracy, log_loss, mae, pick_best, positive_probability, rmse, sized
from tessera.operators.features import Standardizer, interaction_terms, polynomial_terms
from tessera.operators.relational import union_tagged
from tessera.operators.sampling import assign_folds, stratified_split
from tessera.sources.tables import load_table
from tessera.plans.memo import remember
from tessera.workspace import materialize

SEED = 44
FOLDS = 5

# Chemistry columns in table order; alcohol is the regression label.
CHEMISTRY = [
    "fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides",
    "free_sulfur_dioxide", "total_sulfur_dioxide", "density", "pH", "sulphates", "alcohol",
]
COMBINED_COLUMNS = CHEMISTRY + ["quality", "type", "type_num"]

# Columns z-scored for the regression task: every input except the label.
REGRESSION_INPUTS = [c for c in CHEMISTRY if c != "alcohol"] + ["quality", "type_num"]
# Columns z-scored for the colour task: every input except the label.
COLOUR_INPUTS = CHEMISTRY + ["quality"]

# Samples have no id. Equal ones may change places.
ROW_KEYS = COMBINED_COLUMNS


# ------------------------------------------------------------------ inputs


def combined(spark: SparkSession, folder: str) -> DataFrame:
    """Red and white samples stacked by name, tagged with colour text and a 0/1 code."""
    red = load_table(spark, folder, "red_wines")
    white = load_table(spark, folder, "white_wines")
    stacked = union_tagged([(red, {"type": "red", "type_num": 1}), (white, {"type": "white", "type_num": 0})])
    return stacked.select(*COMBINED_COLUMNS).withColumn("type_num", F.col("type_num").cast("int"))


def split_wines(spark: SparkSession, folder: str) -> DataFrame:
    """Combined wines with a seeded 80/20 split, the same test share per colour.

    Each row's side depends on its values alone, so the split is the same
    however the tables are stored or partitioned.
    """
    return stratified_split(combined(spark, folder), SEED, ROW_KEYS, strata=["type"],
                            test_share=0.2)


def _train_standardizer(split: DataFrame, columns: list[str]) -> Standardizer:
    return Standardizer.fit(split.filter(F.col("split") == "train"), columns, ddof=0)


@dataclass
class Prepared:
    """The split table with z-scores and training folds, written once and reused."""

    table: DataFrame
    scaler: Standardizer
    folder: str = ""
    results: dict = field(default_factory=dict)

    def once(self, step: str, compute):
        """Run a search once for this prepared table and keep its result."""
        if step not in self.results:
            self.results[step] = compute()
        return self.results[step]

    def z(self, name: str) -> Column:
        return F.col(f"z_{name}")

    @property
    def train(self) -> DataFrame:
        return self.table.filter(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.table.filter(F.col("split") == "test")


def prepare(spark: SparkSession, folder: str, task: str) -> Prepared:
    """The prepared table for ``task``, built once per application and folder."""
    return remember(spark, folder, ["red_wines", "white_wines"], f"wine_{task}", lambda: _prepare(spark, folder, task))


def _prepare(spark: SparkSession, folder: str, task: str) -> Prepared:
    """Split, z-score (training statistics) and assign 5 training folds.

    Regression folds are plain (sizes within one); colour folds keep each
    colour's share. The prepared table is written to the shared folder so the
    many fits that follow read it instead of recomputing the split.
    """
    split = split_wines(spark, folder)
    inputs = REGRESSION_INPUTS if task == "regression" else COLOUR_INPUTS
    scaler = _train_standardizer(split, inputs)
    scored = scaler.transform(split)
    strata = [] if task == "regression" else ["type"]
    train = assign_folds(scored.filter(F.col("split") == "train"), FOLDS, SEED, ROW_KEYS, strata=strata)
    test = scored.filter(F.col("split") == "test").withColumn("fold", F.lit(-1))
    table = materialize(train.unionByName(test), spark, f"wine_{task}")
    return Prepared(table, scaler, folder)


# ------------------------------------------------------------ feature sets


def feature_sets(p: Prepared, task: str) -> dict[str, list[Column]]:
    """The four candidate designs, on z-scored inputs; products are of z-scores."""
    z = p.z
    second = ["volatile_acidity", "residual_sugar", "total_sulfur_dioxide", "density",
              "type_num" if task == "regression" else "alcohol"]
    return {
        "set1": [z("citric_acid"), z("residual_sugar"), z("pH")],
        "set2": [z(c) for c in second],
        "set3": interaction_terms(z("fixed_acidity"), z("pH"), "fixed_acidity", "pH"),
        "set4": polynomial_terms(z("residual_sugar"), z("density"), "residual_sugar", "density"),
    }


def _linear_prediction(features: list[Column], fit: gram.LinearFit) -> Column:
    pred = F.lit(fit.intercept)
    for f, w in zip(features, fit.coef):
        pred = pred + f * F.lit(float(w))
    return pred


def _test_scores(p: Prepared, label: Column, prediction: Column) -> tuple[float, float]:
    row = p.test.agg(rmse(label, prediction).alias("rmse"), mae(label, prediction).alias("mae")).first()
    return row["rmse"], row["mae"]


def _terms_table(spark: SparkSession, rows: list[tuple[str, float]]) -> DataFrame:
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("value", T.DoubleType())])
    return spark.createDataFrame([(t, float(v) if v is not None else None) for t, v in rows], schema)


# --------------------------------------------------------- regression jobs


def _fold_moments(p: Prepared, features: list[Column]) -> list[tuple[int, gram.Moments, gram.Moments]]:
    by_fold = gram.moments_by_group(p.train, features, F.col("alcohol"), F.col("fold"))
    return gram.fold_pairs(by_fold)


def _all_train_moments(p: Prepared, features: list[Column]) -> gram.Moments:
    return gram.moments_by_group(p.train, features, F.col("alcohol"))[None]


def alcohol_feature_set_results(p: Prepared):
    return p.once("alcohol_feature_set_results", lambda: _alcohol_feature_set_results(p))


def _alcohol_feature_set_results(p: Prepared) -> list[dict]:
    out = []
    for name, feats in feature_sets(p, "regression").items():
        pairs = _fold_moments(p, feats)
        fits = [gram.ols(tr) for _, tr, _ in pairs]
        train_mse = np.mean([f.mse(tr) for f, (_, tr, _) in zip(fits, pairs)])
        cv_mse = np.mean([f.mse(va) for f, (_, _, va) in zip(fits, pairs)])
        out.append({"feature_set": name, "train_rmse": float(np.sqrt(train_mse)), "cv_rmse": float(np.sqrt(cv_mse)),
                    "features": feats})
    best = min(range(len(out)), key=lambda i: (out[i]["cv_rmse"], i))
    for i, r in enumerate(out):
        r["chosen"] = i == best
    return out


def wine_alcohol_feature_set_cv(spark: SparkSession, folder: str) -> DataFrame:
    """Four least-squares designs for alcohol compared by 5-fold cross-validated RMSE."""
    res = alcohol_feature_set_results(prepare(spark, folder, "regression"))
    return spark.createDataFrame(
        [(r["feature_set"], r["train_rmse"], r["cv_rmse"], r["chosen"]) for r in res],
        "feature_set string, train_rmse double, cv_rmse double, chosen boolean")


LASSO_FEATURES = ["fixed_acidity", "citric_acid", "density", "pH", "quality"]
RIDGE_FEATURES = ["volatile_acidity", "residual_sugar", "chlorides", "free_sulfur_dioxide", "sulphates"]
ENET_FEATURES = ["fixed_acidity", "citric_acid", "residual_sugar", "total_sulfur_dioxide", "type_num"]
RIDGE_ALPHAS = [0.1, 1.0, 10.0]
ENET_RATIOS = [0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.96, 0.98, 0.99, 1.0]


def _penalised_path(pairs, full: gram.Moments, l1_ratio: float, count: int):
    """Cross-validated MSE along a warm-started penalty path for one mixing ratio."""
    alphas = gram.alpha_path(gram.lasso_alpha_max(full, l1_ratio), count)
    cv = np.zeros(len(alphas))
    for _, tr, va in pairs:
        w = None
        for i, a in enumerate(alphas):
            fit = gram.elastic_net(tr, a * l1_ratio, a * (1 - l1_ratio), w0=w)
            w = fit.coef
            cv[i] += fit.mse(va) / len(pairs)
    return alphas, cv


def _refit_on_path(full: gram.Moments, alphas: np.ndarray, l1_ratio: float, upto: int) -> list[gram.LinearFit]:
    fits, w = [], None
    for a in alphas[: upto + 1]:
        fit = gram.elastic_net(full, a * l1_ratio, a * (1 - l1_ratio), w0=w)
        w = fit.coef
        fits.append(fit)
    return fits


def lasso_results(p: Prepared):
    return p.once("lasso_results", lambda: _lasso_results(p))


def _lasso_results(p: Prepared):
    feats = [p.z(c) for c in LASSO_FEATURES]
    pairs = _fold_moments(p, feats)
    full = _all_train_moments(p, feats)
    alphas, cv = _penalised_path(pairs, full, 1.0, 100)
    best = int(np.argmin(cv))
    fits = _refit_on_path(full, alphas, 1.0, len(alphas) - 1)
    return feats, alphas, cv, best, fits


def wine_alcohol_lasso(spark: SparkSession, folder: str) -> DataFrame:
    """Lasso of alcohol: penalty chosen by 5-fold CV over a 100-value path, refitted."""
    p = prepare(spark, folder, "regression")
    feats, alphas, cv, best, fits = lasso_results(p)
    fit = fits[best]
    test_rmse, _ = _test_scores(p, F.col("alcohol"), _linear_prediction(feats, fit))
    rows = [("intercept", fit.intercept)] + list(zip(LASSO_FEATURES, fit.coef))
    rows += [("alpha", alphas[best]), ("cv_mse", cv[best]), ("test_rmse", test_rmse)]
    return _terms_table(spark, rows)


def wine_alcohol_lasso_path(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated error and non-zero count at every penalty on the lasso path."""
    p = prepare(spark, folder, "regression")
    _, alphas, cv, _, fits = lasso_results(p)
    rows = [(i + 1, float(a), float(c), int(np.sum(np.abs(f.coef) > 0)))
            for i, (a, c, f) in enumerate(zip(alphas, cv, fits))]
    return spark.createDataFrame(rows, "step int, alpha double, mean_cv_mse double, nonzero int")


def ridge_results(p: Prepared):
    return p.once("ridge_results", lambda: _ridge_results(p))


def _ridge_results(p: Prepared):
    feats = [p.z(c) for c in RIDGE_FEATURES]
    pairs = _fold_moments(p, feats)
    cv = [float(np.mean([gram.ridge(tr, a).mse(va) for _, tr, va in pairs])) for a in RIDGE_ALPHAS]
    best = int(np.argmin(cv))
    fit = gram.ridge(_all_train_moments(p, feats), RIDGE_ALPHAS[best])
    return feats, best, cv, fit


def wine_alcohol_ridge(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge of alcohol with alpha from {0.1, 1, 10} by 5-fold CV, refitted."""
    p = prepare(spark, folder, "regression")
    feats, best, cv, fit = ridge_results(p)
    test_rmse, _ = _test_scores(p, F.col("alcohol"), _linear_prediction(feats, fit))
    rows = [("intercept", fit.intercept)] + list(zip(RIDGE_FEATURES, fit.coef))
    rows += [("alpha", RIDGE_ALPHAS[best]), ("cv_mse", cv[best]), ("test_rmse", test_rmse)]
    return _terms_table(spark, rows)


def enet_results(p: Prepared):
    return p.once("enet_results", lambda: _enet_results(p))


def _enet_results(p: Prepared):
    feats = [p.z(c) for c in ENET_FEATURES]
    pairs = _fold_moments(p, feats)
    full = _all_train_moments(p, feats)
    best = None
    for r in ENET_RATIOS:
        alphas, cv = _penalised_path(pairs, full, r, 50)
        i = int(np.argmin(cv))
        if best is None or cv[i] < best[2]:
            best = (r, alphas, cv[i], i)
    r, alphas, score, i = best
    fit = _refit_on_path(full, alphas, r, i)[-1]
    return feats, r, float(alphas[i]), float(score), fit


def wine_alcohol_elastic_net(spark: SparkSession, folder: str) -> DataFrame:
    """Elastic net of alcohol over 10 mixing ratios x 50 penalties by 5-fold CV, refitted."""
    p = prepare(spark, folder, "regression")
    feats, ratio, alpha, score, fit = enet_results(p)
    test_rmse, _ = _test_scores(p, F.col("alcohol"), _linear_prediction(feats, fit))
    rows = [("intercept", fit.intercept)] + list(zip(ENET_FEATURES, fit.coef))
    rows += [("alpha", alpha), ("l1_ratio", ratio), ("cv_mse", score), ("test_rmse", test_rmse)]
    return _terms_table(spark, rows)


TREE_FEATURES = ["citric_acid", "residual_sugar", "density", "pH", "quality"]
ALCOHOL_FOREST_FEATURES = ["fixed_acidity", "free_sulfur_dioxide", "pH", "quality", "type_num"]
COLOUR_FOREST_FEATURES = ["fixed_acidity", "free_sulfur_dioxide", "pH", "quality", "alcohol"]
TREE_DEPTHS = list(range(2, 15))
TREE_LEAVES = [2, 3, 5, 10, 50, 100]
FOREST_TREES = 250
FOREST_MAX_FEATURES = [1, 2]
FOREST_DEPTHS = [3, 5, 10]
FOREST_LEAVES = [5, 10, 50]


def _assembled(p: Prepared, names: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=[f"z_{n}" for n in names], outputCol="features").transform(p.table)


def tree_regression_results(p: Prepared):
    return p.once("tree_regression_results", lambda: _tree_regression_results(p))


def _depth_search(p: Prepared, est, label: str, task: str):
    """Depth x leaf-size grid from one deep tree per fold and leaf size; best refitted."""
    data = _assembled(p, TREE_FEATURES)
    train = data.filter(F.col("split") == "train")
    scores = depth_leaf_grid_cv(est, train, [p.z(n) for n in TREE_FEATURES], F.col(label), "fold",
                                TREE_DEPTHS, TREE_LEAVES, task)
    points = [(d, m) for d in TREE_DEPTHS for m in TREE_LEAVES]
    means = [float(np.mean(scores[pt])) for pt in points]
    best = pick_best(points, means, lambda pt: (pt[0], -pt[1]))
    d, m = points[best]
    model = est.copy({est.maxDepth: d, est.minInstancesPerNode: m}).fit(train)
    return points, means, best, model, data


def _tree_regression_results(p: Prepared):
    est = DecisionTreeRegressor(featuresCol="features", labelCol="alcohol", seed=SEED)
    return _depth_search(p, est, "alcohol", "regression")


def wine_alcohol_tree_search(spark: SparkSession, folder: str) -> DataFrame:
    """Regression tree for alcohol tuned on depth and leaf size by 5-fold CV."""
    points, means, best, _, _ = tree_regression_results(prepare(spark, folder, "regression"))
    return spark.createDataFrame([(d, m, s, i == best) for i, ((d, m), s) in enumerate(zip(points, means))],
                                 "max_depth int, min_leaf int, cv_mse double, best boolean")


def _forest_points():
    return [(k, d, m) for k in FOREST_MAX_FEATURES for d in FOREST_DEPTHS for m in FOREST_LEAVES]


def _simpler(pt):
    # Fewer features per split, shallower trees and larger leaves are simpler.
    k, d, m = pt
    return (d, k, -m)


def forest_regression_results(p: Prepared):
    return p.once("forest_regression_results", lambda: _forest_regression_results(p))


def _forest_search(p: Prepared, est, names: list[str], label: str, task: str):
    """Features-per-split x depth x leaf grid; one deep forest per fold, setting and leaf size."""
    spark = p.table.sparkSession
    data = _assembled(p, names)
    train = data.filter(F.col("split") == "train")
    scores = forest_depth_grid_cv(spark, est, train, [p.z(n) for n in names], F.col(label), "fold",
                                  FOREST_DEPTHS, FOREST_LEAVES, FOREST_MAX_FEATURES, task)
    points = _forest_points()
    means = [float(np.mean(scores[pt])) for pt in points]
    best = pick_best(points, means, _simpler)
    k, d, m = points[best]
    model = est.copy({est.featureSubsetStrategy: str(k), est.maxDepth: d, est.minInstancesPerNode: m}) \
        .fit(sized(train, train.count())).copy()  # a copy has no training summary, which holds the session
    return points, means, best, model, data


def _forest_regression_results(p: Prepared):
    est = RandomForestRegressor(featuresCol="features", labelCol="alcohol", numTrees=FOREST_TREES, seed=SEED,
                               cacheNodeIds=True)
    return _forest_search(p, est, ALCOHOL_FOREST_FEATURES, "alcohol", "regression")


def wine_alcohol_forest_search(spark: SparkSession, folder: str) -> DataFrame:
    """250-tree regression forest for alcohol tuned on features per split, depth and leaf size."""
    points, means, best, _, _ = forest_regression_results(prepare(spark, folder, "regression"))
    return spark.createDataFrame(
        [(k, d, m, s, i == best) for i, ((k, d, m), s) in enumerate(zip(points, means))],
        "max_features int, max_depth int, min_leaf int, cv_mse double, best boolean")


def wine_alcohol_model_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Every tuned alcohol model scored on the same held-out rows, ranked by RMSE."""
    p = prepare(spark, folder, "regression")
    label = F.col("alcohol")
    scores = []
    sets = alcohol_feature_set_results(p)
    chosen = next(r for r in sets if r["chosen"])
    ols_fit = gram.ols(_all_train_moments(p, chosen["features"]))
    scores.append(("least_squares", *_test_scores(p, label, _linear_prediction(chosen["features"], ols_fit))))
    feats, _, _, best, fits = lasso_results(p)
    scores.append(("lasso", *_test_scores(p, label, _linear_prediction(feats, fits[best]))))
    feats, _, _, fit = ridge_results(p)
    scores.append(("ridge", *_test_scores(p, label, _linear_prediction(feats, fit))))
    feats, _, _, _, fit = enet_results(p)
    scores.append(("elastic_net", *_test_scores(p, label, _linear_prediction(feats, fit))))
    for name, results in (("tree", tree_regression_results), ("forest", forest_regression_results)):
        _, _, _, model, data = results(p)
        pred = model.transform(data.filter(F.col("split") == "test"))
        row = pred.agg(rmse(label, F.col("prediction")).alias("r"), mae(label, F.col("prediction")).alias("m")).first()
        scores.append((name, row["r"], row["m"]))
    ranked = sorted(scores, key=lambda s: (s[1], s[0]))
    return spark.createDataFrame([(n, r, m, i + 1) for i, (n, r, m) in enumerate(ranked)],
                                 "model string, rmse double, mae double, rank int")


# ------------------------------------------------------------- colour jobs

LOGISTIC_CS = np.logspace(-4, 4, 250)
ENET_CS = np.logspace(-4, 4, 100)
LOGISTIC_RATIOS = [0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
LOGISTIC_LASSO_FEATURES = ["fixed_acidity", "citric_acid", "density", "pH", "quality"]
LOGISTIC_RIDGE_FEATURES = ["volatile_acidity", "residual_sugar", "chlorides", "free_sulfur_dioxide", "sulphates"]
LOGISTIC_ENET_FEATURES = ["fixed_acidity", "citric_acid", "residual_sugar", "total_sulfur_dioxide", "alcohol"]
COLOUR_LABEL = "type_num"


def _colour() -> Column:
    return F.col(COLOUR_LABEL)


def _logistic_grid(p: Prepared, feats: list[Column], penalties: list[tuple[float, float]]):
    """Fit each (l1, l2) on every fold and on all training rows in one batch.

    Returns per penalty: mean training and validation log-loss over folds and
    the all-rows coefficients.
    """
    specs = []
    for l1, l2 in penalties:
        specs += [LG.ModelSpec(f, l1, l2) for f in range(FOLDS)] + [LG.ModelSpec(LG.ALL_ROWS, l1, l2)]
    coefs = LG.fit_many(p.train, feats, _colour(), F.col("fold"), specs)
    train_ll, val_ll = LG.mean_log_loss(p.train, feats, _colour(), F.col("fold"), coefs, specs)
    k = FOLDS + 1
    out = []
    for i in range(len(penalties)):
        block = slice(i * k, i * k + FOLDS)
        out.append((float(np.mean(train_ll[block])), float(np.mean(val_ll[block])), coefs[i * k + FOLDS]))
    return out


def colour_feature_set_results(p: Prepared):
    return p.once("colour_feature_set_results", lambda: _colour_feature_set_results(p))


def _colour_feature_set_results(p: Prepared) -> list[dict]:
    out = []
    for name, feats in feature_sets(p, "colour").items():
        (tr, cv, coef), = _logistic_grid(p, feats, [(0.0, 0.0)])
        out.append({"feature_set": name, "train_logloss": tr, "cv_logloss": cv, "coef": coef, "features": feats})
    best = min(range(len(out)), key=lambda i: (out[i]["cv_logloss"], i))
    for i, r in enumerate(out):
        r["chosen"] = i == best
    return out


def wine_color_feature_set_cv(spark: SparkSession, folder: str) -> DataFrame:
    """Four unpenalised logistic designs for colour compared by 5-fold CV log-loss."""
    res = colour_feature_set_results(prepare(spark, folder, "colour"))
    return spark.createDataFrame(
        [(r["feature_set"], r["train_logloss"], r["cv_logloss"], r["chosen"]) for r in res],
        "feature_set string, train_logloss double, cv_logloss double, chosen boolean")


def _colour_test_scores(p: Prepared, prob: Column) -> tuple[float, float]:
    pred = F.when(prob > 0.5, F.lit(1)).otherwise(F.lit(0))
    row = p.test.agg(log_loss(_colour(), prob).alias("ll"), accuracy(_colour(), pred).alias("acc")).first()
    return row["ll"], row["acc"]


def _penalised_logistic(p: Prepared, names: list[str], cs: np.ndarray, ratios: list[float]):
    key = f"logistic_{'_'.join(names)}_{len(cs)}_{'_'.join(map(str, ratios))}"
    return p.once(key, lambda: _penalised_logistic_fit(p, names, cs, ratios))


def _penalised_logistic_fit(p: Prepared, names: list[str], cs: np.ndarray, ratios: list[float]):
    feats = [p.z(n) for n in names]
    points = [(c, r) for r in ratios for c in cs]
    res = _logistic_grid(p, feats, [(r / c, (1 - r) / c) for c, r in points])
    best = min(range(len(points)), key=lambda i: (res[i][1], i))
    return feats, points[best], res[best][1], res[best][2]


def _penalised_terms(spark, p, names, cs, ratios, with_ratio: bool) -> DataFrame:
    feats, (c, r), cv, coef = _penalised_logistic(p, names, cs, ratios)
    ll, acc = _colour_test_scores(p, LG.probability(feats, coef))
    rows = [("intercept", coef[0])] + list(zip(names, coef[1:])) + [("C", c)]
    if with_ratio:
        rows.append(("l1_ratio", r))
    rows += [("cv_logloss", cv), ("test_logloss", ll), ("test_accuracy", acc)]
    return _terms_table(spark, rows)


def wine_color_logistic_lasso(spark: SparkSession, folder: str) -> DataFrame:
    """L1 logistic model of colour, C from 250 values by 5-fold CV log-loss, refitted."""
    p = prepare(spark, folder, "colour")
    return _penalised_terms(spark, p, LOGISTIC_LASSO_FEATURES, LOGISTIC_CS, [1.0], False)


def wine_color_logistic_ridge(spark: SparkSession, folder: str) -> DataFrame:
    """L2 logistic model of colour, C from 250 values by 5-fold CV log-loss, refitted."""
    p = prepare(spark, folder, "colour")
    return _penalised_terms(spark, p, LOGISTIC_RIDGE_FEATURES, LOGISTIC_CS, [0.0], False)


def wine_color_logistic_elastic_net(spark: SparkSession, folder: str) -> DataFrame:
    """Elastic-net logistic model of colour over 100 Cs x 6 ratios by 5-fold CV log-loss."""
    p = prepare(spark, folder, "colour")
    return _penalised_terms(spark, p, LOGISTIC_ENET_FEATURES, ENET_CS, LOGISTIC_RATIOS, True)


def tree_colour_results(p: Prepared):
    return p.once("tree_colour_results", lambda: _tree_colour_results(p))


def _tree_colour_results(p: Prepared):
    est = DecisionTreeClassifier(featuresCol="features", labelCol="type_num", impurity="gini", seed=SEED)
    return _depth_search(p, est, "type_num", "classification")


def wine_color_tree_search(spark: SparkSession, folder: str) -> DataFrame:
    """Classification tree for colour tuned on depth and leaf size by 5-fold CV log-loss."""
    points, means, best, _, _ = tree_colour_results(prepare(spark, folder, "colour"))
    return spark.createDataFrame([(d, m, s, i == best) for i, ((d, m), s) in enumerate(zip(points, means))],
                                 "max_depth int, min_leaf int, cv_logloss double, best boolean")


def forest_colour_results(p: Prepared):
    return p.once("forest_colour_results", lambda: _forest_colour_results(p))


def _forest_colour_results(p: Prepared):
    est = RandomForestClassifier(featuresCol="features", labelCol="type_num", numTrees=FOREST_TREES, seed=SEED,
                                 cacheNodeIds=True)
    return _forest_search(p, est, COLOUR_FOREST_FEATURES, "type_num", "classification")


def wine_color_forest_search(spark: SparkSession, folder: str) -> DataFrame:
    """250-tree classification forest for colour tuned by 5-fold CV log-loss."""
    points, means, best, _, _ = forest_colour_results(prepare(spark, folder, "colour"))
    return spark.createDataFrame(
        [(k, d, m, s, i == best) for i, ((k, d, m), s) in enumerate(zip(points, means))],
        "max_features int, max_depth int, min_leaf int, cv_logloss double, best boolean")


def wine_color_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Class probabilities and predicted colour of every held-out wine (best plain logistic)."""
    p = prepare(spark, folder, "colour")
    chosen = next(r for r in colour_feature_set_results(p) if r["chosen"])
    prob = LG.probability(chosen["features"], chosen["coef"])
    return p.test.select(
        F.col("type_num").cast("int").alias("type_num"), (F.lit(1.0) - prob).alias("p_white"), prob.alias("p_red"),
        F.when(prob > 0.5, F.lit(1)).otherwise(F.lit(0)).alias("prediction"))


def wine_color_model_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Every tuned colour classifier scored on the same held-out rows, ranked by log-loss."""
    p = prepare(spark, folder, "colour")
    scores = []
    chosen = next(r for r in colour_feature_set_results(p) if r["chosen"])
    scores.append(("logistic", *_colour_test_scores(p, LG.probability(chosen["features"], chosen["coef"]))))
    for name, names, cs, ratios in (
        ("logistic_lasso", LOGISTIC_LASSO_FEATURES, LOGISTIC_CS, [1.0]),
        ("logistic_ridge", LOGISTIC_RIDGE_FEATURES, LOGISTIC_CS, [0.0]),
        ("logistic_elastic_net", LOGISTIC_ENET_FEATURES, ENET_CS, LOGISTIC_RATIOS),
    ):
        feats, _, _, coef = _penalised_logistic(p, names, cs, ratios)
        scores.append((name, *_colour_test_scores(p, LG.probability(feats, coef))))
    for name, results in (("tree", tree_colour_results), ("forest", forest_colour_results)):
        _, _, _, model, data = results(p)
        scored = model.transform(data.filter(F.col("split") == "test"))
        prob = positive_probability()
        pred = F.when(prob > 0.5, F.lit(1)).otherwise(F.lit(0))
        row = scored.agg(log_loss(_colour(), prob).alias("ll"), accuracy(_colour(), pred).alias("acc")).first()
        scores.append((name, row["ll"], row["acc"]))
    ranked = sorted(scores, key=lambda s: (s[1], s[0]))
    return spark.createDataFrame([(n, ll, a, i + 1) for i, (n, ll, a) in enumerate(ranked)],
                                 "model string, logloss double, accuracy double, rank int")


# ------------------------------------------------------- table-level jobs


def wine_combined(spark: SparkSession, folder: str) -> DataFrame:
    """Red and white samples stacked, with colour as text and as a 0/1 code."""
    return combined(spark, folder)


def wine_stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded 80/20 split of the combined wines with the same test share per colour."""
    return split_wines(spark, folder).select(*COMBINED_COLUMNS, "split")


def wine_standardized(spark: SparkSession, folder: str) -> DataFrame:
    """Features z-scored by training mean and population std, applied to all rows."""
    split = split_wines(spark, folder)
    inputs = [c for c in CHEMISTRY if c != "alcohol"] + ["quality"]
    scaler = _train_standardizer(split, inputs)
    return split.select("type_num", "split", "alcohol", *[scaler.column(c).alias(f"z_{c}") for c in inputs])


def wine_interaction_terms(spark: SparkSession, folder: str) -> DataFrame:
    """fixed_acidity, pH and their product for every combined row."""
    w = combined(spark, folder)
    return w.select(*interaction_terms(F.col("fixed_acidity"), F.col("pH"), "fixed_acidity", "pH"))


def wine_polynomial_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Degree-2 terms of residual_sugar and density in the order a, b, a^2, ab, b^2."""
    w = combined(spark, folder)
    return w.select(*polynomial_terms(F.col("residual_sugar"), F.col("density"), "residual_sugar", "density"))


# Reference SQL for the table-level wine jobs, for comparison in tests.
_COMBINED_SELECT = ", ".join(CHEMISTRY + ["quality"])
WINE_COMBINED_SQL = f"""
SELECT {_COMBINED_SELECT}, 'red' AS type, 1 AS type_num FROM red_wines
UNION ALL
SELECT {_COMBINED_SELECT}, 'white' AS type, 0 AS type_num FROM white_wines
"""
WINE_INTERACTION_TERMS_SQL = f"""
SELECT fixed_acidity, pH, fixed_acidity * pH AS fixed_acidity_pH FROM ({WINE_COMBINED_SQL})
"""
WINE_POLYNOMIAL_TERMS_SQL = f"""
SELECT residual_sugar, density, residual_sugar * residual_sugar AS residual_sugar_sq,
       residual_sugar * density AS residual_sugar_density, density * density AS density_sq
FROM ({WINE_COMBINED_SQL})
"""
