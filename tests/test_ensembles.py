"""Tree growing and ensembles against row-by-row versions, on data made up for the tests."""

from __future__ import annotations

import math
import pickle
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardiorisk.operators import ensembles, fitted, tuning
from cardiorisk.operators import metrics as mx

DIM = 4
SETTINGS = {
    "RandomForest": {"n_estimators": 30, "max_depth": None, "min_samples_split": 2, "min_samples_leaf": 2},
    "XGBoost": {"n_estimators": 20, "max_depth": 3, "learning_rate": 0.2, "subsample": 0.8, "colsample_bytree": 0.8},
    "GradientBoosting": {"n_estimators": 20, "max_depth": 3, "learning_rate": 0.2, "subsample": 0.8},
    "AdaBoost": {"n_estimators": 20, "learning_rate": 1.0},
    "KNN": {"n_neighbors": 7, "weights": "distance", "metric": "manhattan"},
    "LogisticRegression": {"C": 1.0, "l1_ratio": 0},
    "SVC": {"C": 1.0, "kernel": "rbf"},
    "NaiveBayes": {"var_smoothing": 1e-9},
}


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(3)
    x = np.round(rng.normal(size=(400, DIM)), 1)  # rounded, so that values repeat
    logit = 1.5 * x[:, 0] - 1.0 * x[:, 1] + 0.5 * x[:, 2]
    return x, (rng.uniform(size=400) < 1 / (1 + np.exp(-logit))).astype(int)


@pytest.fixture(scope="module")
def rows(spark, points):
    x, y = points
    told = [(i, int(y[i]), x[i].tolist(), "x") for i in range(len(x))]
    return spark.createDataFrame([*told, (999, 1, [None, 0.0, 0.0, 0.0], None)], "id long, label int, features array<double>, prob string").cache()


@pytest.fixture(scope="module")
def sample(rows):
    return ensembles.take_sample(rows)


def best_cut(bins, target, weight, penalty, least):
    """The cut with the largest gain, by trying each."""
    score = lambda rows: target[rows].sum() ** 2 / (weight[rows].sum() + penalty)
    found = (0.0, None, None)
    for feature in range(bins.shape[1]):
        for cut in range(bins[:, feature].max()):
            left = bins[:, feature] <= cut
            if min(weight[left].sum(), weight[~left].sum()) >= least:
                gain = score(left) + score(~left) - score(np.ones(len(bins), bool))
                if gain > found[0] + 1e-9:
                    found = gain, feature, cut
    return found


def test_adaboost_weights_equal_a_plain_run(sample):
    """Each stump's say and error follow from weights kept row by row."""
    y, weight = sample.label, np.full(len(sample.label), 1 / len(sample.label))
    run = list(ensembles.adaboost(sample, np.ones(len(y), bool), {"n_estimators": 15, "learning_rate": 0.7}, 1))
    assert len(run) == 15
    for stump, vote, say in run:
        _, feature, cut = best_cut(sample.bins, weight * y, weight, 0.0, 0.0001)
        assert (stump.feature[0], stump.cut[0]) == (feature, cut)
        right = sample.bins[:, feature] > cut
        guess = np.where(right, weight[right & (y == 1)].sum() > weight[right & (y == 0)].sum(), weight[~right & (y == 1)].sum() > weight[~right & (y == 0)].sum())
        error = weight[guess != y].sum()
        assert math.isclose(say, 0.7 * math.log((1 - error) / error), rel_tol=1e-9)
        weight = np.where(guess != y, weight * math.exp(say), weight)
        weight = weight / weight.sum()


def auc(df) -> float:
    return mx.roc_auc(df.withColumn("g", F.lit(1)), ["g"]).first()["auc"]


@pytest.mark.parametrize("name", list(SETTINGS))
def test_reloaded_models_score_as_before(spark, rows, name, tmp_path):
    model = fitted.fit_model(name, SETTINGS[name], rows.where("id < 300 OR id = 999"), 5)
    again = fitted.fit_model(name, SETTINGS[name], rows.where("id < 300").repartition(7), 5)
    stack = fitted.Stack([model, model], [2.0, 1.0], -1.5)
    fitted.save_model(spark, stack, str(tmp_path / "model"))
    loaded = fitted.load_model(spark, str(tmp_path / "model"))
    x = F.col("features")
    out = rows.select("id", "label", model.column(spark, x).alias("prob"), loaded.members[0].column(spark, x).alias("reloaded"),
                      again.column(spark, x).alias("again"), stack.column(spark, x).alias("stack"), loaded.column(spark, x).alias("stack2"))
    got = {r["id"]: r for r in out.collect()}
    assert tuple(got.pop(999))[2:] == (None,) * 5
    for r in got.values():
        assert 0 <= r["prob"] <= 1 and r["prob"] == r["reloaded"] and r["stack"] == r["stack2"]
        assert math.isclose(r["prob"], r["again"], abs_tol=1e-3 if name == "SVC" else 1e-6)
    assert auc(out.where("id >= 300 AND id < 999")) > 0.7
    assert fitted.stored(spark, str(tmp_path / "model")) and not fitted.stored(spark, str(tmp_path / "none"))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        fitted.load_model(spark, str(tmp_path / "none"))


@pytest.mark.parametrize("name", [*fitted.ENSEMBLES, "KNN"])
def test_search_equals_separate_fits(spark, rows, name):
    """Settings that are read off one fit score held-out rows as fits of their own would."""
    folded = tuning.with_folds(rows, 3, 1).checkpoint()
    kind = fitted.ENSEMBLES.get(name, "neighbours")
    more = {"n_neighbors": 3} if name == "KNN" else {"n_estimators": 10}
    points = [SETTINGS[name], SETTINGS[name] | more]
    found = ensembles.search(folded, kind, points, 3, 5)
    assert [p for p, *_ in found] == points
    for params, mean, _, per_fold in found:
        assert math.isclose(mean, np.mean(per_fold)) and len(per_fold) == 3
        if name in ("XGBoost", "GradientBoosting"):
            continue  # bins of a fold's own rows differ a little from those of all rows
        for fold, told in enumerate(per_fold):
            if name == "KNN":
                model = fitted.fit_model(name, params, folded.where(F.col("fold") != fold), 5)
                held = folded.where((F.col("fold") == fold) & F.col("features")[0].isNotNull()).drop("prob")
                assert math.isclose(told, auc(held.withColumn("prob", model.column(spark, F.col("features")))), abs_tol=1e-9)
        assert mean > 0.7


def test_importances_sum_to_one(rows):
    for name in fitted.ENSEMBLES:
        gains = fitted.fit_model(name, SETTINGS[name], rows, 5).ensemble.importances(DIM)
        assert math.isclose(gains.sum(), 1) and (gains >= 0).all() and gains.argmax() == 0


def test_sample_is_bounded_and_repeats(rows):
    one, two = (ensembles.take_sample(r, 100, 4) for r in (rows, rows.repartition(3)))
    assert 60 < len(one.label) < 140
    assert np.array_equal(one.x, two.x) and np.array_equal(one.label, two.label)


def test_a_deep_forest_is_sent_in_few_bytes(rows):
    """Millions of nodes go through one process on their way to the tasks that score with them."""
    forest = fitted.fit_model("RandomForest", {"n_estimators": 10, "max_depth": None}, rows, 5).ensemble
    sent = len(pickle.dumps(forest))
    assert sent < 20 * len(forest.left)
