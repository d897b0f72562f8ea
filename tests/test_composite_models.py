"""Stacking, importances and the whole training run, on small grids.

The registered jobs search the full default grids; here the grids are cut to
one or two points so the mechanics (member tuning, out-of-fold stacking,
calibration, reports, bundle) run in minutes on the smallest tables.
"""

from __future__ import annotations

import math

import pytest
from cardiorisk.plans import models
from cardiorisk.sources import tables

SMALL = {
    "LOGISTIC_GRID": {"C": [1], "l1_ratio": [0]},
    "FOREST_GRID": {"n_estimators": [10], "max_depth": [3], "min_samples_split": [2], "min_samples_leaf": [1]},
    "NEWTON_BOOSTING_GRID": {"max_depth": [2], "learning_rate": [0.3], "n_estimators": [3, 5], "subsample": [1.0], "colsample_bytree": [1.0]},
    "KNN_GRID": {"n_neighbors": [5], "weights": ["uniform"], "metric": ["euclidean"]},
    "SVC_GRID": {"C": [1], "kernel": ["rbf"]},
    "NAIVE_BAYES_GRID": {"var_smoothing": [1e-9]},
    "GRADIENT_BOOSTING_GRID": {"n_estimators": [5], "learning_rate": [0.1], "max_depth": [2], "subsample": [1.0]},
    "ADABOOST_GRID": {"n_estimators": [3, 5], "learning_rate": [1.0]},
}


@pytest.fixture
def small_grids(monkeypatch):
    for name, grid in SMALL.items():
        monkeypatch.setattr(models, name, grid)


def test_stacking(spark, sf0001, small_grids):
    out, threshold = models.stacking_run(spark, sf0001)
    rows = out.collect()
    assert out.columns == ["id", "split", "label", "prob"]
    assert all(r["prob"] is None or 0.0 <= r["prob"] <= 1.0 for r in rows)
    assert {r["split"] for r in rows} == {"validation", "test"}
    assert 0.10 <= threshold["threshold"] <= 0.90


def test_feature_importance(spark, sf0001, small_grids):
    df = models.feature_importance(spark, sf0001)
    rows = df.collect()
    by = {}
    for r in rows:
        by.setdefault(r["model_name"], []).append(r)
    assert set(by) == {"RandomForest", "GradientBoosting", "XGBoost", "AdaBoost"}
    for name, rs in by.items():
        total = sum(r["importance"] for r in rs)
        assert all(r["importance"] >= 0 for r in rs)
        assert math.isclose(total, 1.0, rel_tol=1e-9)
        assert sorted(r["rank"] for r in rs) == list(range(1, len(rs) + 1))
