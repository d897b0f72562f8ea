"""Held-out score evaluation jobs against SQL, plus edge cases and laws."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardiorisk.operators import metrics as mx
from cardiorisk.plans import evaluation as ev
from tests.conftest import assert_same_rows

CASES = [
    "optimal_threshold", "confusion_matrix", "binary_metrics", "roc_auc", "classification_report",
    "diagnostic_rates", "roc_curve", "model_comparison_report", "metrics_long", "train_test_metrics",
    "calibration_curve", "score_histogram", "net_benefit", "select_top_models", "check_no_leakage",
    "sink_report_csv", "calibration_by_decile",
]


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, sf001, name):
    df = getattr(ev, name)(spark, sf001)
    assert_same_rows(df, sf001, getattr(ev, name.upper() + "_SQL"))


def _scores(spark, rows):
    return spark.createDataFrame(rows, "model_name string, split string, id bigint, label int, prob double")


def test_auc_edge_cases(spark):
    same = _scores(spark, [("m", "test", i, i % 2, 0.3) for i in range(6)])
    assert mx.roc_auc(same, ["model_name"]).first()["auc"] == 0.5
    rows = [("m", "test", i, int(i % 3 == 0), (i * 37 % 101) / 101) for i in range(300)]
    df = _scores(spark, rows)
    auc = mx.roc_auc(df, ["model_name"]).first()["auc"]
    pos = [p for (_, _, _, y, p) in rows if y == 1]
    neg = [p for (_, _, _, y, p) in rows if y == 0]
    brute = sum((1.0 if a > b else 0.5 if a == b else 0.0) for a in pos for b in neg) / (len(pos) * len(neg))
    assert math.isclose(auc, brute, rel_tol=1e-12)
    rev = df.withColumn("prob", 1 - F.col("prob"))
    assert math.isclose(mx.roc_auc(rev, ["model_name"]).first()["auc"], 1 - brute, rel_tol=1e-12)
    one_class = _scores(spark, [("m", "test", 1, 1, 0.2)])
    assert mx.roc_auc(one_class, ["model_name"]).first()["auc"] is None
    # Independent of partitioning.
    assert math.isclose(mx.roc_auc(df.repartition(7), ["model_name"]).first()["auc"], brute, rel_tol=1e-12)


def test_threshold_fallback_and_zero_denominators(spark):
    # No threshold reaches precision 0.20: all predicted positives are negatives.
    rows = [("m", "validation", i, 0, 0.95) for i in range(10)] + [("m", "validation", 99, 1, 0.05)]
    t = mx.choose_thresholds(_scores(spark, rows)).first()
    assert t["threshold"] == 0.10 and t["feasible"] is False
    c = mx.confusion_at(_scores(spark, [("m", "test", 1, 1, 0.01)]), spark.createDataFrame([("m", 0.5)], "model_name string, threshold double"), ["model_name"])
    r = mx.rate_columns()
    row = c.select(r["precision"].alias("p"), r["f1"].alias("f1")).first()
    assert row["p"] == 0.0 and row["f1"] == 0.0


def test_net_benefit_golden(spark):
    # 678 rows with 102 positives, all flagged at t = 0.01.
    rows = [("m", "test", i, int(i < 102), 0.5) for i in range(678)]
    nb = mx.net_benefit(_scores(spark, rows), ["model_name"]).where(F.col("threshold") == 0.01).first()
    assert math.isclose(nb["net_benefit"], 102 / 678 - 576 / 678 * 0.01 / 0.99, abs_tol=1e-12)
    assert round(nb["net_benefit"], 6) == 0.141861


def test_grid_index_exact(spark):
    vals = [0.1, 0.29, 0.3, 0.57, 0.58, 0.9, 0.0999999, 1.0, 0.0]
    df = spark.createDataFrame([(v,) for v in vals], "prob double")
    got = [r[0] for r in df.select(mx.grid_index(F.col("prob"), 10, 90)).collect()]
    want = [max([i for i in range(10, 91) if v >= i / 100] or [9]) for v in vals]
    assert got == want


def test_platt_matches_numpy_newton(spark, sf001):
    out = ev.platt_calibration(spark, sf001)
    a, b = out.select("platt_a", "platt_b").first()
    val = ev.scores(spark, sf001).where("model_name = 'LogisticRegression' AND split = 'validation'").select("prob", "label").toPandas()
    x, y = val["prob"].to_numpy(), val["label"].to_numpy()

    def loss(a_, b_):
        z = a_ * x + b_
        return float(np.sum(np.logaddexp(0, z) - y * z) + a_ * a_ / 2)

    base = loss(a, b)
    for da, db in [(1e-4, 0), (-1e-4, 0), (0, 1e-4), (0, -1e-4)]:
        assert loss(a + da, b + db) >= base - 1e-9
    rows = out.orderBy("prob").select("prob", "calibrated_prob").collect()
    if a > 0:
        assert all(r1[1] <= r2[1] + 1e-15 for r1, r2 in zip(rows, rows[1:]))
