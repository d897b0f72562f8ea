"""Model fitters against NumPy references on small made-up data."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardiorisk.operators import classifiers as clf
from cardiorisk.operators import fitted
from cardiorisk.operators import metrics as mx
from cardiorisk.operators.naive_bayes import fit_gaussian_nb
from cardiorisk.operators.neighbors import Blocks, distances, exact_knn, near_knn

DIM = 4


@pytest.fixture(scope="module")
def toy(spark):
    # Made-up labelled points with a planted linear signal, plus one row with a null feature.
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, DIM))
    logit = 1.5 * x[:, 0] - 1.0 * x[:, 1] + 0.5 * x[:, 2]
    y = (rng.uniform(size=400) < 1 / (1 + np.exp(-logit))).astype(int)
    rows = [(i, int(y[i]), [float(v) for v in x[i]]) for i in range(400)]
    rows.append((999, 1, [None, 0.0, 0.0, 0.0]))
    df = spark.createDataFrame(rows, "id long, label int, features array<double>").withColumn("rk", F.col("id").cast("string"))
    return df.cache(), x, y


def test_logistic_l2_matches_numpy_newton(toy):
    df, x, y = toy
    C = 1.0
    scorer = clf.logistic_fitter(df, {"C": C, "l1_ratio": 0})
    X = np.hstack([x, np.ones((len(x), 1))])
    beta = np.zeros(DIM + 1)
    pen = np.array([1.0 / C] * DIM + [0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-X @ beta))
        g = X.T @ (p - y) + pen * beta
        H = X.T @ (X * (p * (1 - p))[:, None]) + np.diag(pen)
        beta -= np.linalg.solve(H, g)
    got = {r["id"]: r["prob"] for r in scorer(df).select("id", "prob").collect()}
    want = 1 / (1 + np.exp(-X @ beta))
    assert max(abs(got[i] - want[i]) for i in range(len(x))) < 1e-5
    assert got[999] is None


def test_naive_bayes_matches_numpy(toy):
    df, x, y = toy
    model = fit_gaussian_nb(df.where(F.col("id") != 999), DIM, 1e-9)
    eps = 1e-9 * x.var(axis=0).max()
    ll = {}
    for c in (0, 1):
        xc = x[y == c]
        m, v = xc.mean(axis=0), xc.var(axis=0) + eps
        ll[c] = math.log(len(xc) / len(x)) - 0.5 * (np.log(2 * np.pi * v) + (x - m) ** 2 / v).sum(axis=1)
    want = 1 / (1 + np.exp(ll[0] - ll[1]))
    got = {r["id"]: r["prob"] for r in df.select("id", model.prob(F.col("features"), DIM).alias("prob")).collect()}
    assert max(abs(got[i] - want[i]) for i in range(len(x))) < 1e-9
    assert got[999] is None


@pytest.mark.parametrize("few", [0, 1000])
def test_exact_knn_matches_brute_force(spark, toy, few):
    df, x, y = toy
    ok = df.where(F.col("id") != 999)
    q = ok.where(F.col("id") < 60).select(F.col("id").alias("qid"), "features")
    r = ok.select(F.col("id").alias("rid"), "features")
    for metric in ("euclidean", "manhattan"):
        got = exact_knn(q, r, 5, DIM, metric=metric, exclude_self=True, cell_rows=20, few=few).collect()
        by = {}
        for row in got:
            by.setdefault(row["qid"], []).append(row["dist"])
        for i in range(60):
            d = np.abs(x - x[i]).sum(axis=1) if metric == "manhattan" else np.sqrt(((x - x[i]) ** 2).sum(axis=1))
            d[i] = np.inf
            assert np.allclose(sorted(by[i]), np.sort(d)[:5])


def test_near_knn_mostly_agrees(spark, toy):
    df, x, _ = toy
    ok = df.where(F.col("id") != 999)
    q = ok.where(F.col("id") < 100).select(F.col("id").alias("qid"), "features")
    r = ok.where(F.col("id") >= 100).select(F.col("id").alias("rid"), "features")
    got = near_knn(q, r, 5, DIM, cell_rows=20, visit=8).collect()
    found = {}
    for row in got:
        found.setdefault(row["qid"], set()).add(row["rid"])
    hits = 0
    for i in range(100):
        d = np.sqrt(((x[100:] - x[i]) ** 2).sum(axis=1))
        true = set((np.argsort(d)[:5] + 100).tolist())
        hits += len(true & found.get(i, set()))
    assert hits / 500 >= 0.8


def _auc(df):
    return mx.roc_auc(df.withColumn("g", F.lit(1)), ["g"]).first()["auc"]


def test_svm_probabilities_rise_with_margin(spark, toy):
    df, _, _ = toy
    model = fitted.fit_model("SVC", {"C": 1.0, "kernel": "linear"}, df)
    assert model.slope > 0
    out = df.withColumn("prob", model.column(spark, F.col("features"))).where(F.col("prob").isNotNull()).select("label", "prob", "features")
    rows = out.collect()
    assert all(0 <= r["prob"] <= 1 for r in rows)
    assert _auc(out) > 0.75


def test_random_fourier_features_approximate_the_kernel(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(6, DIM))
    gamma = 0.3
    W, b = clf.rff_map(DIM, 4000, gamma, seed=1)
    df = spark.createDataFrame([(i, [float(v) for v in x[i]]) for i in range(6)], "i int, features array<double>")
    z = {r["i"]: np.array(r["z"]) for r in df.select("i", clf.rff_features(W, b).alias("z")).collect()}
    for i in range(6):
        for j in range(6):
            exact = math.exp(-gamma * float(((x[i] - x[j]) ** 2).sum()))
            assert abs(float(z[i] @ z[j]) - exact) < 0.06


@pytest.mark.parametrize("metric", ["euclidean", "manhattan"])
def test_blocks_find_the_nearest_rows_and_skip_the_rest(metric, monkeypatch):
    rng = np.random.default_rng(5)
    rows = np.round(rng.normal(size=(4000, 3)), 1)  # rounded, so that distances repeat
    blocks, asked, compared = Blocks(rows), rows[:50] + 0.03, []
    take = np.take
    monkeypatch.setattr(np, "take", lambda a, own, **how: compared.append(len(own)) or take(a, own, **how))
    near, far = blocks.search(asked, 7, metric)
    every = distances(asked, rows, metric)
    want = np.argsort(every, axis=1, kind="stable")[:, :7]
    assert np.array_equal(near, want) and np.array_equal(far, np.take_along_axis(every, want, axis=1))
    assert sum(compared) < 0.3 * len(asked) * len(blocks.ids)


def test_near_queries_share_the_work_and_stay_exact(monkeypatch):
    rng = np.random.default_rng(8)
    rows = np.round(rng.normal(size=(3000, 9)), 1) + np.eye(9)[1] * 1e6  # far from 0, where squares are coarse
    rows[:400] = rows[0]  # many copies
    blocks, asked, taken = Blocks(rows), rows[:1000], []
    take = np.take
    monkeypatch.setattr(np, "take", lambda a, own, **how: taken.append(len(own)) or take(a, own, **how))
    near, far = blocks.search(asked, 6, "euclidean")
    every = distances(asked, rows, "euclidean")
    want = np.argsort(every, axis=1, kind="stable")[:, :6]
    assert np.array_equal(near, want) and np.array_equal(far, np.take_along_axis(every, want, axis=1))
    assert len(taken) < len(asked) / 10
