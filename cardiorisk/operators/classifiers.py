"""Fitters for the binary classifiers (see :mod:`cardiorisk.operators.tuning`).

Each fitter trains on rows ``(label, features array<double>)`` and returns a
scorer that adds ``prob`` (probability of label 1; null when any feature is
null).  Logistic regression is MLlib's.  Models of every kind that can be stored are in
:mod:`cardiorisk.operators.fitted`.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiorisk.operators.calibration import fit_logistic_newton
from cardiorisk.operators.naive_bayes import fit_gaussian_nb


def _complete(df: DataFrame) -> Column:
    return ~F.exists("features", lambda x: x.isNull())


def _vectorised(df: DataFrame, col: str = "features") -> DataFrame:
    """Add an MLlib vector of ``col``; rows with a null feature get zeros here
    (their scores are nulled by the scorer), so the conversion never sees a null."""
    c = F.col(col)
    safe = F.when(~F.exists(c, lambda x: x.isNull()), c).otherwise(F.array_repeat(F.lit(0.0), F.size(c)))
    return df.withColumn("__vec", array_to_vector(safe))


def mllib_scorer(model, positive_index: int = 1):
    def score(df: DataFrame) -> DataFrame:
        out = model.transform(_vectorised(df))
        out = out.withColumn("prob", F.when(_complete(df), vector_to_array("__prob")[positive_index]))
        return out.drop("__vec", "__raw", "__prob", "__pred")

    return score


def logistic_model(train: DataFrame, params: dict):
    """MLlib model of C times the summed log-loss plus an L2 (l1_ratio 0) or L1 (l1_ratio 1) weight penalty."""
    rows = train.where(_complete(train))
    n = rows.count()
    lr = LogisticRegression(
        featuresCol="__vec", labelCol="label", predictionCol="__pred", probabilityCol="__prob", rawPredictionCol="__raw",
        regParam=1.0 / (params["C"] * n), elasticNetParam=float(params["l1_ratio"]), standardization=False,
        maxIter=200, tol=1e-8,
    )
    return lr.fit(_vectorised(rows))


def logistic_fitter(train: DataFrame, params: dict):
    return mllib_scorer(logistic_model(train, params))


def naive_bayes_fitter(train: DataFrame, params: dict):
    dim = len(train.select("features").first()[0])
    model = fit_gaussian_nb(train.where(_complete(train)), dim, params.get("var_smoothing", 1e-9))

    def score(df: DataFrame) -> DataFrame:
        return df.withColumn("prob", model.prob(F.col("features"), dim))

    return score


def margin(w: list[float], b: float, features: Column) -> Column:
    """b + w . x as one zip-and-fold, so the expression depth does not grow with len(w)."""
    weights = F.array(*[F.lit(float(v)) for v in w])
    prods = F.zip_with(features, weights, lambda x, v: x * v)
    return F.aggregate(prods, F.lit(float(b)), lambda acc, v: acc + v)


def fit_sigmoid(margins: DataFrame) -> tuple[float, float]:
    """Slope and offset that map margins (label, m) to probabilities.

    Aims at Platt's smoothed labels, a little off 0 and 1, so that the fit settles
    even if the margins separate the labels.
    """
    count = {r["label"]: r["count"] for r in margins.groupBy("label").count().collect()}
    aim = F.when(F.col("label") == 1, F.lit((count.get(1, 0) + 1) / (count.get(1, 0) + 2))).otherwise(F.lit(1 / (count.get(0, 0) + 2)))
    slope, offset = fit_logistic_newton(margins, [F.col("m"), F.lit(1.0)], aim, [0.0, 0.0])
    return float(slope), float(offset)


# ------------------------------------------------------------------ kernel approximation
def rff_map(dim: int, n_components: int, gamma: float, seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    W = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(n_components, dim))
    b = rng.uniform(0.0, 2.0 * math.pi, size=n_components)
    return W, b


def rff_features(W: np.ndarray, b: np.ndarray, features: Column | None = None) -> Column:
    """sqrt(2/D) cos(W x + b), so that E[z(x).z(y)] = exp(-gamma |x - y|^2).

    Spark has no matrix-product expression, so the map is one NumPy product
    per Arrow batch in a pandas UDF; rows with a null feature map to null.
    """
    from pyspark.sql import types as T

    scale = math.sqrt(2.0 / W.shape[0])
    Wt = W.T.copy()

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def rff(xs: pd.Series) -> pd.Series:
        out = []
        ok = [v is not None and not any(e is None or (isinstance(e, float) and math.isnan(e)) for e in v) for v in xs]
        if any(ok):
            X = np.vstack([np.asarray(v, dtype=float) for v, good in zip(xs, ok) if good])
            Z = scale * np.cos(X @ Wt + b)
            it = iter(Z)
            out = [next(it).tolist() if good else None for good in ok]
        else:
            out = [None] * len(xs)
        return pd.Series(out)

    return rff(F.col("features") if features is None else features)


# ------------------------------------------------------------------ nearest neighbours
def vote(nn: DataFrame, k: int, weights: str) -> DataFrame:
    """Share of label 1 among the k nearest, uniform or inverse-distance; zero
    distances take all the weight."""
    top = nn.where(F.col("nn_rank") <= k)
    zero = F.col("dist") == 0
    w = F.lit(1.0) if weights == "uniform" else F.when(zero, F.lit(0.0)).otherwise(F.lit(1.0) / F.col("dist"))
    agg = top.groupBy("qid").agg(
        F.sum(w * F.col("nlabel")).alias("wy"), F.sum(w).alias("ws"),
        F.sum(F.when(zero, F.col("nlabel").cast("double"))).alias("zy"), F.count_if(zero).alias("zn"),
    )
    if weights == "uniform":
        prob = F.col("wy") / F.col("ws")
    else:
        prob = F.when(F.col("zn") > 0, F.col("zy") / F.col("zn")).otherwise(F.col("wy") / F.col("ws"))
    return agg.select("qid", prob.alias("prob"))
