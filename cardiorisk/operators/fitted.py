"""Fitted classifiers of any kind behind one interface: a probability as a column, and a place to be stored.

``column`` turns an array of prepared features into the probability of label 1,
null where a feature is null.  It is a projection for every kind, so any model
scores a batch or a stream without a shuffle.  What executors receive for it grows
with the model, whose labelled rows are bounded, never with the rows scored.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiorisk.operators import classifiers as clf
from cardiorisk.operators import ensembles
from cardiorisk.operators.naive_bayes import GaussianNB, fit_gaussian_nb
from cardiorisk.operators.neighbors import Blocks
from cardiorisk.operators.trees import TREES, Ensemble

#: How :func:`cardiorisk.operators.ensembles.search` tunes each model.
KINDS = {"LogisticRegression": "linear", "SVC": "linear", "NaiveBayes": "bayes", "KNN": "neighbours"}
ENSEMBLES = {"RandomForest": "forest", "XGBoost": "newton", "GradientBoosting": "gradient", "AdaBoost": "adaboost"}


def complete(features: Column) -> Column:
    return ~F.exists(features, lambda x: x.isNull())


def sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


@dataclass
class Linear:
    """sigmoid(slope * (intercept + weights . x) + offset); with ``kernel`` (components, gamma, seed, dim), x is first mapped to random Fourier features."""

    weights: list[float]
    intercept: float
    slope: float = 1.0
    offset: float = 0.0
    kernel: dict | None = None

    def column(self, spark: SparkSession, features: Column) -> Column:
        x = features
        if self.kernel:
            k = self.kernel
            x = clf.rff_features(*clf.rff_map(k["dim"], k["components"], k["gamma"], k["seed"]), features)
        margin = clf.margin(self.weights, self.intercept, x)
        return F.when(complete(features), sigmoid(F.lit(self.slope) * margin + F.lit(self.offset)))


@dataclass
class Bayes:
    model: GaussianNB

    def column(self, spark: SparkSession, features: Column) -> Column:
        return F.when(complete(features), self.model.prob(features, len(next(iter(self.model.means.values())))))


@dataclass
class Trees:
    ensemble: Ensemble

    def column(self, spark: SparkSession, features: Column) -> Column:
        return self.ensemble.column(spark, features)


@dataclass
class Neighbours:
    """A vote of the nearest labelled rows; see :func:`cardiorisk.operators.ensembles.neighbour_votes`."""

    rows: np.ndarray
    label: np.ndarray
    n_neighbors: int
    weights: str
    metric: str

    @cached_property
    def blocks(self) -> Blocks:
        return Blocks(self.rows)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return ensembles.neighbour_votes(self.blocks, self.label, x, self.metric, [(self.n_neighbors, self.weights)])[:, 0]

    def column(self, spark: SparkSession, features: Column) -> Column:
        shared = spark.sparkContext.broadcast(self)

        @F.pandas_udf("double")
        def probability(rows: pd.Series) -> pd.Series:
            if not len(rows):
                return pd.Series([], dtype=float)
            x = np.array([list(r) for r in rows], dtype=float)
            return pd.Series(shared.value.probability(np.nan_to_num(x))).mask(np.isnan(x).any(axis=1))

        return probability(features)


@dataclass
class Stack:
    """A logistic model on the probabilities of its members."""

    members: list = field(default_factory=list)
    weights: list[float] = field(default_factory=list)
    intercept: float = 0.0

    def column(self, spark: SparkSession, features: Column) -> Column:
        score = F.lit(self.intercept)
        for member, weight in zip(self.members, self.weights, strict=True):
            score = score + F.lit(weight) * member.column(spark, features)
        return sigmoid(score)


# ------------------------------------------------------------------ fitting
def fit_model(name: str, params: dict, rows: DataFrame, seed: int = 42):
    """The model ``name`` at one setting, fitted on (label, features); a column ``person`` keeps its rows in one fold."""
    rows = rows.select("label", "features", *({"person"} & set(rows.columns))).where(complete(F.col("features")))
    if name in ENSEMBLES:
        return Trees(ensembles.fit(rows, ENSEMBLES[name], params, seed))
    if name == "LogisticRegression":
        model = clf.logistic_model(rows, params)
        return Linear([float(w) for w in model.coefficients], float(model.intercept))
    if name == "NaiveBayes":
        return Bayes(fit_gaussian_nb(rows, len(rows.first()["features"]), params.get("var_smoothing", 1e-9)))
    if name == "KNN":
        x, label, _ = ensembles.labelled_values(rows, seed=seed)
        return Neighbours(x, label, int(params["n_neighbors"]), params.get("weights", "uniform"), params.get("metric", "euclidean"))
    if name == "SVC":
        weights, intercept, held_out, kernel = ensembles.fit_svm(rows, params, seed=seed)
        return Linear(weights, intercept, *clf.fit_sigmoid(held_out), kernel)
    raise LookupError(f"no model is called {name}")


# ------------------------------------------------------------------ storage
def save_model(spark: SparkSession, model, path: str) -> None:
    """Write a fitted model to ``path``, where nothing may be yet: one line of JSON, and a table for trees and neighbours."""
    told: dict = {"kind": type(model).__name__}
    if isinstance(model, Linear):
        told |= asdict(model)
    elif isinstance(model, Bayes):
        told |= asdict(model.model)
    elif isinstance(model, Trees):
        told |= {"base": model.ensemble.base, "link": model.ensemble.link}
        trees = model.ensemble.trees
        spark.createDataFrame(trees if len(trees) else [], TREES).coalesce(1).write.parquet(f"{path}/rows")
    elif isinstance(model, Neighbours):
        told |= {k: getattr(model, k) for k in ("n_neighbors", "weights", "metric")}
        rows = [(i, int(y), x.tolist()) for i, (x, y) in enumerate(zip(model.rows, model.label, strict=True))]
        spark.createDataFrame(rows, "at long, label int, features array<double>").coalesce(1).write.parquet(f"{path}/rows")
    else:
        told |= {"weights": model.weights, "intercept": model.intercept}
        for i, member in enumerate(model.members):
            save_model(spark, member, f"{path}/member={i}")
    spark.createDataFrame([(json.dumps(told),)], "value string").coalesce(1).write.text(f"{path}/model")


def load_model(spark: SparkSession, path: str):
    """A model written by :func:`save_model`; a missing path is an error."""
    told = json.loads(spark.read.text(f"{path}/model").first()["value"])
    kind = told.pop("kind")
    if kind == "Linear":
        return Linear(**told)
    if kind == "Bayes":
        by_class = {k: {int(c): v for c, v in told[k].items()} for k in ("log_priors", "means", "variances")}
        return Bayes(GaussianNB(told["classes"], **by_class))
    if kind == "Trees":
        return Trees(Ensemble(spark.read.parquet(f"{path}/rows").toPandas(), told["base"], told["link"]))
    if kind == "Neighbours":
        rows = spark.read.parquet(f"{path}/rows").toPandas().sort_values("at")
        return Neighbours(np.array([list(x) for x in rows["features"]]), rows["label"].to_numpy(), **told)
    return Stack([load_model(spark, f"{path}/member={i}") for i in range(len(told["weights"]))], **told)


def stored(spark: SparkSession, path: str) -> bool:
    """Whether :func:`save_model` has finished at ``path``: it writes the model's line last."""
    try:
        return spark.read.text(f"{path}/model").first() is not None
    except AnalysisException:
        return False
