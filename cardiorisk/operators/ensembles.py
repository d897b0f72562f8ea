"""Grid search of all classifiers, and the fit of forests, AdaBoost and gradient boosters.

A booster adds one small tree after another, and a search wants hundreds of
boosters.  Spreading the rows of each tree over tasks would cost a Spark job per
tree level, hundreds of thousands for a full grid.  So these models are fitted on
a bounded sample of labelled rows (``FITTING_ROWS``), which every task holds as one
byte per value, and the fits themselves are dealt to the tasks.  Smaller settings
are read off larger ones: 100 rounds are the first 100 of 300, and a limited tree
is the unlimited one cut off.  Scores of held-out rows return to Spark, which
computes the AUC of all fits at once.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiorisk.operators import metrics as mx
from cardiorisk.operators.classifiers import rff_map
from cardiorisk.operators.linear import fit_linear, fourier
from cardiorisk.operators.neighbors import Blocks
from cardiorisk.operators.splits import uniform01
from cardiorisk.operators.trees import BINS, TREES, Ensemble, Tree, cut_values, grow, leaves, packed
from cardiorisk.operators.tuning import with_folds

FITTING_ROWS = 50_000  # labelled rows that one model is fitted on, at most
PART = 25  # trees of a forest that one task grows
NEWTON_PENALTY = 1.0
LEAST_HESSIAN = 1.0  # a booster's leaf must have this much second derivative


@dataclass
class Sample:
    """Labelled rows in an order that depends on their values alone, so that seeded draws repeat."""

    x: np.ndarray
    bins: np.ndarray
    label: np.ndarray
    fold: np.ndarray
    edges: list[np.ndarray]


def labelled_values(rows: DataFrame, limit: int = FITTING_ROWS, seed: int = 42) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, labels and folds (-1 if there are none) of complete rows; a hash of their values decides which, if there are more than ``limit``."""
    fold = F.col("fold") if "fold" in rows.columns else F.lit(-1)
    whole = rows.where(~F.exists("features", lambda x: x.isNull())).select(F.col("label").cast("int"), fold.cast("int").alias("fold"), "features")
    n = whole.count()
    if not n:
        raise ValueError("there are no complete labelled rows to fit a model on")
    if n > limit:
        whole = whole.where(uniform01(seed, "features", "label") < limit / n)
    table = whole.toArrow().combine_chunks()
    x = np.stack(table.column("features").to_numpy())
    label, folds = table.column("label").to_numpy(), table.column("fold").to_numpy()
    order = np.lexsort([folds, label, *x.T])
    return x[order], label[order], folds[order]


def take_sample(rows: DataFrame, limit: int = FITTING_ROWS, seed: int = 42) -> Sample:
    """A bounded sample of (label, features, and fold, if there are any), with features as quantile bins."""
    x, label, fold = labelled_values(rows, limit, seed)
    edges = [np.unique(np.quantile(v, np.arange(1, BINS) / BINS, method="lower")) for v in x.T]
    bins = np.stack([np.searchsorted(e, v) for e, v in zip(edges, x.T, strict=True)], axis=1).astype(np.uint8)
    return Sample(x, bins, label, fold, edges)


def kernel_shape(x: np.ndarray, components: int = 300, seed: int = 42) -> dict:
    """Shape of the kernel map: gamma = 1 / (d * variance of all feature values)."""
    return {"dim": x.shape[1], "components": components, "gamma": 1.0 / (x.shape[1] * (float(x.var()) or 1.0)), "seed": seed}


def kernel_map(shape: dict) -> tuple[np.ndarray, np.ndarray]:
    return rff_map(shape["dim"], shape["components"], shape["gamma"], shape["seed"])


# ------------------------------------------------------------------ the learners
def forest(sample: Sample, fit: np.ndarray, params: dict, trees: range, seed: int) -> Iterator[tuple[Tree, np.ndarray]]:
    """Trees on bootstrap draws, with a few features to choose from at each node, and each node's share of label 1."""
    own, y = np.flatnonzero(fit), sample.label
    few = max(1, math.isqrt(sample.bins.shape[1]))
    for number in trees:
        rng = np.random.default_rng([seed, number])
        drawn = np.bincount(rng.integers(0, len(own), len(own)), minlength=len(own)).astype(float)
        rows, times = own[drawn > 0], drawn[drawn > 0]
        tree = grow(
            sample.bins[rows], times * y[rows], times, params.get("max_depth"), least=params.get("min_samples_leaf", 1),
            least_split=params.get("min_samples_split", 2), sampled=few, rng=rng,
        )
        yield tree, tree.total / tree.weight


def adaboost(sample: Sample, fit: np.ndarray, params: dict, seed: int) -> Iterator[tuple[Tree, np.ndarray, float]]:
    """Stumps, each node's vote (0 or 1), and the stump's say.

    Rows that a stump gets wrong weigh exp(say) times as much for the next.  It ends
    early when a stump is no better than chance, or makes no error.
    """
    bins, y = sample.bins[fit], sample.label[fit]
    weight = np.full(len(y), 1 / len(y))
    for _ in range(params["n_estimators"]):
        stump = grow(bins, weight * y, weight, depth=1, least=1e-12)
        vote = (2 * stump.total > stump.weight).astype(float)
        wrong = vote[leaves(stump, bins)] != y
        error = weight[wrong].sum() / weight.sum()
        if error >= 0.5:
            return
        say = params["learning_rate"] * math.log((1 - error) / max(error, 1e-12))
        yield stump, vote, say
        if not wrong.any():
            return
        weight = np.where(wrong, weight * math.exp(say), weight)
        weight /= weight.sum()


def prior(sample: Sample, fit: np.ndarray) -> float:
    """Log-odds of label 1, with one row of each label added."""
    ones = sample.label[fit].sum()
    return math.log((ones + 1) / (fit.sum() - ones + 1))


def boosted(sample: Sample, fit: np.ndarray, params: dict, seed: int, newton: bool) -> Iterator[tuple[Tree, np.ndarray, np.ndarray]]:
    """Trees on the gradient of log-loss, each node's shrunk value, and the log-odds of all rows so far.

    First order: cuts fit the gradient by least squares, and a leaf's value is its
    best step.  ``newton``: cuts weigh second derivatives too, and a leaf's value is
    gradient / (second derivative + 1).
    """
    bins, y = sample.bins, sample.label
    own, dim, share = np.flatnonzero(fit), bins.shape[1], params.get("subsample", 1.0)
    margin = np.full(len(y), 0.0 if newton else prior(sample, fit))
    for number in range(params["n_estimators"]):
        rng = np.random.default_rng([seed, number])
        p = 1 / (1 + np.exp(-margin))
        gradient, hessian = y - p, p * (1 - p)
        rows = own if share == 1 else own[rng.random(len(own)) < share]
        columns = np.sort(rng.permutation(dim)[: max(1, int(params.get("colsample_bytree", 1.0) * dim))])
        if newton:
            tree = grow(bins[rows], gradient[rows], hessian[rows], params["max_depth"], NEWTON_PENALTY, LEAST_HESSIAN, columns=columns)
            value, at = tree.total / (tree.weight + NEWTON_PENALTY), leaves(tree, bins)
        else:
            tree = grow(bins[rows], gradient[rows], np.ones(len(rows)), params["max_depth"], columns=columns)
            at = leaves(tree, bins)
            curve = np.bincount(at[rows], hessian[rows], len(tree.left))
            value = np.divide(tree.total, curve, out=np.zeros(len(curve)), where=curve > 1e-12)
        value = value * params["learning_rate"]
        margin = margin + value[at]
        yield tree, value, margin


def neighbour_votes(rows: Blocks, label: np.ndarray, x: np.ndarray, metric: str, ways: list[tuple[int, str]]) -> np.ndarray:
    """Share of label 1 among the nearest ``rows``, a column for each way (neighbours, ``uniform`` or ``distance``).

    By distance, a vote weighs its inverse; rows at distance 0 take all the weight.
    """
    near, far = rows.search(x, min(rows.count, max(k for k, _ in ways)), metric)
    same = far == 0
    inverse = np.where(same[:, :1], same, 1 / np.where(same, 1.0, far))
    out = np.empty((len(x), len(ways)))
    for i, (k, weights) in enumerate(ways):
        say = (inverse if weights == "distance" else np.ones_like(far))[:, :k]
        out[:, i] = (say * label[near[:, :k]]).sum(axis=1) / say.sum(axis=1)
    return out


def bayes(sample: Sample, fit: np.ndarray, held: np.ndarray, var_smoothing: float) -> np.ndarray:
    """Gaussian naive Bayes: probability of label 1 for the held-out rows."""
    x, y = sample.x[fit], sample.label[fit]
    more, score = var_smoothing * x.var(axis=0).max(), []
    for label in (0, 1):
        own = x[y == label]
        spread = own.var(axis=0) + more
        far = (sample.x[held] - own.mean(axis=0)) ** 2 / spread + np.log(2 * np.pi * spread)
        score.append(math.log(len(own) / len(x)) - far.sum(axis=1) / 2)
    return 1 / (1 + np.exp(np.clip(score[0] - score[1], -700, 700)))


def linear(sample: Sample, fit: np.ndarray, held: np.ndarray, params: dict) -> np.ndarray:
    """Scores between 0 and 1 of a logistic model or, if ``params`` name a kernel, a support vector machine."""
    x, kernel = sample.x, params.get("kernel")
    if kernel == "rbf":
        x = fourier(x, *kernel_map(kernel_shape(x)))
    weights, intercept = fit_linear(x[fit], sample.label[fit], params["C"], "hinge" if kernel else "log", params.get("l1_ratio", 0))
    margin = x[held] @ weights + intercept
    return (margin / (1 + np.abs(margin)) + 1) / 2  # keeps the order, and so the AUC


def staged(kind: str, sample: Sample, fit: np.ndarray, held: np.ndarray, settings: list[dict], seed: int) -> Iterator[np.ndarray]:
    """Held-out probabilities for each of ``settings``, which share one fit: see :func:`shared_fit`."""
    if kind == "neighbours":
        yield from neighbour_votes(Blocks(sample.x[fit]), sample.label[fit], sample.x[held], settings[0]["metric"], [(s["n_neighbors"], s["weights"]) for s in settings]).T
        return
    if kind in ("bayes", "linear"):
        yield from (bayes(sample, fit, held, s["var_smoothing"]) if kind == "bayes" else linear(sample, fit, held, s) for s in settings)
        return
    most = settings[0] | {"n_estimators": max(s["n_estimators"] for s in settings)}
    out = {}
    if kind == "forest":
        cuts = [(s.get("max_depth"), s.get("min_samples_split", 2)) for s in settings]
        total = np.zeros((held.sum(), len(settings)))
        full = {"min_samples_leaf": most.get("min_samples_leaf", 1)}
        for number, (tree, share) in enumerate(forest(sample, fit, full, range(most["n_estimators"]), seed), 1):
            total += cut_values(tree, share, sample.bins[held], cuts)
            out |= {i: total[:, i] / number for i, s in enumerate(settings) if s["n_estimators"] == number}
    elif kind == "adaboost":
        votes, says, last = np.zeros(held.sum()), 0.0, np.full(held.sum(), sample.label[fit].mean())
        for number, (stump, vote, say) in enumerate(adaboost(sample, fit, most, seed), 1):
            votes, says = votes + say * vote[leaves(stump, sample.bins[held])], says + say
            last = votes / says
            out |= {i: last for i, s in enumerate(settings) if s["n_estimators"] == number}
        out = {i: last for i in range(len(settings))} | out
    else:
        for number, (_, _, margin) in enumerate(boosted(sample, fit, most, seed, kind == "newton"), 1):
            out |= {i: 1 / (1 + np.exp(-margin[held])) for i, s in enumerate(settings) if s["n_estimators"] == number}
    yield from (out[i] for i in range(len(settings)))


def shared_fit(kind: str, params: dict) -> str:
    """Settings with the same text are read off one fit."""
    read_off = {"forest": {"n_estimators", "max_depth", "min_samples_split"}, "neighbours": {"n_neighbors", "weights"}, "bayes": {"var_smoothing"}}.get(kind, {"n_estimators"})
    return json.dumps({k: v for k, v in params.items() if k not in read_off}, sort_keys=True)


# ------------------------------------------------------------------ on Spark
def search(folded: DataFrame, kind: str, points: list[dict], k: int = 5, seed: int = 42) -> list[tuple[dict, float, float, list[float]]]:
    """(params, mean AUC, population std AUC, per-fold AUCs) of each grid point over the folds of (label, features, fold)."""
    spark = folded.sparkSession
    shared = spark.sparkContext.broadcast(take_sample(folded, seed=seed))
    fits = sorted({shared_fit(kind, p) for p in points})
    tasks = spark.createDataFrame([(name, fold) for name in fits for fold in range(k)], "name string, fold int").repartition(len(fits) * k)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = shared.value
        for batch in batches:
            for task in batch.itertuples():
                own = [i for i, p in enumerate(points) if shared_fit(kind, p) == task.name]
                held = sample.fold == task.fold
                if held.all() or not held.any():
                    continue
                for i, prob in zip(own, staged(kind, sample, ~held, held, [points[i] for i in own], seed), strict=True):
                    yield pd.DataFrame({"point": i, "fold": task.fold, "label": sample.label[held], "prob": prob})

    scores = tasks.mapInPandas(run, "point int, fold int, label int, prob double").checkpoint()
    found: dict[int, list[float]] = {i: [] for i in range(len(points))}
    for row in mx.roc_auc(scores, ["point", "fold"]).orderBy("point", "fold").collect():
        if row["auc"] is not None:
            found[row["point"]].append(row["auc"])
    return [(p, float(np.mean(found[i])) if found[i] else math.nan, float(np.std(found[i])) if found[i] else math.nan, found[i]) for i, p in enumerate(points)]


def fit(rows: DataFrame, kind: str, params: dict, seed: int = 42) -> Ensemble:
    """The model of one setting, fitted on (label, features).  A forest's trees are dealt to many tasks."""
    spark = rows.sparkSession
    sample = take_sample(rows, seed=seed)
    shared = spark.sparkContext.broadcast(sample)
    starts = range(0, params["n_estimators"], PART) if kind == "forest" else [0]
    tasks = spark.createDataFrame([(s,) for s in starts], "start int").repartition(len(starts))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = shared.value
        everything = np.ones(len(sample.label), bool)
        for batch in batches:
            for start in batch["start"]:
                if kind == "forest":
                    trees = range(start, min(start + PART, params["n_estimators"]))
                    grown = [(t, v / params["n_estimators"]) for t, v in forest(sample, everything, params, trees, seed)]
                elif kind == "adaboost":
                    stumps = list(adaboost(sample, everything, params, seed))
                    says = sum(say for *_, say in stumps)
                    grown = [(t, say * vote / says) for t, vote, say in stumps]
                else:
                    grown = [(t, v) for t, v, _ in boosted(sample, everything, params, seed, kind == "newton")]
                for number, (tree, value) in enumerate(grown, start):
                    yield packed(tree, number, value, sample.edges, sample.bins)

    trees = tasks.mapInPandas(run, TREES).toPandas()
    everything = np.ones(len(sample.label), bool)
    if kind == "gradient":
        return Ensemble(trees, prior(sample, everything), "logit")
    if kind == "newton":
        return Ensemble(trees, 0.0, "logit")
    return Ensemble(trees, 0.0 if len(trees) else float(sample.label.mean()))


def fit_svm(rows: DataFrame, params: dict, k: int = 5, seed: int = 42) -> tuple[list[float], float, DataFrame, dict | None]:
    """Weights, intercept, margins (label, m) of rows held out in ``k`` folds, and the shape of the kernel map, if there is one."""
    spark = rows.sparkSession
    sample = take_sample(with_folds(rows, k, seed, key="features"), seed=seed)
    shape = kernel_shape(sample.x, seed=seed) if params.get("kernel") == "rbf" else None
    shared = spark.sparkContext.broadcast(sample)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = shared.value
        x = fourier(own.x, *kernel_map(shape)) if shape else own.x
        for batch in batches:
            for fold in batch["fold"]:
                held = own.fold == fold
                weights, intercept = fit_linear(x[~held], own.label[~held], params["C"], "hinge")
                yield pd.DataFrame({"fold": [fold], "weights": [weights], "intercept": [intercept], "label": [own.label[held]], "m": [x[held] @ weights + intercept]})

    tasks = spark.createDataFrame([(f,) for f in range(-1, k)], "fold int").repartition(k + 1)
    found = tasks.mapInPandas(run, "fold int, weights array<double>, intercept double, label array<int>, m array<double>").checkpoint()
    whole = found.where("fold = -1").first()
    return list(whole["weights"]), whole["intercept"], found.select(F.inline(F.arrays_zip("label", "m"))), shape
