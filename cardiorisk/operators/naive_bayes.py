"""Gaussian naive Bayes in closed form: one grouped aggregate to fit.

Per class: prior, and per feature the mean and population variance.  The
variances are smoothed by ``var_smoothing`` times the largest population
variance of any feature over all fitting rows.  Scoring is a column
expression of the class log-likelihoods.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class GaussianNB:
    classes: list[int]
    log_priors: dict[int, float]
    means: dict[int, list[float]]
    variances: dict[int, list[float]]

    def log_likelihood(self, c: int, x: Column, dim: int) -> Column:
        acc = F.lit(self.log_priors[c])
        for j in range(dim):
            v = self.variances[c][j]
            acc = acc - F.lit(0.5) * (F.lit(math.log(2 * math.pi * v)) + F.pow(x[j] - F.lit(self.means[c][j]), 2) / F.lit(v))
        return acc

    def prob(self, x: Column, dim: int, positive: int = 1) -> Column:
        """P(positive | x); null when any feature is null."""
        lls = {c: self.log_likelihood(c, x, dim) for c in self.classes}
        if positive not in lls:
            return F.lit(0.0)
        others = [lls[c] for c in self.classes if c != positive]
        if not others:
            return F.lit(1.0)
        # exp(L1) / sum exp(Lc), evaluated stably as 1 / (1 + sum exp(Lc - L1)).
        denom = F.lit(1.0)
        for o in others:
            denom = denom + F.exp(o - lls[positive])
        return F.lit(1.0) / denom


def fit_gaussian_nb(df: DataFrame, dim: int, var_smoothing: float = 1e-9, label: str = "label", vec: str = "features") -> GaussianNB:
    xs = [F.col(vec)[j] for j in range(dim)]
    per = df.groupBy(label).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(x).alias(f"m{j}") for j, x in enumerate(xs)],
        *[F.var_pop(x).alias(f"v{j}") for j, x in enumerate(xs)],
    ).collect()
    overall = df.agg(*[F.var_pop(x).alias(f"v{j}") for j, x in enumerate(xs)]).first()
    eps = var_smoothing * max([overall[f"v{j}"] or 0.0 for j in range(dim)] or [0.0])
    total = sum(r["n"] for r in per)
    classes = sorted(r[label] for r in per)
    by = {r[label]: r for r in per}
    return GaussianNB(
        classes=classes,
        log_priors={c: math.log(by[c]["n"] / total) for c in classes},
        means={c: [by[c][f"m{j}"] for j in range(dim)] for c in classes},
        variances={c: [(by[c][f"v{j}"] or 0.0) + eps for j in range(dim)] for c in classes},
    )
