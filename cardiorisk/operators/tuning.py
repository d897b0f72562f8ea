"""Grid search by k-fold AUC, and the fold plumbing shared by all models.

A *fitter* is ``fit(train_df, params) -> scorer`` where ``scorer(df)`` adds a
``prob`` column.  For every grid point and fold the fitter is trained on the
other folds and scores the held-out fold; all held-out scores are unioned
and their exact AUCs computed in one grouped job.  Fits of different grid
points run as concurrent Spark jobs from a small thread pool, so the cluster
stays busy while each fit's own jobs are short.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiorisk.operators import metrics as mx
from cardiorisk.operators.neighbors import row_keys
from cardiorisk.operators.splits import assign_folds

Scorer = Callable[[DataFrame], DataFrame]
Fitter = Callable[[DataFrame, dict], Scorer]


def expand_grid(grid: dict[str, list]) -> list[dict]:
    """All combinations of a parameter grid, in declaration order."""
    keys = list(grid)
    return [dict(zip(keys, vals)) for vals in itertools.product(*[grid[k] for k in keys])]


def with_folds(rows: DataFrame, k: int = 5, seed: int = 42, key: str = "id", label: str = "label") -> DataFrame:
    """Stratified folds over rows, synthetic ones included.

    Rows of one ``person`` share a fold, if there is such a column: a synthetic row
    beside its base would tell the model what it is asked.
    """
    if "person" in rows.columns:
        return assign_folds(rows, "person", label, k, seed)
    keyed = row_keys(rows, key)
    return assign_folds(keyed, "__row", label, k, seed).drop("__row")


def cross_validated_auc(rows_with_fold: DataFrame, fitter: Fitter, grid: list[dict], k: int = 5, parallelism: int = 4) -> list[tuple[dict, float, float, list[float]]]:
    """(params, mean AUC, population std AUC, per-fold AUCs) for each grid point."""
    data = rows_with_fold.checkpoint()
    tasks = [(gi, f) for gi in range(len(grid)) for f in range(k)]

    def run(task):
        gi, f = task
        scorer = fitter(data.where(F.col("fold") != f), grid[gi])
        return scorer(data.where(F.col("fold") == f)).select(F.lit(gi).alias("gi"), F.lit(f).alias("fold"), "label", "prob")

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        parts = list(pool.map(run, tasks))
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    aucs = {(r["gi"], r["fold"]): r["auc"] for r in mx.roc_auc(scored.where(F.col("prob").isNotNull()), ["gi", "fold"]).collect()}
    out = []
    for gi, params in enumerate(grid):
        vals = [aucs.get((gi, f)) for f in range(k)]
        vals = [v for v in vals if v is not None]
        mean = sum(vals) / len(vals) if vals else float("nan")
        std = (sum((v - mean) ** 2 for v in vals) / len(vals)) ** 0.5 if vals else float("nan")
        out.append((params, mean, std, vals))
    return out


def best_point(results: list[tuple[dict, float, float, list[float]]]) -> dict:
    """Highest mean AUC; ties go to the earlier grid point."""
    best = max(range(len(results)), key=lambda i: (results[i][1], -i))
    return results[best][0]


def tune_and_fit(rows: DataFrame, fitter: Fitter, grid: dict[str, list], k: int = 5, seed: int = 42, parallelism: int = 4) -> tuple[dict, Scorer, list]:
    """Grid search by mean k-fold AUC, then refit the best point on all rows."""
    points = expand_grid(grid)
    if len(points) == 1:
        return points[0], fitter(rows, points[0]), []
    results = cross_validated_auc(with_folds(rows, k, seed), fitter, points, k, parallelism)
    best = best_point(results)
    return best, fitter(rows, best), results
