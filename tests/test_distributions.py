"""Reports without a SQL statement, against brute-force NumPy versions."""

from __future__ import annotations

import math
from statistics import NormalDist

import duckdb
import numpy as np
import pytest

from cardiorisk.functions.features import CONTINUOUS_MEASUREMENTS
from cardiorisk.plans import cohort, scoring


def _column(sf001, c):
    return np.array([r[0] for r in duckdb.sql(f"SELECT {c} FROM '{sf001}/screenings.parquet' WHERE {c} IS NOT NULL").fetchall()], dtype=float)


def _probplot(x):
    x = np.sort(x)
    n = len(x)
    m = (np.arange(1, n + 1) - 0.3175) / (n + 0.365)
    m[-1] = 0.5 ** (1 / n)
    m[0] = 1 - m[-1]
    q = np.array([NormalDist().inv_cdf(v) for v in m])
    slope, intercept = np.polyfit(q, x, 1)
    r = np.corrcoef(q, x)[0, 1]
    return q, x, slope, intercept, r


@pytest.mark.parametrize("col", ["age", "BMI", "glucose"])
def test_qq_normal_matches_numpy(spark, sf001, col):
    rows = cohort.qq_normal(spark, sf001).where(f"column_name = '{col}'").orderBy("position").collect()
    q, x, slope, intercept, r = _probplot(_column(sf001, col))
    assert len(rows) == len(x)
    assert np.allclose([row["theoretical"] for row in rows], q, atol=1e-12)
    assert np.allclose([row["observed"] for row in rows], x)
    assert math.isclose(rows[0]["slope"], slope, rel_tol=1e-9) and math.isclose(rows[0]["r"], r, rel_tol=1e-9)
    assert math.isclose(rows[0]["intercept"], intercept, rel_tol=1e-9, abs_tol=1e-9)


def test_power_transforms_match_numpy(spark, sf001):
    got = {r["transform"]: r for r in cohort.power_transforms(spark, sf001).collect()}
    pp = np.array([r[0] for r in duckdb.sql(
        f"SELECT sysBP - diaBP FROM '{sf001}/screenings.parquet' WHERE sysBP IS NOT NULL AND diaBP IS NOT NULL").fetchall()], dtype=float)
    variants = {
        "identity": pp, "log": np.log(pp[pp + 1 > 0] + 1), "reciprocal": 1 / (pp[pp + 1 != 0] + 1),
        "sqrt": np.sqrt(pp[pp >= 0]), "root": pp[pp >= 0] ** (1 / 1.2),
    }
    for name, v in variants.items():
        _, _, slope, intercept, r = _probplot(v)
        assert got[name]["n"] == len(v)
        assert math.isclose(got[name]["slope"], slope, rel_tol=1e-8) and math.isclose(got[name]["r"], r, rel_tol=1e-8)


def test_approx_describe_rank_error(spark, sf001):
    for row in cohort.approx_describe(spark, sf001).collect():
        x = np.sort(_column(sf001, row["column_name"]))
        n = len(x)
        assert row["n"] == n
        for p, key in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            lo = np.searchsorted(x, row[key], side="left")
            hi = np.searchsorted(x, row[key], side="right")
            # Some rank of the returned value lies within 0.01 n of p n.
            assert hi > lo and min(abs(k - p * n) for k in range(lo, hi + 1)) <= 0.01 * n + 1
        assert row["q25"] <= row["q50"] <= row["q75"]
    assert {r["column_name"] for r in cohort.approx_describe(spark, sf001).collect()} == set(CONTINUOUS_MEASUREMENTS)


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {r["column_name"]: r["approx_distinct"] for r in scoring.approx_distinct_counts(spark, sf001).collect()}
    for c, v in got.items():
        exact = duckdb.sql(f"SELECT count(DISTINCT {c}) FROM '{sf001}/score_requests.parquet'").fetchall()[0][0]
        assert abs(v - exact) <= 0.05 * exact
