"""Feature-preparation jobs against SQL, plus hand-sized edge cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cardiorisk.functions.stats import student_t_two_sided
from cardiorisk.operators import transforms as tf
from cardiorisk.plans import features
from tests.conftest import assert_same_rows

CASES = [
    "derived_features", "impute", "one_hot", "pulse_pressure", "age_bands", "bmi_flags",
    "smoking_intensity", "log_transform", "iqr_clip", "variance_filter", "correlation_filter",
    "standard_scale", "check_no_nulls", "check_class_balance",
]


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, sf001, name):
    df = getattr(features, name)(spark, sf001)
    assert_same_rows(df, sf001, getattr(features, name.upper() + "_SQL"))


def test_clip_and_select_law(spark, sf001):
    out = features.clip_and_select(spark, sf001)
    kept = out.select("kept_features").first()[0]
    var = {r["feature"]: r["kept"] for r in features.variance_filter(spark, sf001).collect()}
    cor = {r["feature"]: r["kept"] for r in features.correlation_filter(spark, sf001).collect()}
    expected = [f for f in tf.fx.CANDIDATE_FEATURES if var[f] and cor.get(f, False)]
    assert kept == expected
    assert out.select(F.countDistinct("kept_features")).first()[0] == 1


def test_edge_cases(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert tf.fit_fill_values(df, ["x"], [])["x"] == 2.5
    mode = spark.createDataFrame([(3.0,), (3.0,), (1.0,), (1.0,), (2.0,)], "x double")
    assert tf.fit_fill_values(mode, [], ["x"])["x"] == 1.0
    four = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    lo, hi = tf.fit_fences(four, ["x"])["x"]
    assert (lo, hi) == (-2.75, 9.25)
    flag = spark.createDataFrame([(1,), (0,), (0,), (0,), (0,), (0,)], "x int")
    f = tf.fit_fences(flag, ["x"])["x"]
    assert [r[0] for r in flag.select(tf.clip(F.col("x"), *f)).collect()] == [0.0] * 6
    m, s = tf.fit_scaler(four, ["x"])["x"]
    assert math.isclose(s, 3.535534, abs_tol=1e-6)
    const = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    m, s = tf.fit_scaler(const, ["x"])["x"]
    assert s == 1.0 and [r[0] for r in const.select(tf.scale(F.col("x"), m, s)).collect()] == [0.0, 0.0]


def test_correlation_chain_drops_both(spark):
    # x and y are centred and orthogonal, so r is the cosine between directions:
    # r(A, B) = r(B, C) = cos 24 deg > 0.9, r(A, C) = cos 48 deg < 0.9.
    x = [1.0, -1.0, 1.0, -1.0]
    y = [1.0, 1.0, -1.0, -1.0]
    c1, s1 = math.cos(math.radians(24)), math.sin(math.radians(24))
    c2, s2 = math.cos(math.radians(48)), math.sin(math.radians(48))
    rows = [(a, c1 * a + s1 * b, c2 * a + s2 * b) for a, b in zip(x, y)]
    df = spark.createDataFrame(rows, "A double, B double, C double")
    m = tf.fit_max_abs_r_earlier(df, ["A", "B", "C"])
    keep = tf.correlation_keep(m)
    assert keep["A"] and not keep["B"] and not keep["C"]


def test_welch_and_z(spark, sf001):
    import duckdb

    w = {r["test_name"]: r for r in features.welch_t_test(spark, sf001).collect()}
    con = duckdb.connect()
    path = f"{sf001}/screenings.parquet"
    n1, m1, v1, n0, m0, v0 = con.execute(
        f"SELECT count(totChol) FILTER (WHERE TenYearCHD = 1), avg(totChol) FILTER (WHERE TenYearCHD = 1), var_samp(totChol) FILTER (WHERE TenYearCHD = 1),"
        f" count(totChol) FILTER (WHERE TenYearCHD = 0), avg(totChol) FILTER (WHERE TenYearCHD = 0), var_samp(totChol) FILTER (WHERE TenYearCHD = 0) FROM '{path}'"
    ).fetchone()
    t = (m1 - m0) / math.sqrt(v1 / n1 + v0 / n0)
    r = w["chol_by_chd"]
    assert math.isclose(r["t"], t, rel_tol=1e-9)
    assert math.isclose(r["p_value"], student_t_two_sided(t, r["df"]), rel_tol=1e-9)
    # A large-df t tail approaches the normal tail.
    assert math.isclose(student_t_two_sided(1.96, 1e7), 0.04999579, abs_tol=1e-6)
    assert math.isclose(student_t_two_sided(2.0, 10), 0.07338803, abs_tol=1e-7)
    z = features.proportion_z_test(spark, sf001).first()
    pooled = (z["x_a"] + z["x_b"]) / (z["n_a"] + z["n_b"])
    zz = (z["x_a"] / z["n_a"] - z["x_b"] / z["n_b"]) / math.sqrt(pooled * (1 - pooled) * (1 / z["n_a"] + 1 / z["n_b"]))
    assert math.isclose(z["z"], zz, rel_tol=1e-12)
    assert math.isclose(z["p_value"], 0.5 * math.erfc(zz / math.sqrt(2)), rel_tol=1e-12)
