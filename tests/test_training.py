"""Splits, preparation, SMOTE and the closed-form naive Bayes path."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardiorisk.plans import training
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("name", ["union_splits", "gaussian_nb", "screening_threshold_entry"])
def test_matches_sql(spark, sf001, name):
    if name == "gaussian_nb":
        df = training.nb_scores(training.prepare(spark, sf001))
    else:
        df = getattr(training, name)(spark, sf001)
    assert_same_rows(df, sf001, getattr(training, name.upper() + "_SQL"), rel=1e-7)


def test_split_laws(spark, sf001):
    s = training.stratified_split(spark, sf001)
    assert s.groupBy("id").agg(F.countDistinct("split").alias("k")).where("k > 1").count() == 0
    counts = {(r["label"], r["split"]): r["count"] for r in s.groupBy("label", "split").count().collect()}
    for y in (0, 1):
        n = sum(v for (lab, _), v in counts.items() if lab == y)
        for part, share in (("train", 0.6), ("validation", 0.2), ("test", 0.2)):
            assert abs(counts[(y, part)] / n - share) <= 0.005
    again = training.stratified_split(spark, sf001)
    assert s.exceptAll(again).count() == 0
    shuffled = training.sp.assign_split(
        training.screenings(spark, sf001).select("id", F.col("TenYearCHD").alias("label")).repartition(5, "label"), "id", "label"
    ).select("id", "label", "split")
    assert s.exceptAll(shuffled).count() == 0


def test_kfold_laws(spark, sf001):
    f = training.stratified_kfold(spark, sf001)
    assert f.groupBy("id").agg(F.countDistinct("fold").alias("k")).where("k > 1").count() == 0
    for y in (0, 1):
        sizes = [r["count"] for r in f.where(F.col("label") == y).groupBy("fold").count().collect()]
        assert len(sizes) == 5 and (max(sizes) - min(sizes)) / sum(sizes) <= 0.005 + 1 / sum(sizes)


def test_smote_laws(spark, sf0001):
    out = training.smote(spark, sf0001).cache()
    counts = {r["label"]: r["count"] for r in out.groupBy("label").count().collect()}
    assert counts[0] == counts[1]
    real = {r["id"]: r["features"] for r in out.where(~F.col("synthetic")).collect()}
    syn = out.where(F.col("synthetic")).collect()
    assert syn and all(0.0 <= r["gap"] < 1.0 for r in syn)
    minority = [(r["id"], np.array(r["features"])) for r in out.where(~F.col("synthetic") & (F.col("label") == 1)).collect()]
    for r in syn[:25]:
        base = np.array(real[r["base_id"]])
        nb = np.array(real[r["neighbour_id"]])
        assert np.allclose(np.array(r["features"]), base + r["gap"] * (nb - base))
        # The neighbour is among the base's five nearest other minority rows.
        d = sorted(float(np.linalg.norm(v - base)) for i, v in minority if not (i == r["base_id"] and np.allclose(v, base)))
        assert float(np.linalg.norm(nb - base)) <= d[4] + 1e-9


def test_training_statistics_ignore_held_out_rows(spark, sf001):
    cohort = training.cohort_with_split(spark, sf001)
    a = training.tf.fit_feature_prep(cohort.where(F.col("split") == "train"))
    shifted = cohort.withColumn("totChol", F.when(F.col("split") != "train", F.col("totChol") * 3).otherwise(F.col("totChol")))
    b = training.tf.fit_feature_prep(shifted.where(F.col("split") == "train"))
    assert a.to_dict() == b.to_dict()
    assert math.isfinite(a.scaler[a.kept[0]][1])
