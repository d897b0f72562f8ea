"""Physical-plan properties: JVM-side transforms, pushdown, no single-partition windows."""

from __future__ import annotations

import pytest

from cardiorisk.plans import cohort, evaluation, features, scoring, training


def plan(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "job",
    [features.derived_features, features.iqr_clip, features.standard_scale, scoring.preprocess_inference, scoring.bundle_roundtrip],
)
def test_transforms_stay_in_the_jvm(spark, sf001, job):
    p = plan(job(spark, sf001))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in p


def test_filters_and_columns_reach_the_scan(spark, sf001):
    p = plan(cohort.cohort_filter(spark, sf001))
    assert "PushedFilters" in p and "IsNotNull(glucose)" in p and "EqualTo(diabetes,1)" in p
    q = plan(features.age_bands(spark, sf001))
    assert "ReadSchema: struct<id:bigint,age:double>" in q


@pytest.mark.parametrize("job", [evaluation.roc_auc, evaluation.roc_curve, training.stratified_split, training.stratified_kfold])
def test_no_single_partition_exchange(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert "SinglePartition" not in p
