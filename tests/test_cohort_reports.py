"""Cohort profiling jobs against their SQL statements of the same result."""

from __future__ import annotations

import pytest

from cardiorisk.plans import cohort
from tests.conftest import assert_same_rows

CASES = [
    "table_overview", "preview_rows", "missing_profile", "missing_patterns", "duplicate_count",
    "describe_columns", "class_distribution", "distinct_counts", "infer_column_roles",
    "category_counts", "crosstab_rates", "crosstab_percent", "select_by_role", "cohort_filter",
    "class_histogram", "class_kde", "box_stats", "correlation_matrix", "target_trend",
    "outlier_report", "pair_density", "qq_normal", "power_transforms",
]


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, sf001, name):
    df = getattr(cohort, name)(spark, sf001)
    sql = getattr(cohort, name.upper() + "_SQL")
    assert_same_rows(df, sf001, sql)
