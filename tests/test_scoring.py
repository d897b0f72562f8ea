"""Bundle scoring, request parsing and the streaming service."""

from __future__ import annotations

import math

import pyarrow as pa
import pytest
from cardiorisk.plans import scoring
from cardiorisk.sources.tables import SCORE_REQUESTS_SCHEMA
from tests.conftest import assert_same_rows

SQL_CASES = ["score_screening_file", "bundle_roundtrip", "shapley_values", "shapley_summary"]


@pytest.mark.parametrize("name", SQL_CASES)
def test_matches_sql(spark, sf001, name):
    df = getattr(scoring, name)(spark, sf001)
    assert_same_rows(df, sf001, getattr(scoring, name.upper() + "_SQL"))


def _requests(spark, rows):
    return spark.createDataFrame(rows, SCORE_REQUESTS_SCHEMA)


def test_utc_month_ignores_session_time_zone(spark):
    import datetime as dt

    from cardiorisk.functions.features import utc_month

    # 23:30 UTC on 31 January is still January in UTC, but already February 1 in Tokyo.
    ts = dt.datetime(2026, 1, 31, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert df.select(utc_month("t")).first()[0] == "2026-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()
