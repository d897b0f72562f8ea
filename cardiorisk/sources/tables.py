"""Readers for the cohort, score, request and bundle tables.

Every table is read with an explicit schema: no inference, no surprise types
when a file is regenerated.  Column pruning and filter pushdown are left to
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCREENINGS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("age", T.DoubleType()),
        T.StructField("education", T.DoubleType()),
        T.StructField("sex", T.StringType()),
        T.StructField("is_smoking", T.StringType()),
        T.StructField("cigsPerDay", T.DoubleType()),
        T.StructField("BPMeds", T.DoubleType()),
        T.StructField("prevalentStroke", T.IntegerType()),
        T.StructField("prevalentHyp", T.IntegerType()),
        T.StructField("diabetes", T.IntegerType()),
        T.StructField("totChol", T.DoubleType()),
        T.StructField("sysBP", T.DoubleType()),
        T.StructField("diaBP", T.DoubleType()),
        T.StructField("BMI", T.DoubleType()),
        T.StructField("heartRate", T.DoubleType()),
        T.StructField("glucose", T.DoubleType()),
        T.StructField("TenYearCHD", T.IntegerType()),
    ]
)

HOLDOUT_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("prob", T.DoubleType()),
    ]
)

SCORE_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("route", T.StringType()),
        T.StructField("client", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

MODEL_REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("bundle_id", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("calibrated", T.BooleanType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("platt_a", T.DoubleType()),
        T.StructField("platt_b", T.DoubleType()),
        T.StructField(
            "params",
            T.ArrayType(
                T.StructType(
                    [T.StructField("name", T.StringType()), T.StructField("value", T.StringType())]
                )
            ),
        ),
        T.StructField("features", T.ArrayType(T.StringType())),
    ]
)

BUNDLE_FEATURES_SCHEMA = T.StructType(
    [
        T.StructField("bundle_id", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("value_a", T.DoubleType()),
        T.StructField("value_b", T.DoubleType()),
    ]
)

SCHEMAS = {
    "screenings": SCREENINGS_SCHEMA,
    "holdout_scores": HOLDOUT_SCORES_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
    "model_registry": MODEL_REGISTRY_SCHEMA,
    "bundle_features": BUNDLE_FEATURES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` under its fixed schema.

    Also makes sure the session's checkpoint folder is in place, since jobs
    cut long lineages with ``checkpoint()``.
    """
    from cardiorisk.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "screenings")


def holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_registry")


def bundle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bundle_features")
