"""Headed CSV files: the cohort as a data team receives it from other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cardiorisk.sources.tables import SCREENINGS_SCHEMA


def read_cohort_csv(spark: SparkSession, path: str, schema: T.StructType | None = SCREENINGS_SCHEMA, drop_key: str | None = "id") -> DataFrame:
    """Read a headed CSV cohort under ``schema`` (or infer types when None) and
    drop the key column if present; empty fields are nulls."""
    reader = (
        spark.read.option("header", True).option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    )
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    return df.drop(drop_key) if drop_key and drop_key in df.columns else df


def write_cohort_csv(df: DataFrame, path: str) -> None:
    """Write a cohort as headed CSV files (nulls as empty fields, text kept exactly,
    surrounding spaces included)."""
    (
        df.write.mode("overwrite").option("header", True)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
