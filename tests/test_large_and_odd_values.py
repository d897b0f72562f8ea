"""Values at the edges of what the jobs accept."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cardiorisk.functions.stats import student_t_two_sided
from cardiorisk.operators import distributions, metrics, transforms
from cardiorisk.plans import training


def test_auc_of_billions_of_scores(spark, monkeypatch):
    counts = spark.createDataFrame([("m", 0.2, 0, 4 * 10**9), ("m", 0.8, 4 * 10**9, 0)], "model_name string, prob double, pos long, neg long")
    monkeypatch.setattr(metrics, "score_counts", lambda scores, group_cols: scores)
    assert metrics.roc_auc(counts, ["model_name"]).first()["auc"] == 1.0


def test_many_levels_are_encoded(spark):
    df = spark.range(12_000).select(F.format_string("L%05d", "id").alias("code"))
    assert len(transforms.fit_levels(df, ["code"])["code"]) == 12_000


def test_t_tail_at_huge_degrees_of_freedom():
    assert abs(student_t_two_sided(1.96, 1e12) - 0.0499957903) < 1e-9


def test_stream_reads_a_folder_of_part_files(spark, sf0001, tmp_path):
    from cardiorisk.plans import scoring

    for table in ("model_registry", "bundle_features"):
        spark.read.parquet(os.path.join(sf0001, f"{table}.parquet")).write.parquet(str(tmp_path / f"{table}.parquet"))
    spark.read.parquet(os.path.join(sf0001, "score_requests.parquet")).coalesce(1).sortWithinPartitions("received_at").write.option("maxRecordsPerFile", 500).parquet(str(tmp_path / "score_requests.parquet"))
    assert scoring.score_request_stream(spark, str(tmp_path)).count() == scoring.score_requests_batch(spark, str(tmp_path)).count()


def test_value_on_an_edge_opens_the_next_bin(spark):
    edges = spark.range(0, 31).select((F.col("id") * (70.0 / 30)).alias("x"))
    bins = [r[0] for r in edges.select(distributions.equal_width_bin(F.col("x"), F.lit(0.0), F.lit(70.0 / 30), 30)).collect()]
    assert sorted(bins) == [*range(1, 31), 30]


def test_value_that_most_rows_share_keeps_all_positions(spark):
    rows = spark.range(200_000).select(F.when(F.col("id") % 50 == 0, F.col("id").cast("double")).otherwise(0.0).alias("x"))
    got = distributions.qq_normal(rows, ["x"]).agg(F.count("*"), F.countDistinct("position"), F.max("position"), F.count_if(F.col("observed") == 0)).first()
    assert tuple(got) == (200_000, 200_000, 200_000, 196_001)


def test_columns_ranked_by_many_tasks_keep_their_order(spark):
    rows = spark.range(30_000).select((F.col("id") * 7919 % 30_000).cast("double").alias("x"), (-(F.col("id") % 1000)).cast("double").alias("y"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # small ranges aren't joined then
    try:
        got = distributions.qq_normal(rows.unionByName(spark.createDataFrame([(None, 5.0)], "x double, y double")), ["x", "y"]).toPandas()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    x, y = (got[got["column_name"] == c].sort_values("position") for c in "xy")
    assert list(x["position"]) == list(range(1, 30_001)) and list(x["observed"]) == list(range(30_000))
    assert list(y["position"]) == list(range(1, 30_002)) and list(y["observed"]) == [-(999.0 - k // 30) for k in range(30_000)] + [5.0]
