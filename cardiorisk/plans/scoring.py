"""Scoring jobs: replay a stored bundle on cohort records and on the request
log, explain the linear model, and monitor incoming data for drift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardiorisk.functions.features import utc_month
from cardiorisk.operators import requests as rq
from cardiorisk.operators import scoring as sc
from cardiorisk.session import scratch_path
from cardiorisk.sources import bundles
from cardiorisk.sources.requests import RECORD_FIELDS, parse_requests
from cardiorisk.sources.tables import model_registry, score_requests, screenings

DEFAULT_MODEL = ("LogisticRegression", 2)
DRIFT_FEATURES = [
    "age", "education", "cigsPerDay", "BPMeds", "prevalentStroke", "prevalentHyp", "diabetes",
    "totChol", "sysBP", "diaBP", "BMI", "heartRate", "glucose",
]


def default_bundle(spark: SparkSession, data_dir: str) -> bundles.ScoringBundle:
    return bundles.registered_bundle(spark, data_dir, *DEFAULT_MODEL)


# ------------------------------------------------------------------ cohort records
def preprocess_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored bundle's scaled feature vector for every cohort row."""
    b = default_bundle(spark, data_dir)
    return screenings(spark, data_dir).select("id", sc.bundle_features_array(b).alias("features"))


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort columns aligned to the stored model's feature list; absent ones are 0."""
    reg = model_registry(spark, data_dir).where(
        (F.col("model_name") == DEFAULT_MODEL[0]) & (F.col("version") == DEFAULT_MODEL[1])
    ).select("features").first()
    if reg is None:
        raise LookupError("no such bundle")
    df = screenings(spark, data_dir)
    present = set(df.columns)
    vals = [F.col(f).cast("double") if f in present else F.lit(0.0) for f in reg["features"]]
    return df.select("id", F.array(*vals).alias("values"))


def score_screening_file(spark: SparkSession, data_dir: str, threshold_override: float | None = None, out_path: str | None = None) -> DataFrame:
    """Append probability, prediction and label to every cohort record and write them."""
    b = default_bundle(spark, data_dir)
    scored = sc.score(screenings(spark, data_dir), b, threshold_override)
    path = out_path or scratch_path(spark, "scored_screenings")
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_FEATURE_SQL = """
WITH b AS (SELECT * FROM model_registry WHERE model_name = 'LogisticRegression' AND version = 2),
bf AS (SELECT DISTINCT f.bundle_id, f.stage, f.feature, f.position, f.value_a, f.value_b FROM bundle_features f JOIN b USING (bundle_id)),
fl AS (SELECT feature, value_a FROM bf WHERE stage = 'fill'),
s AS (SELECT row_number() OVER () AS rid, sc.*,
             coalesce(sc.education, (SELECT value_a FROM fl WHERE feature = 'education')) AS f_education,
             coalesce(sc.cigsPerDay, (SELECT value_a FROM fl WHERE feature = 'cigsPerDay')) AS f_cigs,
             coalesce(sc.BPMeds, (SELECT value_a FROM fl WHERE feature = 'BPMeds')) AS f_bpmeds,
             coalesce(sc.totChol, (SELECT value_a FROM fl WHERE feature = 'totChol')) AS f_chol,
             coalesce(sc.BMI, (SELECT value_a FROM fl WHERE feature = 'BMI')) AS f_bmi,
             coalesce(sc.heartRate, (SELECT value_a FROM fl WHERE feature = 'heartRate')) AS f_hr,
             coalesce(sc.glucose, (SELECT value_a FROM fl WHERE feature = 'glucose')) AS f_glu,
             CAST(coalesce(upper(regexp_replace(sc.sex, '^\\s+|\\s+$', '', 'g')) = 'M', false) AS INTEGER) AS sex_M,
             CAST(coalesce(upper(regexp_replace(sc.is_smoking, '^\\s+|\\s+$', '', 'g')) = 'YES', false) AS INTEGER) AS smk
      FROM screenings sc),
l AS (
  SELECT rid, 'age' AS feature, age AS x FROM s
  UNION ALL SELECT rid, 'education', f_education FROM s
  UNION ALL SELECT rid, 'cigsPerDay', ln(1 + CASE WHEN f_cigs < 0 THEN 0 ELSE f_cigs END) FROM s
  UNION ALL SELECT rid, 'BPMeds', f_bpmeds FROM s
  UNION ALL SELECT rid, 'prevalentStroke', prevalentStroke FROM s
  UNION ALL SELECT rid, 'prevalentHyp', prevalentHyp FROM s
  UNION ALL SELECT rid, 'diabetes', diabetes FROM s
  UNION ALL SELECT rid, 'totChol', ln(1 + CASE WHEN f_chol < 0 THEN 0 ELSE f_chol END) FROM s
  UNION ALL SELECT rid, 'BMI', ln(1 + CASE WHEN f_bmi < 0 THEN 0 ELSE f_bmi END) FROM s
  UNION ALL SELECT rid, 'heartRate', ln(1 + CASE WHEN f_hr < 0 THEN 0 ELSE f_hr END) FROM s
  UNION ALL SELECT rid, 'glucose', ln(1 + CASE WHEN f_glu < 0 THEN 0 ELSE f_glu END) FROM s
  UNION ALL SELECT rid, 'sex_M', sex_M FROM s
  UNION ALL SELECT rid, 'is_smoking_YES', smk FROM s
  UNION ALL SELECT rid, 'pulsePressure', ln(1 + CASE WHEN sysBP - diaBP < 0 THEN 0 ELSE sysBP - diaBP END) FROM s
  UNION ALL SELECT rid, 'ag_age_40_50', CASE WHEN age > 40 AND age <= 50 THEN 1 ELSE 0 END FROM s
  UNION ALL SELECT rid, 'ag_age_50_60', CASE WHEN age > 50 AND age <= 60 THEN 1 ELSE 0 END FROM s
  UNION ALL SELECT rid, 'ag_age_60plus', CASE WHEN age > 60 AND age <= 100 THEN 1 ELSE 0 END FROM s
  UNION ALL SELECT rid, 'is_obese', CASE WHEN f_bmi >= 30 THEN 1 ELSE 0 END FROM s
  UNION ALL SELECT rid, 'is_overweight', CASE WHEN f_bmi >= 25 AND f_bmi < 30 THEN 1 ELSE 0 END FROM s
  UNION ALL SELECT rid, 'smoking_intensity', CAST(smk AS DOUBLE) * f_cigs FROM s),
c AS (SELECT l.rid, l.feature,
             CASE WHEN cl.value_a IS NOT NULL AND l.x < cl.value_a THEN cl.value_a
                  WHEN cl.value_b IS NOT NULL AND l.x > cl.value_b THEN cl.value_b ELSE CAST(l.x AS DOUBLE) END AS x
      FROM l LEFT JOIN (SELECT * FROM bf WHERE stage = 'clip') cl USING (feature)),
z AS (SELECT c.rid, c.feature, (c.x - sc.value_a) / sc.value_b AS z, w.value_a AS w
      FROM c JOIN (SELECT * FROM bf WHERE stage = 'scale') sc USING (feature)
             JOIN (SELECT * FROM bf WHERE stage = 'weight') w USING (feature)),
lo AS (SELECT rid, CASE WHEN count(z) = count(*) THEN (SELECT intercept FROM b) + sum(w * z) END AS eta FROM z GROUP BY rid),
p AS (SELECT rid, CASE WHEN (SELECT calibrated FROM b)
                       THEN 1 / (1 + exp(-((SELECT platt_a FROM b) * (1 / (1 + exp(-eta))) + (SELECT platt_b FROM b))))
                       ELSE 1 / (1 + exp(-eta)) END AS p FROM lo)
"""

SCORE_SCREENING_FILE_SQL = _FEATURE_SQL + """
SELECT s.id, s.age, s.education, s.sex, s.is_smoking, s.cigsPerDay, s.BPMeds, s.prevalentStroke, s.prevalentHyp, s.diabetes,
       s.totChol, s.sysBP, s.diaBP, s.BMI, s.heartRate, s.glucose, s.TenYearCHD,
       round_even(p.p, 4) AS chd_probability,
       CASE WHEN p.p IS NULL THEN NULL WHEN p.p >= coalesce((SELECT threshold FROM b), 0.5) THEN 1 ELSE 0 END AS chd_prediction,
       CASE WHEN p.p IS NULL THEN NULL WHEN p.p >= coalesce((SELECT threshold FROM b), 0.5) THEN 'High Risk' ELSE 'Low Risk' END AS risk_label
FROM s JOIN p USING (rid)
"""


def bundle_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Save the stored bundle to a path, load it back, and score the cohort with it."""
    original = default_bundle(spark, data_dir)
    target = path or scratch_path(spark, "bundle")
    bundles.save_bundle(spark, original, target)
    loaded = bundles.load_bundle(spark, target)
    return sc.score(screenings(spark, data_dir), loaded).select("id", *sc.SCORE_COLUMNS)


BUNDLE_ROUNDTRIP_SQL = _FEATURE_SQL + """
SELECT s.id, round_even(p.p, 4) AS chd_probability,
       CASE WHEN p.p IS NULL THEN NULL WHEN p.p >= coalesce((SELECT threshold FROM b), 0.5) THEN 1 ELSE 0 END AS chd_prediction,
       CASE WHEN p.p IS NULL THEN NULL WHEN p.p >= coalesce((SELECT threshold FROM b), 0.5) THEN 'High Risk' ELSE 'Low Risk' END AS risk_label
FROM s JOIN p USING (rid)
"""


def shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row, per-feature log-odds contributions of the stored logistic model."""
    return sc.shapley_values(screenings(spark, data_dir), default_bundle(spark, data_dir))


SHAPLEY_VALUES_SQL = _FEATURE_SQL + """,
ok AS (SELECT rid FROM z GROUP BY rid HAVING count(z) = count(*)),
m AS (SELECT feature, avg(z) AS mz FROM z WHERE rid IN (SELECT rid FROM ok) GROUP BY feature)
SELECT s.id, z.feature, z.w * (z.z - m.mz) AS phi
FROM z JOIN m USING (feature) JOIN s USING (rid) WHERE z.rid IN (SELECT rid FROM ok)
"""


def shapley_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored logistic model's features ranked by mean absolute contribution."""
    phi = shapley_values(spark, data_dir)
    agg = phi.groupBy("feature").agg(F.avg(F.abs("phi")).alias("mean_abs_phi"))
    return agg.select(
        "feature", "mean_abs_phi",
        F.row_number().over(Window.orderBy(F.col("mean_abs_phi").desc(), "feature")).cast("int").alias("rank"),
    )


SHAPLEY_SUMMARY_SQL = f"""
WITH v AS ({SHAPLEY_VALUES_SQL}),
a AS (SELECT feature, avg(abs(phi)) AS mean_abs_phi FROM v GROUP BY feature)
SELECT feature, mean_abs_phi, CAST(row_number() OVER (ORDER BY mean_abs_phi DESC, feature) AS INTEGER) AS rank FROM a
"""


# ------------------------------------------------------------------ request log
def parsed_requests(spark: SparkSession, data_dir: str, earliest_only: bool = False) -> DataFrame:
    req = score_requests(spark, data_dir)
    if earliest_only:
        req = rq.earliest_deliveries(req)
    return parse_requests(req)


def parse_request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per patient record of every delivery, raw field values kept."""
    return parsed_requests(spark, data_dir).select(
        "request_id", "received_at", "site_code", "record_index", "parse_ok", *RECORD_FIELDS, "null_fields"
    )


def normalize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed request records with defaults and recoded aliases."""
    return rq.normalize_records(parsed_requests(spark, data_dir)).select(
        "request_id", "record_index", *RECORD_FIELDS, "bad_fields"
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required-field and range checks per normalised record."""
    return rq.validate_records(rq.normalize_records(parsed_requests(spark, data_dir))).select(
        "request_id", "record_index", "valid", "errors"
    )


def checked_records(parsed: DataFrame) -> DataFrame:
    return rq.validate_records(rq.normalize_records(parsed))


def request_rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records per clinic and reason, earliest deliveries only."""
    parsed = parsed_requests(spark, data_dir, earliest_only=True)
    bad_bodies = parsed.where(~F.col("parse_ok")).select("site_code", F.lit("unparsable").alias("reason"))
    invalid = checked_records(parsed).where(~F.col("valid")).select("site_code", F.explode("errors").alias("reason"))
    return bad_bodies.unionByName(invalid).groupBy("site_code", "reason").agg(F.count(F.lit(1)).cast("bigint").alias("records"))


def score_valid_records(checked: DataFrame, bundle: bundles.ScoringBundle) -> DataFrame:
    """Service output rows for the valid records of ``checked``."""
    valid = rq.records_as_cohort(checked.where(F.col("valid")))
    scored = sc.score(valid, bundle)
    t = sc.decision_threshold(bundle)
    return scored.select(
        "request_id", "record_index", "site_code", "received_at",
        F.lit(bundle.model_name).alias("model_name"),
        F.bround(F.lit(t), 3).alias("threshold"),
        *sc.SCORE_COLUMNS,
    )


def rejected_records(judged: DataFrame) -> DataFrame:
    return judged.where(~F.col("valid")).select("request_id", "record_index", "errors")


def score_requests_batch(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Score every request of the log at once, as the streaming service would."""
    b = default_bundle(spark, data_dir)
    judged = rq.judge_records(parsed_requests(spark, data_dir, earliest_only=True)).persist()  # both outputs read it
    path = out_path or scratch_path(spark, "request_scores")
    rejected_records(judged).write.mode("overwrite").parquet(f"{path}/rejects")
    score_valid_records(judged, b).write.mode("overwrite").parquet(f"{path}/scored")
    judged.unpersist()
    return spark.read.parquet(f"{path}/scored")


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming scoring service over the whole log and return its output."""
    from cardiorisk.streaming.service import run_scoring_service
    from cardiorisk.sources.tables import table_path

    out = scratch_path(spark, "stream")
    return run_scoring_service(spark, table_path(data_dir, "score_requests"), default_bundle(spark, data_dir), out)


# ------------------------------------------------------------------ monitoring
def reference_stats(cohort: DataFrame, columns: list[str]) -> DataFrame:
    """(feature, ref_mean, ref_std) over non-null values, repeats included."""
    rows = F.array(
        *[F.struct(F.lit(c).alias("feature"), F.avg(F.col(c).cast("double")).alias("ref_mean"), F.stddev_samp(F.col(c).cast("double")).alias("ref_std")) for c in columns]
    )
    return cohort.agg(rows.alias("r")).select(F.inline("r"))


def valid_new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return checked_records(parsed_requests(spark, data_dir, earliest_only=True)).where(F.col("valid"))


def _drift(ref: DataFrame, new_means: DataFrame, keys: list[str], threshold: float) -> DataFrame:
    shift = F.abs(F.col("new_mean") - F.col("ref_mean")) / F.col("ref_std")
    return (
        new_means.join(F.broadcast(ref.where(F.col("ref_std").isNotNull() & (F.col("ref_std") != 0))), "feature")
        .select(*keys, "feature", "ref_mean", "ref_std", "new_mean", shift.alias("shift"))
        .withColumn("drifted", F.col("shift") > F.lit(threshold))
    )


def _long_means(df: DataFrame, keys: list[str]) -> DataFrame:
    from cardiorisk.operators.profile import spread

    longs = spread(df, DRIFT_FEATURES, [F.col(k) for k in keys]).withColumnRenamed("column_name", "feature")
    return longs.groupBy(*keys, "feature").agg(F.avg("value").alias("new_mean")).where(F.col("new_mean").isNotNull())


def feature_drift(spark: SparkSession, data_dir: str, threshold: float = 0.2) -> DataFrame:
    """Features whose mean in valid incoming requests moved more than ``threshold`` reference std."""
    ref = reference_stats(screenings(spark, data_dir), DRIFT_FEATURES)
    return _drift(ref, _long_means(valid_new_records(spark, data_dir), []), [], threshold)


def monthly_request_drift(spark: SparkSession, data_dir: str, threshold: float = 0.2, out_path: str | None = None) -> DataFrame:
    """Per calendar month (UTC) of arrival, mean shift of each feature against the cohort."""
    ref = reference_stats(screenings(spark, data_dir), DRIFT_FEATURES)
    new = valid_new_records(spark, data_dir).withColumn("month", utc_month("received_at"))
    report = _drift(ref, _long_means(new, ["month"]), ["month"], threshold)
    path = out_path or scratch_path(spark, "monthly_drift")
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def prediction_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly volume, mean predicted risk and high-risk share of scored requests."""
    scored = score_requests_batch(spark, data_dir)
    return scored.groupBy(utc_month("received_at").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("scored"),
        F.avg("chd_probability").alias("mean_probability"),
        F.avg(F.col("chd_prediction").cast("double")).alias("high_risk_share"),
        F.count_distinct("site_code").cast("bigint").alias("sites"),
    )



def approx_distinct_counts(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts of request-log columns (relative std error ``rsd``)."""
    from cardiorisk.operators.profile import distinct_counts

    cols = ["request_id", "site_code", "client", "route", "body"]
    return distinct_counts(score_requests(spark, data_dir), cols, approximate=True, rsd=rsd).select(
        "column_name", F.col("distinct_count").alias("approx_distinct")
    )


def prediction_drift_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clinic and calendar month (UTC): scored records, mean predicted risk and
    high-risk share, to find sites whose model output shifts."""
    scored = score_requests_batch(spark, data_dir)
    return scored.groupBy("site_code", utc_month("received_at").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("scored"),
        F.avg("chd_probability").alias("mean_probability"),
        F.avg(F.col("chd_prediction").cast("double")).alias("high_risk_share"),
    )
