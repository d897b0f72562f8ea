"""Feature-preparation jobs over ``screenings``: fills, encodings, derived
features, clipping, selection and scaling, plus the cohort checks and
hypothesis tests that run before training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiorisk.functions import features as fx
from cardiorisk.operators import hypothesis as hyp
from cardiorisk.operators import transforms as tf
from cardiorisk.sources.tables import screenings

C = fx.CANDIDATE_FEATURES


def derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty candidate features from raw columns, no filling."""
    return tf.derived_features(screenings(spark, data_dir))


_CANON_SEX = r"upper(regexp_replace(s.sex, '^\s+|\s+$', '', 'g'))"
_CANON_SMK = r"upper(regexp_replace(s.is_smoking, '^\s+|\s+$', '', 'g'))"


def _log0(x: str) -> str:
    return f"ln(1 + CASE WHEN {x} < 0 THEN 0 ELSE {x} END)"


# The candidate features of a relation ``s`` holding raw cohort columns.
DERIVED_SELECT_SQL = f"""
s.id, s.age, s.education, {_log0('s.cigsPerDay')} AS cigsPerDay, s.BPMeds, s.prevalentStroke,
s.prevalentHyp, s.diabetes, {_log0('s.totChol')} AS totChol, {_log0('s.BMI')} AS BMI,
{_log0('s.heartRate')} AS heartRate, {_log0('s.glucose')} AS glucose,
CAST(coalesce({_CANON_SEX} = 'M', false) AS INTEGER) AS sex_M,
CAST(coalesce({_CANON_SMK} = 'YES', false) AS INTEGER) AS is_smoking_YES,
{_log0('(s.sysBP - s.diaBP)')} AS pulsePressure,
CASE WHEN s.age > 40 AND s.age <= 50 THEN 1 ELSE 0 END AS ag_age_40_50,
CASE WHEN s.age > 50 AND s.age <= 60 THEN 1 ELSE 0 END AS ag_age_50_60,
CASE WHEN s.age > 60 AND s.age <= 100 THEN 1 ELSE 0 END AS ag_age_60plus,
CASE WHEN s.BMI >= 30 THEN 1 ELSE 0 END AS is_obese,
CASE WHEN s.BMI >= 25 AND s.BMI < 30 THEN 1 ELSE 0 END AS is_overweight,
CAST(coalesce({_CANON_SMK} = 'YES', false) AS DOUBLE) * s.cigsPerDay AS smoking_intensity
"""

DERIVED_FEATURES_SQL = f"SELECT {DERIVED_SELECT_SQL} FROM screenings s"


def impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and mode fills fitted on all rows, applied to the seven fill columns."""
    df = screenings(spark, data_dir)
    fills = tf.fit_fill_values(df)
    cols = fx.MEDIAN_FILL_COLUMNS + fx.MODE_FILL_COLUMNS
    return df.select("id", *[tf.fill_column(c, fills).alias(c) for c in cols])


def _mode_sql(c: str) -> str:
    return f"(SELECT v FROM (SELECT {c} AS v, count(*) AS k FROM screenings WHERE {c} IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1)"


IMPUTE_SQL = f"""
WITH f AS (SELECT median(glucose) AS glucose, median(totChol) AS totChol, median(cigsPerDay) AS cigsPerDay,
                  median(BMI) AS BMI, median(heartRate) AS heartRate,
                  {_mode_sql('education')} AS education, {_mode_sql('BPMeds')} AS BPMeds FROM screenings)
SELECT s.id, coalesce(s.glucose, f.glucose) AS glucose, coalesce(s.totChol, f.totChol) AS totChol,
       coalesce(s.cigsPerDay, f.cigsPerDay) AS cigsPerDay, coalesce(s.BMI, f.BMI) AS BMI,
       coalesce(s.heartRate, f.heartRate) AS heartRate, coalesce(s.education, f.education) AS education,
       coalesce(s.BPMeds, f.BPMeds) AS BPMeds
FROM screenings s, f
"""


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator columns over the sorted canonical levels, first level dropped."""
    df = screenings(spark, data_dir)
    levels = tf.fit_levels(df, ["sex", "is_smoking"])
    cols = tf.one_hot_columns(levels, drop_first=True)
    return df.select("id", *[e.alias(n) for n, e in cols.items()])


ONE_HOT_SQL = f"""
SELECT s.id, CAST(coalesce({_CANON_SEX} = 'M', false) AS INTEGER) AS sex_M,
       CAST(coalesce({_CANON_SMK} = 'YES', false) AS INTEGER) AS is_smoking_YES
FROM screenings s
"""


def pulse_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Systolic minus diastolic pressure, replacing both inputs."""
    df = screenings(spark, data_dir)
    keep = [c for c in df.columns if c not in ("sysBP", "diaBP")]
    return df.select(*keep, (F.col("sysBP") - F.col("diaBP")).alias("pulsePressure"))


PULSE_PRESSURE_SQL = """
SELECT id, age, education, sex, is_smoking, cigsPerDay, BPMeds, prevalentStroke, prevalentHyp, diabetes,
       totChol, BMI, heartRate, glucose, TenYearCHD, sysBP - diaBP AS pulsePressure
FROM screenings
"""


def age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three right-closed age-band flags."""
    age = F.col("age")
    return screenings(spark, data_dir).select(
        "id", *[fx.age_band(age, lo, hi).alias(name) for name, lo, hi in fx.AGE_BANDS]
    )


AGE_BANDS_SQL = """
SELECT id, CASE WHEN age > 40 AND age <= 50 THEN 1 ELSE 0 END AS ag_age_40_50,
       CASE WHEN age > 50 AND age <= 60 THEN 1 ELSE 0 END AS ag_age_50_60,
       CASE WHEN age > 60 AND age <= 100 THEN 1 ELSE 0 END AS ag_age_60plus
FROM screenings
"""


def bmi_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Obesity and overweight flags from body-mass index."""
    bmi = F.col("BMI")
    return screenings(spark, data_dir).select("id", fx.is_obese(bmi).alias("is_obese"), fx.is_overweight(bmi).alias("is_overweight"))


BMI_FLAGS_SQL = """
SELECT id, CASE WHEN BMI >= 30 THEN 1 ELSE 0 END AS is_obese,
       CASE WHEN BMI >= 25 AND BMI < 30 THEN 1 ELSE 0 END AS is_overweight
FROM screenings
"""


def smoking_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoker indicator times unlogged cigarettes per day."""
    return screenings(spark, data_dir).select("id", fx.smoking_intensity("is_smoking", "cigsPerDay").alias("smoking_intensity"))


SMOKING_INTENSITY_SQL = f"""
SELECT s.id, CAST(coalesce({_CANON_SMK} = 'YES', false) AS DOUBLE) * s.cigsPerDay AS smoking_intensity FROM screenings s
"""


def log_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + max(x, 0)) on six skewed measurements."""
    df = screenings(spark, data_dir).withColumn("pulsePressure", F.col("sysBP") - F.col("diaBP"))
    return df.select("id", *[fx.log1p_floor0(F.col(c)).alias(c) for c in fx.LOG_COLUMNS])


LOG_TRANSFORM_SQL = f"""
SELECT s.id, {_log0('s.cigsPerDay')} AS cigsPerDay, {_log0('s.totChol')} AS totChol, {_log0('s.BMI')} AS BMI,
       {_log0('s.heartRate')} AS heartRate, {_log0('s.glucose')} AS glucose,
       {_log0('(s.sysBP - s.diaBP)')} AS pulsePressure
FROM screenings s
"""


# ------------------------------------------------------------------ fitted transforms
def iqr_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip every candidate to IQR fences fitted on all rows, flags included."""
    cand = tf.derived_features(screenings(spark, data_dir))
    fences = tf.fit_fences(cand, C, 1.5)
    return cand.select("id", *tf.clipped_values(fences, C))


_Q = ", ".join(f"quantile_cont({c}, 0.25) AS q1_{c}, quantile_cont({c}, 0.75) AS q3_{c}" for c in C)
_CLIP = ", ".join(
    f"CASE WHEN d.{c} < q1_{c} - 1.5 * (q3_{c} - q1_{c}) THEN q1_{c} - 1.5 * (q3_{c} - q1_{c}) "
    f"WHEN d.{c} > q3_{c} + 1.5 * (q3_{c} - q1_{c}) THEN q3_{c} + 1.5 * (q3_{c} - q1_{c}) "
    f"ELSE CAST(d.{c} AS DOUBLE) END AS {c}"
    for c in C
)
IQR_CLIP_SQL = f"""
WITH d AS (SELECT {DERIVED_SELECT_SQL} FROM screenings s),
q AS (SELECT {_Q} FROM d)
SELECT d.id, {_CLIP} FROM d, q
"""


def variance_filter(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    """Sample variance per candidate and whether it passes the threshold."""
    cand = tf.derived_features(screenings(spark, data_dir))
    rows = F.array(
        *[F.struct(F.lit(c).alias("feature"), F.lit(i + 1).alias("position"), F.var_samp(F.col(c).cast("double")).alias("variance")) for i, c in enumerate(C)]
    )
    return cand.agg(rows.alias("r")).select(F.inline("r")).withColumn(
        "kept", F.coalesce(F.col("variance") >= F.lit(threshold), F.lit(False))
    )


_VAR_UNION = "\nUNION ALL ".join(f"SELECT '{c}' AS feature, {i + 1} AS position, var_samp({c}) AS variance FROM d" for i, c in enumerate(C))
VARIANCE_FILTER_SQL = f"""
WITH d AS (SELECT {DERIVED_SELECT_SQL} FROM screenings s)
SELECT feature, CAST(position AS INTEGER) AS position, variance, coalesce(variance >= 0.01, false) AS kept
FROM ({_VAR_UNION})
"""


def correlation_filter(spark: SparkSession, data_dir: str, var_threshold: float = 0.01, corr_threshold: float = 0.90) -> DataFrame:
    """Largest |r| with any earlier variance survivor, and whether it is kept."""
    cand = tf.derived_features(screenings(spark, data_dir))
    variances = tf.fit_variances(cand, C)
    survivors = [c for c in C if tf.variance_keep(variances, var_threshold)[c]]
    max_abs = tf.fit_max_abs_r_earlier(cand, survivors)
    keep = tf.correlation_keep(max_abs, corr_threshold)
    rows = [(c, C.index(c) + 1, max_abs[c], keep[c]) for c in survivors]
    return spark.createDataFrame(rows, "feature string, position int, max_abs_r_earlier double, kept boolean")


_LONG_D = "\nUNION ALL ".join(f"SELECT rid, '{c}' AS feature, {i + 1} AS position, CAST({c} AS DOUBLE) AS value FROM d" for i, c in enumerate(C))
CORRELATION_FILTER_SQL = f"""
WITH d AS (SELECT row_number() OVER () AS rid, {DERIVED_SELECT_SQL} FROM screenings s),
l AS ({_LONG_D}),
v AS (SELECT feature, position FROM l GROUP BY feature, position HAVING coalesce(var_samp(value) >= 0.01, false)),
lv AS (SELECT l.* FROM l JOIN v USING (feature, position)),
p AS (SELECT b.feature, b.position,
             abs(CASE WHEN regr_sxx(b.value, a.value) * regr_syy(b.value, a.value) > 0
                 THEN regr_sxy(b.value, a.value) / sqrt(regr_sxx(b.value, a.value) * regr_syy(b.value, a.value)) END) AS r
      FROM lv a JOIN lv b ON a.rid = b.rid AND a.position < b.position
      GROUP BY a.feature, b.feature, b.position),
m AS (SELECT feature, max(r) AS max_abs_r_earlier FROM p GROUP BY feature)
SELECT v.feature, CAST(v.position AS INTEGER) AS position, m.max_abs_r_earlier,
       NOT coalesce(m.max_abs_r_earlier > 0.90, false) AS kept
FROM v LEFT JOIN m USING (feature)
"""


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each candidate by its mean and population std."""
    cand = tf.derived_features(screenings(spark, data_dir))
    stats = tf.fit_scaler(cand, C)
    return cand.select("id", *[tf.scale(F.col(c), *stats[c]).alias(c) for c in C])


_MS = ", ".join(f"avg({c}) AS m_{c}, CASE WHEN stddev_pop({c}) = 0 THEN 1 ELSE stddev_pop({c}) END AS s_{c}" for c in C)
_Z = ", ".join(f"(d.{c} - m_{c}) / s_{c} AS {c}" for c in C)
STANDARD_SCALE_SQL = f"""
WITH d AS (SELECT {DERIVED_SELECT_SQL} FROM screenings s),
q AS (SELECT {_MS} FROM d)
SELECT d.id, {_Z} FROM d, q
"""


def clip_and_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fences and both filters fitted on unclipped rows; clip and keep survivors."""
    cand = tf.derived_features(screenings(spark, data_dir))
    fences, _, _, kept = tf.fit_clip_and_select(cand)
    return cand.select(
        "id",
        F.array(*[F.lit(c) for c in kept]).alias("kept_features"),
        F.array(*tf.clipped_values(fences, kept)).alias("values"),
    )


# ------------------------------------------------------------------ checks
def check_no_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null cells before and after imputation; a stage passes with zero."""
    df = screenings(spark, data_dir)
    fills = tf.fit_fill_values(df)
    imputed = tf.apply_fill(df, fills)

    def total(frame: DataFrame, stage: str) -> DataFrame:
        n = sum((F.count_if(F.col(c).isNull()) for c in frame.columns), F.lit(0))
        return frame.agg(n.cast("bigint").alias("null_cells")).select(
            F.lit(stage).alias("stage"), "null_cells", (F.col("null_cells") == 0).alias("passed")
        )

    return total(df, "raw").unionByName(total(imputed, "imputed"))


_NULLS = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in fx.COHORT_COLUMNS)
_NULLS_IMP = " + ".join(
    f"count(*) FILTER (WHERE {c} IS NULL)" for c in fx.COHORT_COLUMNS if c not in fx.MEDIAN_FILL_COLUMNS + fx.MODE_FILL_COLUMNS
) + " + " + " + ".join(
    f"CASE WHEN count({c}) = 0 THEN count(*) ELSE 0 END" for c in fx.MEDIAN_FILL_COLUMNS + fx.MODE_FILL_COLUMNS
)
CHECK_NO_NULLS_SQL = f"""
SELECT 'raw' AS stage, CAST({_NULLS} AS BIGINT) AS null_cells, ({_NULLS}) = 0 AS passed FROM screenings
UNION ALL
SELECT 'imputed', CAST({_NULLS_IMP} AS BIGINT), ({_NULLS_IMP}) = 0 FROM screenings
"""


def check_class_balance(spark: SparkSession, data_dir: str, min_share: float = 0.1) -> DataFrame:
    """The smallest label share must reach ``min_share``; one class passes."""
    counts = screenings(spark, data_dir).groupBy(fx.LABEL).agg(F.count(F.lit(1)).alias("c"))
    return counts.agg(
        F.count(F.lit(1)).cast("int").alias("n_classes"),
        (F.min("c") / F.sum("c")).alias("minority_share"),
    ).withColumn("passed", F.col("minority_share") >= F.lit(min_share))


CHECK_CLASS_BALANCE_SQL = """
WITH c AS (SELECT TenYearCHD, count(*) AS k FROM screenings GROUP BY 1)
SELECT CAST(count(*) AS INTEGER) AS n_classes, min(k) / sum(k) AS minority_share, min(k) / sum(k) >= 0.1 AS passed FROM c
"""


# ------------------------------------------------------------------ hypothesis tests
def welch_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome rate by diabetes status and cholesterol by outcome, Welch t-tests."""
    df = screenings(spark, data_dir)
    a = hyp.welch_t_test(df, "chd_by_diabetes", F.col("TenYearCHD"), F.col("diabetes") == 1, F.col("diabetes") == 0)
    b = hyp.welch_t_test(df, "chol_by_chd", F.col("totChol"), F.col("TenYearCHD") == 1, F.col("TenYearCHD") == 0)
    return a.unionByName(b)


def proportion_z_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Is the outcome rate higher above age 50 than at or below it?"""
    df = screenings(spark, data_dir).where(F.col("age").isNotNull())
    return hyp.proportion_z_test(df, F.col("age") > 50, F.col("age") <= 50, F.col("TenYearCHD") == 1)
