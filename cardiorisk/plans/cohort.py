"""Cohort profiling jobs over the raw ``screenings`` table.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.  The SQL
constants beside them state the same result in plain SQL over the raw
tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiorisk.functions import features as fx
from cardiorisk.operators import distributions as dist
from cardiorisk.operators import profile as prof
from cardiorisk.sources.tables import screenings

CATEGORICAL_COLUMNS = ["sex", "is_smoking", "education", "BPMeds", "prevalentStroke", "prevalentHyp", "diabetes"]


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape and column types of the cohort table."""
    return prof.table_overview(screenings(spark, data_dir))


TABLE_OVERVIEW_SQL = """
SELECT CAST(c.ordinal_position AS INTEGER) AS position, c.column_name,
       CASE c.data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
            WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(c.data_type) END AS data_type,
       (SELECT count(*) FROM screenings) AS row_count,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'screenings') AS INTEGER) AS column_count
FROM information_schema.columns c WHERE c.table_name = 'screenings'
"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last five rows in key order."""
    return prof.preview_rows(screenings(spark, data_dir))


_ALL = "id, age, education, sex, is_smoking, cigsPerDay, BPMeds, prevalentStroke, prevalentHyp, diabetes, totChol, sysBP, diaBP, BMI, heartRate, glucose, TenYearCHD"
_ASC = ", ".join(f"{c} ASC NULLS FIRST" for c in _ALL.split(", "))
_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in _ALL.split(", "))

PREVIEW_ROWS_SQL = f"""
WITH h AS (SELECT * FROM screenings ORDER BY {_ASC} LIMIT 5),
     t AS (SELECT * FROM screenings ORDER BY {_DESC} LIMIT 5)
SELECT 'head' AS "end", CAST(row_number() OVER (ORDER BY {_ASC}) AS INTEGER) AS rank, {_ALL} FROM h
UNION ALL
SELECT 'tail' AS "end", CAST(row_number() OVER (ORDER BY {_ASC}) AS INTEGER) AS rank, {_ALL} FROM t
"""


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and percent per column with nulls, largest first."""
    return prof.missing_profile(screenings(spark, data_dir))


_NULL_UNION = "\nUNION ALL ".join(
    f"SELECT {i} AS pos, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) AS n FROM screenings"
    for i, c in enumerate(_ALL.split(", "))
)
MISSING_PROFILE_SQL = f"""
WITH u AS ({_NULL_UNION})
SELECT column_name, CAST(null_count AS BIGINT) AS null_count, round(100.0 * null_count / n, 2) AS null_percent
FROM u WHERE null_count > 0 ORDER BY null_count DESC, pos
"""


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count per combination of missing columns."""
    return prof.missing_patterns(screenings(spark, data_dir))


_PATTERN = " || ".join(f"CASE WHEN {c} IS NULL THEN '1' ELSE '0' END" for c in _ALL.split(", "))
MISSING_PATTERNS_SQL = f"""
WITH p AS (SELECT {_PATTERN} AS pattern FROM screenings)
SELECT pattern, count(*) AS row_count,
       CAST(length(pattern) - length(replace(pattern, '1', '')) AS INTEGER) AS null_columns
FROM p GROUP BY pattern
"""


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows with and without the key."""
    return prof.duplicate_count(screenings(spark, data_dir))


_NO_ID = _ALL.replace("id, ", "", 1)
DUPLICATE_COUNT_SQL = f"""
SELECT 'with_id' AS scope, CAST((SELECT count(*) FROM screenings) - (SELECT count(*) FROM (SELECT DISTINCT {_ALL} FROM screenings)) AS BIGINT) AS duplicate_rows
UNION ALL
SELECT 'without_id', CAST((SELECT count(*) FROM screenings) - (SELECT count(*) FROM (SELECT DISTINCT {_NO_ID} FROM screenings)) AS BIGINT)
"""


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of every column except the key."""
    return prof.describe_columns(screenings(spark, data_dir))


_NUMERIC = ["age", "education", "cigsPerDay", "BPMeds", "prevalentStroke", "prevalentHyp", "diabetes", "totChol", "sysBP", "diaBP", "BMI", "heartRate", "glucose", "TenYearCHD"]
_DESC_NUM = "\nUNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
       quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max,
       CAST(NULL AS BIGINT) AS "unique", CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq FROM screenings"""
    for c in _NUMERIC
)
_DESC_TXT = "\nUNION ALL ".join(
    f"""SELECT '{c}', (SELECT count({c}) FROM screenings), NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       (SELECT count(DISTINCT {c}) FROM screenings),
       (SELECT v FROM (SELECT {c} AS v, count(*) AS k FROM screenings WHERE {c} IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1),
       (SELECT max(k) FROM (SELECT count(*) AS k FROM screenings WHERE {c} IS NOT NULL GROUP BY {c}))"""
    for c in ["sex", "is_smoking"]
)
DESCRIBE_COLUMNS_SQL = f"""
{_DESC_NUM}
UNION ALL {_DESC_TXT}
"""


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each label value."""
    return prof.class_distribution(screenings(spark, data_dir))


CLASS_DISTRIBUTION_SQL = """
SELECT TenYearCHD AS label, count(*) AS row_count, 100.0 * count(*) / sum(count(*)) OVER () AS percent
FROM screenings GROUP BY TenYearCHD ORDER BY label
"""


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null values per column, smallest first."""
    return prof.distinct_count_report(screenings(spark, data_dir))


_DISTINCT_UNION = "\nUNION ALL ".join(
    f"SELECT {i} AS pos, '{c}' AS column_name, count(DISTINCT {c}) AS distinct_count FROM screenings"
    for i, c in enumerate(_ALL.split(", "))
)
DISTINCT_COUNTS_SQL = f"""
SELECT column_name, CAST(distinct_count AS BIGINT) AS distinct_count FROM ({_DISTINCT_UNION}) ORDER BY distinct_count, pos
"""


def infer_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical or continuous, from the number of distinct values."""
    return prof.infer_column_roles(screenings(spark, data_dir))


INFER_COLUMN_ROLES_SQL = f"""
SELECT column_name, CAST(distinct_count AS BIGINT) AS distinct_count,
       CASE WHEN distinct_count < 5 THEN 'categorical' ELSE 'continuous' END AS role
FROM ({_DISTINCT_UNION}) WHERE column_name <> 'id'
"""


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with and without the outcome per categorical value."""
    return prof.category_counts(screenings(spark, data_dir), CATEGORICAL_COLUMNS)


_CAT_UNION = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, TenYearCHD AS y FROM screenings WHERE {c} IS NOT NULL"
    for c in CATEGORICAL_COLUMNS
)
CATEGORY_COUNTS_SQL = f"""
SELECT column_name, value, count(*) FILTER (WHERE y = 0) AS count_0, count(*) FILTER (WHERE y = 1) AS count_1
FROM ({_CAT_UNION}) GROUP BY column_name, value
"""


def crosstab_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome share within each blood-pressure-medication value."""
    return prof.crosstab_rates(screenings(spark, data_dir), "BPMeds")


CROSSTAB_RATES_SQL = """
SELECT BPMeds AS category, TenYearCHD AS label,
       count(*) / sum(count(*)) OVER (PARTITION BY BPMeds) AS share
FROM screenings WHERE BPMeds IS NOT NULL GROUP BY BPMeds, TenYearCHD
"""


def crosstab_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each diabetes-by-outcome cell as a percent of all rows."""
    return prof.crosstab_percent(screenings(spark, data_dir), "diabetes")


CROSSTAB_PERCENT_SQL = """
SELECT diabetes AS category, TenYearCHD AS label, 100.0 * count(*) / sum(count(*)) OVER () AS percent
FROM screenings GROUP BY diabetes, TenYearCHD
"""


def select_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric feature columns, without key and label."""
    return prof.select_by_role(screenings(spark, data_dir))


SELECT_BY_ROLE_SQL = """
SELECT age, education, cigsPerDay, BPMeds, prevalentStroke, prevalentHyp, diabetes, totChol, sysBP, diaBP, BMI, heartRate, glucose
FROM screenings
"""


def cohort_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diabetic patients over 50 with a glucose reading."""
    return prof.cohort_filter(screenings(spark, data_dir), {"diabetes": 1}, {"age": 50.0}, ["glucose"])


COHORT_FILTER_SQL = """
SELECT * FROM screenings WHERE diabetes = 1 AND age > 50 AND glucose IS NOT NULL
"""


# ------------------------------------------------------------------ distributions
def class_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin density histogram per measurement and outcome class."""
    return dist.class_histogram(screenings(spark, data_dir), fx.CONTINUOUS_MEASUREMENTS, 30)


def _long_sql(cols: list[str], with_label: bool = True) -> str:
    lab = "TenYearCHD AS label, " if with_label else ""
    return "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, {lab}CAST({c} AS DOUBLE) AS value FROM screenings WHERE {c} IS NOT NULL" for c in cols
    )


_LONG = _long_sql(fx.CONTINUOUS_MEASUREMENTS)
CLASS_HISTOGRAM_SQL = f"""
WITH v AS ({_LONG}),
s0 AS (SELECT column_name, label, count(*) AS n, min(value) AS vmin, max(value) AS vmax, avg(value) AS class_mean FROM v GROUP BY 1, 2),
s AS (SELECT column_name, label, n, class_mean,
             CASE WHEN vmin = vmax THEN vmin - 0.5 ELSE vmin END AS lo,
             CASE WHEN vmin = vmax THEN vmax + 0.5 ELSE vmax END AS hi FROM s0),
s2 AS (SELECT *, (hi - lo) / 30.0 AS w FROM s),
b AS (SELECT v.column_name, v.label, len(list_filter(range(1, 30), lambda k: value >= lo + k * w)) + 1 AS bin
      FROM v JOIN s2 USING (column_name, label)),
c AS (SELECT column_name, label, bin, count(*) AS row_count FROM b GROUP BY 1, 2, 3),
g AS (SELECT s2.*, CAST(bin AS INTEGER) AS bin FROM s2, range(1, 31) t(bin))
SELECT g.column_name, g.label, g.bin, lo + (g.bin - 1) * w AS bin_start, lo + g.bin * w AS bin_end,
       CAST(coalesce(c.row_count, 0) AS BIGINT) AS row_count, coalesce(c.row_count, 0) / (n * w) AS density, class_mean
FROM g LEFT JOIN c ON g.column_name = c.column_name AND g.label = c.label AND g.bin = c.bin
"""


def class_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density curve per measurement and outcome class."""
    return dist.class_kde(screenings(spark, data_dir), fx.CONTINUOUS_MEASUREMENTS, 1000)


CLASS_KDE_SQL = f"""
WITH v AS ({_LONG}),
d AS (SELECT column_name, label, value, count(*) AS mult FROM v GROUP BY 1, 2, 3),
s AS (SELECT column_name, label, count(*) AS n, stddev_samp(value) AS s, min(value) AS vmin, max(value) AS vmax
      FROM v GROUP BY 1, 2 HAVING count(*) >= 2 AND stddev_samp(value) > 0),
g AS (SELECT column_name, label, n, s * pow(n, -0.2) AS h, CAST(p AS INTEGER) AS point,
             (vmin - (vmax - vmin) / 2) + p * ((vmax - vmin) * 2 / 999.0) AS x
      FROM s, range(0, 1000) t(p))
SELECT g.column_name, g.label, g.point, g.x,
       sum(d.mult * exp(-pow(g.x - d.value, 2) / (2 * g.h * g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN d ON g.column_name = d.column_name AND g.label = d.label
GROUP BY g.column_name, g.label, g.point, g.x, g.n, g.h
"""


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures per measurement and outcome class."""
    return dist.box_stats(screenings(spark, data_dir), fx.CONTINUOUS_MEASUREMENTS)


BOX_STATS_SQL = f"""
WITH v AS ({_LONG}),
q AS (SELECT column_name, label, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM v GROUP BY 1, 2),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q)
SELECT f.column_name, f.label, q1, median, q3,
       min(value) FILTER (WHERE value >= lf) AS whisker_low,
       max(value) FILTER (WHERE value <= hf) AS whisker_high,
       count(*) FILTER (WHERE value < lf OR value > hf) AS outlier_count
FROM v JOIN f USING (column_name, label)
GROUP BY f.column_name, f.label, q1, median, q3
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of every numeric column pair."""
    df = screenings(spark, data_dir)
    return dist.correlation_matrix(df, prof.numeric_columns(df, ("id",)))


_CORR_NUM = _NUMERIC
_CORR_UNION = "\nUNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, regr_sxy({b}, {a}) AS sxy, regr_sxx({b}, {a}) AS sxx, regr_syy({b}, {a}) AS syy FROM screenings"
    for a in _CORR_NUM for b in _CORR_NUM
)
CORRELATION_MATRIX_SQL = f"""
WITH m AS ({_CORR_UNION})
SELECT col_a, col_b, CASE WHEN sxx * syy > 0 THEN sxy / sqrt(sxx * syy) END AS r,
       abs(CASE WHEN sxx * syy > 0 THEN sxy / sqrt(sxx * syy) END) AS abs_r
FROM m
"""


def target_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each numeric column's correlation with the outcome and its least-squares line."""
    df = screenings(spark, data_dir)
    return dist.target_trend(df, prof.numeric_columns(df, ("id",)))


_TREND_UNION = "\nUNION ALL ".join(
    f"""SELECT '{c}' AS column_name, regr_count(TenYearCHD, {c}) AS n, regr_sxy(TenYearCHD, {c}) AS sxy,
       regr_sxx(TenYearCHD, {c}) AS sxx, regr_syy(TenYearCHD, {c}) AS syy,
       regr_avgx(TenYearCHD, {c}) AS mx, regr_avgy(TenYearCHD, {c}) AS my FROM screenings"""
    for c in _NUMERIC
)
TARGET_TREND_SQL = f"""
WITH m AS ({_TREND_UNION})
SELECT column_name, CAST(n AS BIGINT) AS n,
       CASE WHEN sxx * syy > 0 THEN sxy / sqrt(sxx * syy) END AS r,
       CASE WHEN sxx > 0 THEN sxy / sxx END AS slope,
       CASE WHEN sxx > 0 THEN my - (sxy / sxx) * mx END AS intercept
FROM m
"""


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR outlier fences and counts per measurement, worst first."""
    return dist.outlier_report(screenings(spark, data_dir), fx.CONTINUOUS_MEASUREMENTS)


_OUT_UNION = "\nUNION ALL ".join(
    f"""SELECT {i} AS pos, '{c}' AS feature, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3,
       (SELECT count(*) FROM screenings) AS n FROM screenings"""
    for i, c in enumerate(fx.CONTINUOUS_MEASUREMENTS)
)
OUTLIER_REPORT_SQL = f"""
WITH q AS ({_OUT_UNION}),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_limit, q3 + 1.5 * (q3 - q1) AS upper_limit FROM q),
v AS ({_long_sql(fx.CONTINUOUS_MEASUREMENTS, False)}),
c AS (SELECT f.feature, count(*) FILTER (WHERE value < lower_limit OR value > upper_limit) AS k
      FROM f JOIN v ON v.column_name = f.feature GROUP BY f.feature)
SELECT f.feature, lower_limit, upper_limit, iqr, CAST(coalesce(k, 0) AS BIGINT) AS total_outliers,
       round(100.0 * coalesce(k, 0) / n, 2) AS percentage_outliers
FROM f LEFT JOIN c USING (feature) ORDER BY percentage_outliers DESC, pos
"""


def qq_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal probability plot points and fitted line per measurement."""
    return dist.qq_normal(screenings(spark, data_dir), fx.CONTINUOUS_MEASUREMENTS)


def power_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straightness of the normal probability plot for transforms of pulse pressure."""
    return dist.power_transforms(screenings(spark, data_dir))


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """2-D bin counts per pair of measurements and outcome class."""
    return dist.pair_density(screenings(spark, data_dir), fx.CONTINUOUS_MEASUREMENTS, 20)


_PAIRS = [(a, b) for i, a in enumerate(fx.CONTINUOUS_MEASUREMENTS) for b in fx.CONTINUOUS_MEASUREMENTS[i + 1:]]
_PAIR_UNION = "\nUNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, TenYearCHD AS label, CAST({a} AS DOUBLE) AS a, CAST({b} AS DOUBLE) AS b FROM screenings WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
    for a, b in _PAIRS
)
PAIR_DENSITY_SQL = f"""
WITH v AS ({_PAIR_UNION}),
r AS (SELECT col_a, col_b, min(a) AS alo, max(a) AS ahi, min(b) AS blo, max(b) AS bhi FROM v GROUP BY 1, 2),
c AS (SELECT v.col_a, v.col_b, label,
        CASE WHEN ahi = alo THEN 1 ELSE len(list_filter(range(1, 20), lambda k: a >= alo + k * ((ahi - alo) / 20.0))) + 1 END AS bin_a,
        CASE WHEN bhi = blo THEN 1 ELSE len(list_filter(range(1, 20), lambda k: b >= blo + k * ((bhi - blo) / 20.0))) + 1 END AS bin_b
      FROM v JOIN r USING (col_a, col_b))
SELECT col_a, col_b, label, bin_a, bin_b, count(*) AS row_count FROM c GROUP BY 1, 2, 3, 4, 5
"""


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of each measurement for very large cohorts."""
    return dist.approx_quartiles(screenings(spark, data_dir), fx.CONTINUOUS_MEASUREMENTS)


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploratory profile before training, as one long report table.

    Sections: overview (rows, columns), missing (nulls per column),
    duplicates (with and without the key), class_balance (share per label),
    describe (moments and quartiles of numeric columns) and label_correlation
    (Pearson r with the outcome).  Rows: (section, column_name, statistic, value).
    """
    df = screenings(spark, data_dir)

    def long(frame: DataFrame, section: str, name_col, stats: list[str]) -> DataFrame:
        name = name_col if not isinstance(name_col, str) else F.col(name_col).cast("string")
        return frame.select(
            F.lit(section).alias("section"),
            name.alias("column_name"),
            F.inline(F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(s).cast("double").alias("value")) for s in stats])),
        )

    overview = prof.table_overview(df).where(F.col("position") == 1)
    parts = [
        long(overview, "overview", F.lit(None).cast("string"), ["row_count", "column_count"]),
        long(prof.missing_profile(df), "missing", "column_name", ["null_count", "null_percent"]),
        long(prof.duplicate_count(df), "duplicates", "scope", ["duplicate_rows"]),
        long(prof.class_distribution(df), "class_balance", "label", ["row_count", "percent"]),
        long(prof.describe_columns(df).where(F.col("mean").isNotNull()), "describe", "column_name",
             ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]),
        long(dist.target_trend(df, prof.numeric_columns(df, ("id", fx.LABEL))), "label_correlation", "column_name", ["n", "r"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _poly_sql(coeffs: list[float], x: str) -> str:
    acc = repr(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        acc = f"({acc}) * {x} + {c!r}"
    return acc


def _norm_ppf_sql(p: str) -> str:
    """The AS241 normal quantile as a SQL expression of ``p``."""
    from cardiorisk.functions import stats as st

    q = f"({p} - 0.5)"
    rc = f"(0.180625 - {q} * {q})"
    central = f"{q} * ({_poly_sql(st.AS241_A, rc)}) / ({_poly_sql(st.AS241_B, rc)})"
    root = f"sqrt(-ln(CASE WHEN {q} <= 0 THEN {p} ELSE 1 - {p} END))"
    mid = f"({root} - 1.6)"
    far = f"({root} - 5.0)"
    tail = (
        f"CASE WHEN {root} <= 5.0 THEN ({_poly_sql(st.AS241_C, mid)}) / ({_poly_sql(st.AS241_D, mid)}) "
        f"ELSE ({_poly_sql(st.AS241_E, far)}) / ({_poly_sql(st.AS241_F, far)}) END"
    )
    return f"CASE WHEN abs({q}) <= 0.425 THEN {central} WHEN {q} < 0 THEN -({tail}) ELSE {tail} END"


_FILLIBEN = (
    "CASE WHEN i = n THEN pow(0.5, 1.0 / n) WHEN i = 1 THEN 1 - pow(0.5, 1.0 / n) "
    "ELSE (i - 0.3175) / (n + 0.365) END"
)

QQ_NORMAL_SQL = f"""
WITH v AS ({_long_sql(fx.CONTINUOUS_MEASUREMENTS, False)}),
r AS (SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value) AS i,
             count(*) OVER (PARTITION BY column_name) AS n FROM v),
m AS (SELECT column_name, value, i, {_FILLIBEN} AS mp FROM r),
t AS (SELECT column_name, CAST(i AS BIGINT) AS position, {_norm_ppf_sql('mp')} AS theoretical, value AS observed FROM m),
f AS (SELECT column_name, regr_slope(observed, theoretical) AS slope, regr_intercept(observed, theoretical) AS intercept,
             corr(observed, theoretical) AS r FROM t GROUP BY column_name)
SELECT t.column_name, position, theoretical, observed, slope, intercept, r FROM t JOIN f USING (column_name)
"""

POWER_TRANSFORMS_SQL = f"""
WITH x AS (SELECT sysBP - diaBP AS x FROM screenings WHERE sysBP IS NOT NULL AND diaBP IS NOT NULL),
v AS (SELECT 'identity' AS transform, x AS value FROM x
      UNION ALL SELECT 'log', ln(x + 1) FROM x WHERE x + 1 > 0
      UNION ALL SELECT 'reciprocal', 1 / (x + 1) FROM x WHERE x + 1 <> 0
      UNION ALL SELECT 'sqrt', sqrt(x) FROM x WHERE x >= 0
      UNION ALL SELECT 'root', pow(x, 1 / 1.2) FROM x WHERE x >= 0),
r AS (SELECT transform, value, row_number() OVER (PARTITION BY transform ORDER BY value) AS i,
             count(*) OVER (PARTITION BY transform) AS n FROM v),
m AS (SELECT transform, value, {_FILLIBEN} AS mp, n FROM r),
t AS (SELECT transform, n, {_norm_ppf_sql('mp')} AS theoretical, value AS observed FROM m)
SELECT transform, CAST(max(n) AS BIGINT) AS n, regr_slope(observed, theoretical) AS slope,
       regr_intercept(observed, theoretical) AS intercept, corr(observed, theoretical) AS r
FROM t GROUP BY transform
"""
