"""Column rules for the clinical feature chain.

Everything here is a pure column expression: no state, no shuffle, nothing
that depends on other rows, so a record gets the same values alone, in a
batch or on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw cohort columns, in table order.
COHORT_COLUMNS = [
    "id", "age", "education", "sex", "is_smoking", "cigsPerDay", "BPMeds",
    "prevalentStroke", "prevalentHyp", "diabetes", "totChol", "sysBP", "diaBP",
    "BMI", "heartRate", "glucose", "TenYearCHD",
]
KEY = "id"
LABEL = "TenYearCHD"

# The twenty candidate model features, in the order later steps rely on.
CANDIDATE_FEATURES = [
    "age", "education", "cigsPerDay", "BPMeds", "prevalentStroke", "prevalentHyp",
    "diabetes", "totChol", "BMI", "heartRate", "glucose", "sex_M", "is_smoking_YES",
    "pulsePressure", "ag_age_40_50", "ag_age_50_60", "ag_age_60plus", "is_obese",
    "is_overweight", "smoking_intensity",
]

# Continuous measurements used by the profiling reports.
CONTINUOUS_MEASUREMENTS = [
    "age", "cigsPerDay", "totChol", "sysBP", "diaBP", "BMI", "heartRate", "glucose",
]

# Fill rules: median for measurements, most frequent value for coded columns.
MEDIAN_FILL_COLUMNS = ["glucose", "totChol", "cigsPerDay", "BMI", "heartRate"]
MODE_FILL_COLUMNS = ["education", "BPMeds"]

# Columns that get ln(1 + max(x, 0)) to reduce skew.
LOG_COLUMNS = ["cigsPerDay", "totChol", "BMI", "heartRate", "glucose", "pulsePressure"]

# Age band edges 0, 40, 50, 60, 100, closed on the right; the youngest band is
# the baseline and gets no column.
AGE_BANDS = [("ag_age_40_50", 40.0, 50.0), ("ag_age_50_60", 50.0, 60.0), ("ag_age_60plus", 60.0, 100.0)]


def canonical_code(col: Column | str) -> Column:
    """Trim surrounding white space and upper-case a coded text value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def indicator(col: Column | str, level: str) -> Column:
    """1 where the canonical value equals ``level``, else 0 (null gives 0)."""
    return F.coalesce((canonical_code(col) == F.lit(level)).cast("int"), F.lit(0))


def age_band(age: Column, low: float, high: float) -> Column:
    return F.when((age > F.lit(low)) & (age <= F.lit(high)), F.lit(1)).otherwise(F.lit(0))


def is_obese(bmi: Column) -> Column:
    return F.when(bmi >= F.lit(30.0), F.lit(1)).otherwise(F.lit(0))


def is_overweight(bmi: Column) -> Column:
    return F.when((bmi >= F.lit(25.0)) & (bmi < F.lit(30.0)), F.lit(1)).otherwise(F.lit(0))


def smoking_intensity(smoking: Column | str, cigs: Column | str) -> Column:
    c = F.col(cigs) if isinstance(cigs, str) else cigs
    return indicator(smoking, "YES").cast("double") * c


def log1p_floor0(x: Column) -> Column:
    """ln(1 + max(x, 0)); null stays null."""
    return F.log1p(F.when(x < F.lit(0.0), F.lit(0.0)).otherwise(x))


def candidate_columns(inputs: dict[str, Column] | None = None, log_scale: bool = True) -> dict[str, Column]:
    """Expressions for the twenty candidates from raw cohort columns.

    ``inputs`` may replace any raw column by another expression (for example
    its filled value).  No filling happens otherwise: nulls propagate.
    ``smoking_intensity`` uses the unlogged cigarettes per day.
    """
    src = {c: F.col(c) for c in COHORT_COLUMNS}
    src.update(inputs or {})
    age, bmi, cigs = src["age"], src["BMI"], src["cigsPerDay"]
    raw = {
        "age": age,
        "education": src["education"],
        "cigsPerDay": cigs,
        "BPMeds": src["BPMeds"],
        "prevalentStroke": src["prevalentStroke"],
        "prevalentHyp": src["prevalentHyp"],
        "diabetes": src["diabetes"],
        "totChol": src["totChol"],
        "BMI": bmi,
        "heartRate": src["heartRate"],
        "glucose": src["glucose"],
        "sex_M": indicator(src["sex"], "M"),
        "is_smoking_YES": indicator(src["is_smoking"], "YES"),
        "pulsePressure": src["sysBP"] - src["diaBP"],
        "ag_age_40_50": age_band(age, 40.0, 50.0),
        "ag_age_50_60": age_band(age, 50.0, 60.0),
        "ag_age_60plus": age_band(age, 60.0, 100.0),
        "is_obese": is_obese(bmi),
        "is_overweight": is_overweight(bmi),
        "smoking_intensity": smoking_intensity(src["is_smoking"], cigs),
    }
    if log_scale:
        for name in LOG_COLUMNS:
            raw[name] = log1p_floor0(raw[name])
    return raw


def utc_month(ts: Column | str) -> Column:
    """Calendar month (yyyy-MM) of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    day = F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))
    return F.date_format(day, "yyyy-MM")
