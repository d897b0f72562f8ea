"""Leakage-safe feature transforms: fit on given rows, apply anywhere.

Fitting is always one aggregate over the fitting rows that returns
O(columns) statistics to the driver (like any MLlib estimator); applying is a
pure projection with those statistics as literals, so it pipelines into the
scan with no shuffle and scores a record the same alone or in a batch.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiorisk.functions import features as fx


# ---------------------------------------------------------------- imputation
def fit_fill_values(
    df: DataFrame,
    median_cols: list[str] = fx.MEDIAN_FILL_COLUMNS,
    mode_cols: list[str] = fx.MODE_FILL_COLUMNS,
) -> dict[str, float | None]:
    """Median (mean of the middle pair for even counts) and smallest most-frequent value."""
    aggs = [F.median(F.col(c).cast("double")).alias(c) for c in median_cols]
    aggs += [F.mode(F.col(c).cast("double"), True).alias(c) for c in mode_cols]
    row = df.agg(*aggs).first()
    return {c: (None if row[c] is None else float(row[c])) for c in list(median_cols) + list(mode_cols)}


def fill_column(name: str, fills: dict[str, float | None]) -> Column:
    value = fills.get(name)
    if value is None:
        return F.col(name)
    return F.coalesce(F.col(name), F.lit(value).cast("double"))


def apply_fill(df: DataFrame, fills: dict[str, float | None]) -> DataFrame:
    """Replace nulls in each fitted column by its fill value; other columns untouched."""
    return df.withColumns({c: fill_column(c, fills) for c in fills if c in df.columns})


# ---------------------------------------------------------------- encoding
def fit_levels(df: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """Sorted (binary order) canonical levels of each coded text column.

    Each level becomes a column, so the levels fit the driver as column names do.
    """
    out = {}
    for c in columns:
        rows = (
            df.select(fx.canonical_code(c).alias("v"))
            .where(F.col("v").isNotNull())
            .distinct()
            .orderBy("v")
            .collect()
        )
        out[c] = [r["v"] for r in rows]
    return out


def one_hot_columns(levels: dict[str, list[str]], drop_first: bool = True) -> dict[str, Column]:
    """Indicator columns <column>_<level>; null gives 0."""
    out = {}
    for c, lv in levels.items():
        for level in (lv[1:] if drop_first else lv):
            out[f"{c}_{level}"] = fx.indicator(c, level)
    return out


# ---------------------------------------------------------------- derived
def derived_features(df: DataFrame, key: str = "id") -> DataFrame:
    """id and the twenty candidate features, in candidate order, no filling."""
    cols = fx.candidate_columns()
    return df.select(F.col(key), *[cols[c].alias(c) for c in fx.CANDIDATE_FEATURES])


# ---------------------------------------------------------------- clipping
def fit_fences(df: DataFrame, columns: list[str], k: float = 1.5) -> dict[str, tuple[float | None, float | None]]:
    """Lower and upper IQR fences per column, linear-interpolation quartiles."""
    row = df.agg(
        *[F.percentile(F.col(c).cast("double"), F.array(F.lit(0.25), F.lit(0.75))).alias(f"q{i}") for i, c in enumerate(columns)]
    ).first()
    out = {}
    for i, c in enumerate(columns):
        q = row[f"q{i}"]
        if q is None or q[0] is None:
            out[c] = (None, None)
        else:
            q1, q3 = float(q[0]), float(q[1])
            out[c] = (q1 - k * (q3 - q1), q3 + k * (q3 - q1))
    return out


def clip(x: Column, lower: float | None, upper: float | None) -> Column:
    """Clip into [lower, upper]; null stays null; a null fence means no bound."""
    x = x.cast("double")
    if lower is not None:
        x = F.when(x < F.lit(lower), F.lit(lower)).otherwise(x)
    if upper is not None:
        x = F.when(x > F.lit(upper), F.lit(upper)).otherwise(x)
    return x


# ---------------------------------------------------------------- selection
def fit_variances(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    row = df.agg(*[F.var_samp(F.col(c).cast("double")).alias(f"v{i}") for i, c in enumerate(columns)]).first()
    return {c: (None if row[f"v{i}"] is None else float(row[f"v{i}"])) for i, c in enumerate(columns)}


def variance_keep(variances: dict[str, float | None], threshold: float = 0.01) -> dict[str, bool]:
    return {c: (v is not None and v >= threshold) for c, v in variances.items()}


def fit_max_abs_r_earlier(df: DataFrame, survivors: list[str]) -> dict[str, float | None]:
    """For each survivor, the largest |r| with any earlier survivor (one pass)."""
    from cardiorisk.operators.distributions import pairwise_pearson

    if len(survivors) < 2:
        return {c: None for c in survivors}
    pairs = [(survivors[i], survivors[j]) for j in range(1, len(survivors)) for i in range(j)]
    rs = {(r["col_a"], r["col_b"]): r["r"] for r in pairwise_pearson(df, pairs).collect()}
    out: dict[str, float | None] = {survivors[0]: None}
    for j in range(1, len(survivors)):
        vals = [abs(rs[(survivors[i], survivors[j])]) for i in range(j) if rs.get((survivors[i], survivors[j])) is not None]
        out[survivors[j]] = max(vals) if vals else None
    return out


def correlation_keep(max_abs: dict[str, float | None], threshold: float = 0.90) -> dict[str, bool]:
    return {c: not (v is not None and v > threshold) for c, v in max_abs.items()}


# ---------------------------------------------------------------- scaling
def fit_scaler(df: DataFrame, columns: list[str]) -> dict[str, tuple[float | None, float]]:
    """Mean and population std per column; a zero std becomes 1."""
    row = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(columns)],
    ).first()
    out = {}
    for i, c in enumerate(columns):
        m, s = row[f"m{i}"], row[f"s{i}"]
        s = 1.0 if (s is None or s == 0.0) else float(s)
        out[c] = (None if m is None else float(m), s)
    return out


def scale(x: Column, mean: float | None, std: float) -> Column:
    if mean is None:
        return F.lit(None).cast("double")
    return (x.cast("double") - F.lit(mean)) / F.lit(std)


# ---------------------------------------------------------------- fitted preparation
@dataclass
class FeaturePrep:
    """Everything fitted on training rows that scoring replays, O(features)."""

    fills: dict[str, float | None] = field(default_factory=dict)
    fences: dict[str, tuple[float | None, float | None]] = field(default_factory=dict)
    variances: dict[str, float | None] = field(default_factory=dict)
    max_abs_r: dict[str, float | None] = field(default_factory=dict)
    kept: list[str] = field(default_factory=list)
    scaler: dict[str, tuple[float | None, float]] = field(default_factory=dict)

    def to_dict(self) -> dict:
        return asdict(self)

    @staticmethod
    def from_dict(d: dict) -> "FeaturePrep":
        return FeaturePrep(
            fills=dict(d["fills"]),
            fences={k: tuple(v) for k, v in d["fences"].items()},
            variances=dict(d.get("variances", {})),
            max_abs_r=dict(d.get("max_abs_r", {})),
            kept=list(d["kept"]),
            scaler={k: tuple(v) for k, v in d["scaler"].items()},
        )


def fit_clip_and_select(
    candidates: DataFrame,
    columns: list[str] = fx.CANDIDATE_FEATURES,
    k: float = 1.5,
    var_threshold: float = 0.01,
    corr_threshold: float = 0.90,
) -> tuple[dict, dict, dict, list[str]]:
    """Fences, variance filter and correlation filter, all on unclipped rows."""
    fences = fit_fences(candidates, columns, k)
    variances = fit_variances(candidates, columns)
    survivors = [c for c, keep in variance_keep(variances, var_threshold).items() if keep]
    max_abs = fit_max_abs_r_earlier(candidates, survivors)
    kept = [c for c in survivors if correlation_keep(max_abs, corr_threshold)[c]]
    return fences, variances, max_abs, kept


def clipped_values(fences: dict, columns: list[str]) -> list[Column]:
    return [clip(F.col(c), *fences.get(c, (None, None))).alias(c) for c in columns]


def fit_feature_prep(train_raw: DataFrame, key: str = "id") -> FeaturePrep:
    """Fit fills, fences, selection and scaling on raw training rows only."""
    raw = train_raw.persist()
    fills = fit_fill_values(raw)
    # The candidates are read by four fitting aggregates: keep them in memory.
    cand = derived_features(apply_fill(raw, fills), key).persist()
    fences, variances, max_abs, kept = fit_clip_and_select(cand)
    clipped = cand.select(*clipped_values(fences, kept))
    scaler = fit_scaler(clipped, kept)
    cand.unpersist()
    raw.unpersist()
    return FeaturePrep(fills, fences, variances, max_abs, kept, scaler)


def prepared_features(prep: FeaturePrep) -> Column:
    """The scaled kept features of raw cohort rows, as one array column."""
    filled = {c: fill_column(c, prep.fills) for c in prep.fills}
    exprs = fx.candidate_columns(filled)
    out = []
    for c in prep.kept:
        lo, hi = prep.fences.get(c, (None, None))
        m, s = prep.scaler[c]
        out.append(scale(clip(exprs[c], lo, hi), m, s))
    return F.array(*out)
