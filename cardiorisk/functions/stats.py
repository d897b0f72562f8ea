"""Distribution functions for tests and probability plots.

``norm_ppf`` is a pure column expression (runs inside whole-stage codegen).
The tail probabilities of the normal and Student's t distributions need
``erfc`` and the regularised incomplete beta function, which Spark lacks;
they are vectorised pandas UDFs that only ever see the handful of aggregated
rows a test produces, never the raw rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Coefficients of Wichura's algorithm AS241 (Applied Statistics 37(3), 1988),
# the percentage points of the normal distribution, accurate to about 1e-16.
# Central region |p - 0.5| <= 0.425: numerator and denominator in r = 0.180625 - q^2.
AS241_A = [3.387132872796366608, 133.14166789178437745, 1971.5909503065514427,
           13731.693765509461125, 45921.953931549871457, 67265.770927008700853,
           33430.575583588128105, 2509.0809287301226727]
AS241_B = [1.0, 42.313330701600911252, 687.1870074920579083, 5394.1960214247511077,
           21213.794301586595867, 39307.89580009271061, 28729.085735721942674,
           5226.495278852854561]
# Intermediate tail, r = sqrt(-ln(min(p, 1 - p))) - 1.6 when that root is <= 5.
AS241_C = [1.42343711074968357734, 4.6303378461565452959, 5.7694972214606914055,
           3.64784832476320460504, 1.27045825245236838258, 0.24178072517745061177,
           0.0227238449892691845833, 7.7454501427834140764e-4]
AS241_D = [1.0, 2.05319162663775882187, 1.6763848301838038494, 0.68976733498510000455,
           0.14810397642748007459, 0.0151986665636164571966, 5.475938084995344946e-4,
           1.05075007164441684324e-9]
# Far tail, r = sqrt(-ln(min(p, 1 - p))) - 5.
AS241_E = [6.6579046435011037772, 5.4637849111641143699, 1.7848265399172913358,
           0.29656057182850489123, 0.026532189526576123093, 0.0012426609473880784386,
           2.71155556874348757815e-5, 2.01033439929228813265e-7]
AS241_F = [1.0, 0.59983220655588793769, 0.13692988092273580531, 0.0148753612908506148525,
           7.868691311456132591e-4, 1.8463183175100546818e-5, 1.4215117583164458887e-7,
           2.04426310338993978564e-15]


def _poly(coeffs: list[float], x: Column) -> Column:
    """Horner evaluation of sum(coeffs[k] * x^k)."""
    acc = F.lit(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def norm_ppf(p: Column) -> Column:
    """Standard normal quantile of ``p`` in (0, 1), as a column expression."""
    q = p - F.lit(0.5)
    r_central = F.lit(0.180625) - q * q
    central = q * _poly(AS241_A, r_central) / _poly(AS241_B, r_central)
    tail_p = F.when(q <= F.lit(0.0), p).otherwise(F.lit(1.0) - p)
    root = F.sqrt(-F.log(tail_p))
    mid_r = root - F.lit(1.6)
    far_r = root - F.lit(5.0)
    tail = F.when(root <= F.lit(5.0), _poly(AS241_C, mid_r) / _poly(AS241_D, mid_r)).otherwise(
        _poly(AS241_E, far_r) / _poly(AS241_F, far_r)
    )
    signed_tail = F.when(q < F.lit(0.0), -tail).otherwise(tail)
    return F.when(F.abs(q) <= F.lit(0.425), central).otherwise(signed_tail)


def norm_ppf_scalar(p: float) -> float:
    """Scalar twin of :func:`norm_ppf` for tests."""
    from statistics import NormalDist

    return NormalDist().inv_cdf(p)


def normal_upper_tail(z: float) -> float:
    """P(Z > z) for a standard normal Z."""
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction for the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1.0 / d
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b), the regularised incomplete beta function."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (
        math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    )
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def student_t_two_sided(t: float, df: float) -> float:
    """Two-sided tail probability P(|T| > |t|) of Student's t with ``df``."""
    if t is None or df is None or math.isnan(t) or math.isnan(df) or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    if df > 1e6:  # the continued fraction is slow to settle here; the normal tail is within 1e-12
        return 2.0 * normal_upper_tail(abs(t) * (1.0 - 0.25 / df) / math.sqrt(1.0 + t * t / (2.0 * df)))
    x = df / (df + t * t)
    return regularized_beta(df / 2.0, 0.5, x)


@F.pandas_udf(T.DoubleType())
def t_two_sided_p(t: pd.Series, df: pd.Series) -> pd.Series:
    out = [
        None if (pd.isna(a) or pd.isna(b)) else student_t_two_sided(float(a), float(b))
        for a, b in zip(t, df)
    ]
    return pd.Series(out, dtype="float64")


@F.pandas_udf(T.DoubleType())
def normal_sf(z: pd.Series) -> pd.Series:
    vals = z.to_numpy(dtype="float64", na_value=np.nan)
    out = np.array([np.nan if np.isnan(v) else normal_upper_tail(v) for v in vals])
    return pd.Series(out, dtype="float64")
