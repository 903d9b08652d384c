"""Tail probabilities for drift tests, applied to small per-column aggregate tables.

These run as a pandas UDF over one row per compared column, never over the data.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ks_q(lam: float) -> float:
    """Kolmogorov's Q(lambda) = 2 sum_{k>=1} (-1)^(k-1) exp(-2 k^2 lambda^2), clamped to [0, 1]."""
    if lam is None or math.isnan(lam):
        return float("nan")
    if lam <= 0:
        return 1.0
    if lam < 1.0:
        # Equivalent theta-function form, which converges fast for small lambda.
        s = sum(math.exp(-((2 * k - 1) ** 2) * math.pi**2 / (8 * lam * lam)) for k in range(1, 60))
        return min(1.0, max(0.0, 1.0 - math.sqrt(2 * math.pi) / lam * s))
    s = sum((-1) ** (k - 1) * math.exp(-2 * k * k * lam * lam) for k in range(1, 101))
    return min(1.0, max(0.0, 2.0 * s))


def normal_two_sided(z: float) -> float:
    """P(|Z| >= |z|) for a standard normal Z."""
    return math.erfc(abs(z) / math.sqrt(2.0))


def _gamma_series(a: float, x: float) -> float:
    term = total = 1.0 / a
    ap = a
    for _ in range(10_000):
        ap += 1.0
        term *= x / ap
        total += term
        if abs(term) < abs(total) * 1e-16:
            break
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _gamma_fraction(a: float, x: float) -> float:
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def chi2_sf(stat: float, dof: float) -> float:
    """Survival function of the chi-squared distribution: the regularized upper incomplete gamma."""
    if stat is None or dof is None or math.isnan(stat) or dof <= 0:
        return float("nan")
    a, x = dof / 2.0, stat / 2.0
    if x <= 0:
        return 1.0
    if x < a + 1.0:
        return max(0.0, 1.0 - _gamma_series(a, x))
    return min(1.0, _gamma_fraction(a, x))


@F.pandas_udf(T.DoubleType())
def ks_p_udf(lam: pd.Series) -> pd.Series:
    return lam.map(ks_q)


@F.pandas_udf(T.DoubleType())
def z_p_udf(z: pd.Series) -> pd.Series:
    return z.map(lambda v: float("nan") if v is None or pd.isna(v) else normal_two_sided(v))


@F.pandas_udf(T.DoubleType())
def chi2_p_udf(stat: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([chi2_sf(s, d) for s, d in zip(stat, dof)])
