"""Upper-tail probabilities of the F and chi-square distributions.

They are evaluated on one aggregated row per test, after Spark has computed the sufficient
statistics, through an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, count, takewhile

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

def continued_fraction(terms: Iterator[tuple[float, float]], tolerance: float = 1e-15) -> float:
    """b0 + a1 / (b1 + a2 / (b2 + ...)) for ``terms`` (a, b), the first a unused.

    Numerators and denominators of the convergents follow the recurrence X_n = b_n X_(n-1) +
    a_n X_(n-2); both are scaled by the last denominator, which keeps them in range."""
    _, value = next(terms)
    older, newer = (1.0, 0.0), (value, 1.0)
    for a, b in terms:
        top, bottom = (b * new + a * old for new, old in zip(newer, older))
        if bottom == 0.0:
            older, newer = newer, (top, bottom)
            continue
        older, newer = tuple(x / bottom for x in newer), (top / bottom, 1.0)
        if abs(newer[0] - value) <= tolerance * abs(newer[0]):
            return newer[0]
        value = newer[0]
    return value


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b), by its fraction over x, which converges fast
    below the mean; above it I_x(a, b) = 1 - I_(1-x)(b, a)."""
    if x <= 0.0 or x >= 1.0:
        return float(x >= 1.0)
    if x > (a + 1.0) / (a + b + 2.0):
        return 1.0 - betainc(b, a, 1.0 - x)

    def terms():
        yield 0.0, 1.0
        for n in count(1):
            k = n // 2
            even, odd = k * (b - k), -(a + k) * (a + b + k)
            yield (odd if n % 2 else even) * x / ((a + n - 1) * (a + n)), 1.0

    scale = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    return math.exp(scale) / (a * continued_fraction(terms()))


def gammaincc(a: float, x: float) -> float:
    """Regularised upper incomplete gamma function Q(a, x): its fraction for large x, else one minus
    the power series of the lower function."""
    if x <= 0.0:
        return 1.0
    scale = math.exp(a * math.log(x) - x - math.lgamma(a))
    if x > a + 1.0:
        return scale / continued_fraction((n * (a - n), x - a + 2 * n + 1) for n in count())
    series = accumulate((x / (a + n) for n in count(1)), lambda term, factor: term * factor, initial=1.0 / a)
    return 1.0 - scale * math.fsum(takewhile(lambda term: term > 1e-18, series))


def f_sf(f: float, d1: float, d2: float) -> float:
    """P(F > f) for an F(d1, d2) variable."""
    if f is None or d1 is None or d2 is None or d1 <= 0 or d2 <= 0 or math.isnan(f):
        return float("nan")
    if f <= 0:
        return 1.0
    if math.isinf(f):
        return 0.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def chi2_sf(x: float, dof: float) -> float:
    """P(X > x) for a chi-square variable with ``dof`` degrees of freedom."""
    if x is None or dof is None or dof <= 0 or math.isnan(x):
        return float("nan")
    return gammaincc(dof / 2.0, x / 2.0)


def _none_for_nan(v: float):
    return None if v is None or math.isnan(v) else v


@F.pandas_udf(T.DoubleType())
def f_sf_udf(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    """Column form of ``f_sf``."""
    return pd.Series([_none_for_nan(f_sf(a, b, c)) if pd.notna(a) and pd.notna(b) and pd.notna(c) else None
                      for a, b, c in zip(f, d1, d2)], dtype="float64")


@F.pandas_udf(T.DoubleType())
def chi2_sf_udf(x: pd.Series, dof: pd.Series) -> pd.Series:
    """Column form of ``chi2_sf``."""
    return pd.Series([_none_for_nan(chi2_sf(a, b)) if pd.notna(a) and pd.notna(b) else None
                      for a, b in zip(x, dof)], dtype="float64")
