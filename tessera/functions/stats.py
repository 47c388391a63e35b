"""Quantiles of the normal and Student t distributions, computed once on the driver.

SciPy is not required: the t CDF is a finite sum, inverted by bisection.
"""

from __future__ import annotations

import math
from functools import lru_cache
from statistics import NormalDist


def normal_two_sided(confidence: float) -> float:
    """z such that P(|Z| <= z) = confidence."""
    return NormalDist().inv_cdf(1.0 - (1.0 - confidence) / 2.0)


def student_t_cdf(t: float, df: int) -> float:
    """P(T <= t).  For whole degrees of freedom the probability is a finite sum of powers
    of the cosine of the angle whose tangent is t / sqrt(df)."""
    angle = math.atan(t / math.sqrt(df))
    term = math.cos(angle) if df % 2 else 1.0
    total = term if df > 1 else 0.0
    for k in range(2 + df % 2, df - 1, 2):
        term *= math.cos(angle) ** 2 * (k - 1) / k
        total += term
    inside = math.sin(angle) * total
    if df % 2:
        inside = (angle + inside) * 2 / math.pi
    return 0.5 + inside / 2


@lru_cache(maxsize=None)
def student_t_two_sided(confidence: float, df: int) -> float:
    """t such that P(|T_df| <= t) = confidence."""
    target = 1.0 - (1.0 - confidence) / 2.0
    lo, hi = 0.0, 1.0
    while student_t_cdf(hi, df) < target:
        hi *= 2.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if student_t_cdf(mid, df) < target:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2.0


def student_t_table(confidence: float, max_df: int) -> list[float]:
    """Two-sided t quantiles for 1..max_df degrees of freedom, in that order."""
    return [student_t_two_sided(confidence, df) for df in range(1, max_df + 1)]
