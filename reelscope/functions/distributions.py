"""Tail probabilities for the few test statistics a job reports.

Statistics are aggregated in Spark; only their handful of moments reach the
driver, where these scalar helpers turn them into p-values.  They use the
regularised incomplete beta function.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b), from the mathematics library that Spark runs with."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    return float(SparkSession.active()._jvm.org.apache.commons.math3.special.Beta.regularizedBeta(float(x), float(a), float(b)))


def t_two_sided_p(t: float, dof: float) -> float | None:
    """Two-sided p-value of Student's t with ``dof`` degrees of freedom."""
    if t is None or dof is None or dof <= 0 or math.isnan(t):
        return None
    if math.isinf(t):
        return 0.0
    return betainc(dof / 2.0, 0.5, dof / (dof + t * t))


def correlation_p(r: float | None, n: int, dof: int | None = None) -> float | None:
    """Two-sided p-value of a correlation, with ``n - 2`` degrees by default.

    Two observations give p = 1, as they always lie on a line.
    """
    if r is None or n is None or n < 2:
        return None
    dof = n - 2 if dof is None else dof
    if dof <= 0:
        return 1.0
    if abs(r) >= 1.0:
        return 0.0
    return betainc(dof / 2.0, 0.5, 1.0 - r * r)


def f_upper_p(f: float | None, dof_num: float, dof_den: float) -> float | None:
    """Upper-tail probability of the F distribution."""
    if f is None or dof_den <= 0 or math.isnan(f):
        return None
    if f <= 0:
        return 1.0
    if math.isinf(f):
        return 0.0
    return betainc(dof_den / 2.0, dof_num / 2.0, dof_den / (dof_den + dof_num * f))


def t_quantile(q: float, dof: float) -> float | None:
    """The t value whose lower-tail probability is ``q`` (0.5 < q < 1)."""
    if dof is None or dof <= 0:
        return None
    target = 2.0 * (1.0 - q)
    lo, hi = 0.0, 1.0
    while t_two_sided_p(hi, dof) > target:
        hi *= 2.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if t_two_sided_p(mid, dof) > target:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2.0


def skew_test_z(skew: float, n: int) -> float:
    """D'Agostino's normalised skewness statistic (needs n >= 8)."""
    y = skew * math.sqrt(((n + 1) * (n + 3)) / (6.0 * (n - 2)))
    beta2 = (3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3)
             / ((n - 2.0) * (n + 5) * (n + 7) * (n + 9)))
    w2 = -1.0 + math.sqrt(2 * (beta2 - 1))
    delta = 1.0 / math.sqrt(0.5 * math.log(w2))
    alpha = math.sqrt(2.0 / (w2 - 1))
    y = 1.0 if y == 0 else y
    return delta * math.log(y / alpha + math.sqrt((y / alpha) ** 2 + 1))


def kurtosis_test_z(kurtosis: float, n: int) -> float | None:
    """Anscombe and Glynn's normalised kurtosis statistic (plain kurtosis)."""
    mean = 3.0 * (n - 1) / (n + 1)
    var = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    x = (kurtosis - mean) / math.sqrt(var)
    root_beta1 = (6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
                  * math.sqrt((6.0 * (n + 3) * (n + 5)) / (n * (n - 2) * (n - 3))))
    a = 6.0 + 8.0 / root_beta1 * (2.0 / root_beta1 + math.sqrt(1 + 4.0 / root_beta1 ** 2))
    term1 = 1 - 2 / (9.0 * a)
    denom = 1 + x * math.sqrt(2 / (a - 4.0))
    if denom == 0:
        return None
    term2 = math.copysign(((1 - 2.0 / a) / abs(denom)) ** (1 / 3.0), denom)
    return (term1 - term2) / math.sqrt(2 / (9.0 * a))


def omnibus(skew: float, kurtosis: float, n: int) -> float | None:
    """D'Agostino and Pearson's K² normality statistic (n >= 8)."""
    if n < 8 or skew is None or kurtosis is None:
        return None
    zk = kurtosis_test_z(kurtosis, n)
    if zk is None:
        return None
    return skew_test_z(skew, n) ** 2 + zk ** 2
