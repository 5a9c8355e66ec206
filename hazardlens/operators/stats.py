"""Distribution fits and tests whose passes over the data run on executors.

Only a handful of scalars per pass reach the driver: sums for each Newton step of
the Weibull fit, and three numbers for the exact Kolmogorov-Smirnov p-value.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from hazardlens.operators.ranking import value_counts_below


# ---------------------------------------------------------------- Weibull fit

def fit_weibull(sample: DataFrame, value: str = "intensity", tol: float = 1e-12,
                max_iter: int = 100) -> DataFrame:
    """Maximum-likelihood two-parameter Weibull fit (location 0) to all rows of
    ``value``, which must be positive.

    The shape k solves sum(x^k ln x)/sum(x^k) - 1/k - mean(ln x) = 0; the left side
    rises with k, so a safeguarded Newton iteration converges from the
    moment-based start. Each step is one aggregate over the sample; powers are
    taken of x / max(x) so they cannot overflow. The scale is
    (mean of x^k)^(1/k); expected_severity = scale * Gamma(1 + 1/shape).
    Returns one row: shape, scale, expected_severity, n.
    """
    spark = sample.sparkSession
    logs = sample.select(F.log(F.col(value)).alias("l")).where(F.col("l").isNotNull()).cache()
    try:
        base = logs.agg(F.count(F.lit(1)).alias("n"), F.avg("l").alias("m"),
                        F.stddev_pop("l").alias("s"), F.max("l").alias("mx")).first()
        n = int(base["n"])
        if n == 0:
            return _weibull_row(spark, None, None, 0)
        mean_log, sd_log, max_log = base["m"], base["s"], base["mx"]
        if n < 2 or not sd_log:
            return _weibull_row(spark, None, None, n)
        k = math.pi / (math.sqrt(6.0) * sd_log)
        lo, hi = 0.0, math.inf
        for _ in range(max_iter):
            w = F.exp(F.lit(k) * (F.col("l") - F.lit(max_log)))
            r = logs.agg(F.sum(w).alias("a"), F.sum(w * F.col("l")).alias("b"),
                         F.sum(w * F.col("l") * F.col("l")).alias("c")).first()
            a, b, c = r["a"], r["b"], r["c"]
            g = b / a - 1.0 / k - mean_log
            dg = (c / a - (b / a) ** 2) + 1.0 / (k * k)
            if g > 0:
                hi = min(hi, k)
            else:
                lo = max(lo, k)
            step = k - g / dg
            if not (lo < step < hi) or not math.isfinite(step):
                step = (lo + hi) / 2 if math.isfinite(hi) else 2 * k
            if abs(step - k) <= tol * k:
                k = step
                break
            k = step
        else:
            raise ValueError(f"the Weibull fit did not settle in {max_iter} steps")
        w = F.exp(F.lit(k) * (F.col("l") - F.lit(max_log)))
        mean_pow = logs.agg(F.avg(w)).first()[0]
        scale = math.exp(max_log) * mean_pow ** (1.0 / k)
        return _weibull_row(spark, k, scale, n)
    finally:
        logs.unpersist()


def _weibull_row(spark: SparkSession, shape, scale, n) -> DataFrame:
    expected = scale * math.gamma(1.0 + 1.0 / shape) if shape else None
    return spark.createDataFrame(
        [(shape, scale, expected, n)],
        "shape double, scale double, expected_severity double, n long")


# ------------------------------------------------------------------ chi-square

def chi_square_tail(x: float, degrees: int) -> float:
    """Chance that a chi-square variable reaches ``x``. All terms of the sum are positive,
    so small values keep their precision."""
    half = x / 2
    a = 0.5 if degrees % 2 else 0.0
    term, total = half ** a / math.gamma(a + 1), 0.0
    while a < degrees / 2:
        total += term
        a += 1
        term *= half / a
    tail = math.erfc(math.sqrt(half)) if degrees % 2 else 0.0
    return min(1.0, tail + (math.exp(math.log(total) - half) if total else 0.0))


@F.pandas_udf(DoubleType())
def chi_square_p_value(x: pd.Series, degrees: pd.Series) -> pd.Series:
    return pd.Series([chi_square_tail(v, int(k)) if k >= 1 and v == v else None for v, k in zip(x, degrees)],
                     dtype="float64")


# ---------------------------------------------------------- Kolmogorov-Smirnov

def ks_statistic(a: DataFrame, b: DataFrame, value: str) -> tuple[int, int, float | None]:
    """Sizes of the two samples and, if neither is empty, the greatest absolute difference between their
    empirical distribution functions, from range-bucketed running counts."""
    tagged = (a.select(F.col(value).alias("v"), F.lit(1).alias("wa"), F.lit(0).alias("wb"))
              .unionByName(b.select(F.col(value).alias("v"), F.lit(0).alias("wa"), F.lit(1).alias("wb"))))
    cdf = value_counts_below(tagged, "v", weights=["wa", "wb"])
    fa = F.try_divide(F.col("below_wa") + F.col("n_wa"), F.col("total_wa"))  # null for an empty sample
    fb = F.try_divide(F.col("below_wb") + F.col("n_wb"), F.col("total_wb"))
    row = cdf.agg(F.max(F.abs(fa - fb)), F.first("total_wa"), F.first("total_wb")).first()
    if row[1] is None:
        return 0, 0, None
    return int(row[1]), int(row[2]), row[0]


def ks_exact_pvalue(m: int, n: int, d: float) -> float:
    """Two-sided exact P(D >= d) for sample sizes m and n, as if there were no ties.

    Counts the share of monotone lattice paths from (0, 0) to (m, n) that leave
    the band |i/m - j/n| < d, as a probability walk over anti-diagonals.
    """
    if m == 0 or n == 0 or d is None:
        return None
    if d <= 0:
        return 1.0
    g = math.gcd(m, n)
    lcm = m // g * n
    h = round(d * lcm)
    step_i, step_j = lcm // m, lcm // n
    if m == n:  # reflected paths give a short alternating sum
        whole = 2 * math.lgamma(n + 1)
        total = sum((-1) ** (k // h - 1) * math.exp(whole - math.lgamma(n - k + 1) - math.lgamma(n + k + 1))
                    for k in range(h, n + 1, h))
        return float(min(1.0, max(0.0, 2 * total)))
    prev = np.zeros(m + 1)
    prev[0] = 1.0
    i_all = np.arange(m + 1)
    for s in range(1, m + n + 1):
        i = i_all[max(0, s - n):min(m, s) + 1]
        j = s - i
        cur = np.zeros(m + 1)
        remaining = m + n - s + 1
        from_left = np.where(i >= 1, prev[np.maximum(i - 1, 0)] * (m - i + 1) / remaining, 0.0)
        from_below = np.where(j >= 1, prev[i] * (n - j + 1) / remaining, 0.0)
        # prev[i] at j-1 was stored at index i on the previous diagonal.
        inside = np.abs(i * step_i - j * step_j) < h
        cur[i] = np.where(inside, from_left + from_below, 0.0)
        prev = cur
    return float(min(1.0, max(0.0, 1.0 - prev[m])))


def ks_two_sample(a: DataFrame, b: DataFrame, value: str) -> DataFrame:
    """One row: n_a, n_b, the KS statistic and its exact two-sided p-value."""
    n_a, n_b, d = ks_statistic(a, b, value)
    p = ks_exact_pvalue(n_a, n_b, d)
    return a.sparkSession.createDataFrame(
        [(n_a, n_b, d, p)], "n_a long, n_b long, statistic double, p_value double")
