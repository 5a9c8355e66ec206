"""Steady rates for small counties: each is drawn towards the distribution that all share.

Episodes are Poisson with mean rate * exposure, and the rates follow one gamma distribution with
shape a and mean m. With the rates integrated out, the log-likelihood of (ln a, ln m) is climbed
by Newton steps; each step is one aggregate over the counties.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PER_PEOPLE = 100_000
#: Arguments are raised by so many steps before the asymptotic series are used.
LIFT = 8


def _log_gamma_steps(x: Column) -> tuple[Column, Column, Column]:
    """Logarithm of the gamma function at x > 0 and its first two derivatives."""
    y = x + LIFT
    steps = [x + k for k in range(LIFT)]
    s = 1 / (y * y)
    value = ((y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi)
             + (1 / 12 - s * (1 / 360 - s * (1 / 1260 - s / 1680))) / y)
    first = F.log(y) - 1 / (2 * y) - s * (1 / 12 - s * (1 / 120 - s * (1 / 252 - s / 240)))
    second = 1 / y + s / 2 + s / y * (1 / 6 - s * (1 / 30 - s * (1 / 42 - s / 30)))
    for step in steps:
        value, first, second = value - F.log(step), first - 1 / step, second + 1 / (step * step)
    return value, first, second


def fit_common_rates(counties: DataFrame, tol: float = 1e-9, max_iter: int = 200) -> tuple[float, float] | None:
    """Shape and mean of the gamma distribution behind the rates of ``counties`` (episodes, exposure).

    None if no finite, positive pair is best: without episodes, or when the counts spread no
    more than Poisson counts of one rate do.
    """
    rows = counties.select(F.col("episodes").cast("double").alias("e"), F.col("exposure").alias("t")).coalesce(8).cache()
    try:
        total = rows.agg(F.sum("e").alias("e"), F.sum("t").alias("t")).first()
        if not total["e"]:
            return None
        mean = total["e"] / total["t"]
        spread = rows.agg(F.sum((F.col("e") - mean * F.col("t")) ** 2 - F.col("e")).alias("over"),
                          F.sum((mean * F.col("t")) ** 2).alias("square")).first()
        if spread["over"] <= 0:
            return None
        u, v, best, step = math.log(spread["square"] / spread["over"]), math.log(mean), -math.inf, (0.0, 0.0)
        for _ in range(max_iter):
            at = _likelihood(rows, math.exp(u), math.exp(v))
            if at["value"] < best - 1e-9 * abs(best):
                step = (step[0] / 2, step[1] / 2)
                u, v = u - step[0], v - step[1]
                continue
            best = at["value"]
            step = _newton_step(math.exp(u), math.exp(v), at)
            if max(map(abs, step)) < tol:
                return math.exp(u), math.exp(v)
            u, v = u + step[0], v + step[1]
            if u > 25:  # the likelihood still rises where the gamma distribution is one point
                return None
        raise ValueError(f"the common distribution of rates did not settle in {max_iter} steps")
    finally:
        rows.unpersist()


def _likelihood(rows: DataFrame, a: float, m: float):
    """Log-likelihood at (a, m), without terms free of both, and its derivatives."""
    e, t, shape = F.col("e"), F.col("t"), F.lit(a)
    both, d = shape + e, shape + m * t
    high, low = _log_gamma_steps(both), _log_gamma_steps(shape)
    return rows.agg(
        F.sum(high[0] - low[0] + a * F.log(a / d) + e * F.log(m * t / d)).alias("value"),
        F.sum(high[1] - low[1] + F.log(a / d) + 1 - both / d).alias("a"),
        F.sum(e / m - t * both / d).alias("m"),
        F.sum(high[2] - low[2] + 1 / a - 2 / d + both / (d * d)).alias("aa"),
        F.sum(t * (e - m * t) / (d * d)).alias("am"),
        F.sum(t * t * both / (d * d) - e / (m * m)).alias("mm")).first()


def _newton_step(a: float, m: float, at) -> tuple[float, float]:
    """Step in (ln a, ln m), at most 2 long; uphill where the surface isn't a hilltop."""
    gu, gv = a * at["a"], m * at["m"]
    uu, uv, vv = a * a * at["aa"] + gu, a * m * at["am"], m * m * at["mm"] + gv
    det = uu * vv - uv * uv
    if uu < 0 < det:
        step = ((uv * gv - vv * gu) / det, (uv * gu - uu * gv) / det)
    else:
        step = (gu / (abs(uu) + abs(gu)), gv / (abs(vv) + abs(gv) + 1e-300))
    size = max(1.0, math.hypot(*step) / 2)
    return step[0] / size, step[1] / size


def smoothed_rates(census: DataFrame, freq: DataFrame) -> DataFrame:
    """Severe episodes a year per 100,000 people, as counted and smoothed, for each census county with people."""
    years = freq.agg(F.max("years_observed")).first()[0] or 0
    counties = (census.where("POPUNI > 0").join(freq.select("county_fips", "total_events"), "county_fips", "left")
                .select("county_fips", F.col("POPUNI").alias("population"),
                        F.coalesce("total_events", F.lit(0)).cast("long").alias("episodes"),
                        (F.col("POPUNI") / PER_PEOPLE * years).alias("exposure")))
    fit = fit_common_rates(counties)
    if fit:
        a, m = fit
        smooth = (a + F.col("episodes")) / (a / m + F.col("exposure"))
    else:
        total = counties.agg(F.sum("episodes"), F.sum("exposure")).first()
        smooth = F.lit(total[0] / total[1] if total[1] else None).cast("double")
    return counties.select("county_fips", "population", "episodes",
                           F.try_divide("episodes", "exposure").alias("raw_rate"), smooth.alias("smoothed_rate"))
