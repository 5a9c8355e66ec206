"""How sure the severity fit is: Weibull fits to many resamples of the counties.

All resamples are fitted at once. Each county keeps its values and how often each resample
drew it; a pass over the counties gives the sums that every resample's next Newton step
needs. Only these sums, a few numbers per resample, reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.session import materialize

RESAMPLES = 1000
MAX_STEPS = 100
COUNTIES_PER_TASK = 400


def drawn_counties(sample: DataFrame, value: str, seed: int, resamples: int) -> DataFrame:
    """One row per county: logs of its values, and the resamples that drew it with how often.

    Every resample draws as many counties as there are, with replacement. A draw depends
    on the seed and its own number only."""
    counties = sample.groupBy("county_fips").agg(F.sort_array(F.collect_list(F.log(value))).alias("logs"))
    # At most one row per five-digit county key, so one task can number them.
    numbered = materialize(counties.withColumn("place", F.row_number().over(Window.orderBy("county_fips")) - 1))
    n = numbered.count()
    draws = sample.sparkSession.range(resamples * n).select(
        F.floor(F.col("id") / max(n, 1)).cast("int").alias("draw"),
        F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(max(n, 1))).alias("place"))
    times = (draws.groupBy("place", "draw").count().groupBy("place")
             .agg(F.collect_list("draw").alias("draws"), F.collect_list(F.col("count").cast("double")).alias("times")))
    drawn = numbered.join(times, "place").select("logs", "draws", "times")
    return materialize(drawn.coalesce(n // COUNTIES_PER_TASK + 1))


def _summed(drawn: DataFrame, resamples: int, columns: int, add) -> np.ndarray:
    """Sum ``add(logs, draws)``, an array (columns, draws), over all counties for every resample."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((columns, resamples))
        for pdf in batches:
            for logs, draws, times in zip(pdf["logs"], pdf["draws"], pdf["times"]):
                total[:, draws] += add(np.asarray(logs)[:, None], draws) * times
        yield pd.DataFrame({"draw": np.arange(resamples), **{f"s{i}": row for i, row in enumerate(total)}})

    names = [f"s{i}" for i in range(columns)]
    rows = (drawn.mapInPandas(partial, "draw int, " + ", ".join(f"{c} double" for c in names))
            .groupBy("draw").agg(*[F.sum(c).alias(c) for c in names]).toPandas().sort_values("draw"))
    return rows[names].to_numpy().T if len(rows) else np.zeros((columns, resamples))


def resampled_fits(sample: DataFrame, value: str = "intensity", seed: int = 36, resamples: int = RESAMPLES) -> np.ndarray:
    """Shape, scale and expected severity of each resample, as columns of an array.

    Resamples with fewer than two distinct values can't be fitted and are left out."""
    drawn = drawn_counties(sample, value, seed, resamples)
    n, total = _summed(drawn, resamples, 2, lambda logs, _: np.stack([np.full(logs.shape[1], len(logs)), logs.sum(0)]))
    mean = total / np.maximum(n, 1)
    spread, = _summed(drawn, resamples, 1, lambda logs, draws: ((logs - mean[draws]) ** 2).sum(0)[None])
    spread = np.sqrt(spread / np.maximum(n, 1))
    fit = (n > 1) & (spread > 1e-12 * np.maximum(1, np.abs(mean)))
    # Powers are taken of x / exp(mean), whose logs are near 0.
    k = np.where(fit, math.pi / (math.sqrt(6) * np.where(fit, spread, 1)), 1.0)
    low, high = np.zeros(resamples), np.full(resamples, np.inf)

    def powers(logs, draws):
        centred = logs - mean[draws]
        p = np.exp(k[draws] * centred)
        return np.stack([p.sum(0), (p * centred).sum(0), (p * centred ** 2).sum(0)])

    for _ in range(MAX_STEPS if fit.any() else 0):
        a, b, c = _summed(drawn, resamples, 3, powers)
        a = np.where(fit, a, 1.0)
        error = b / a - 1 / k
        high, low = np.where(error > 0, np.minimum(high, k), high), np.where(error > 0, low, np.maximum(low, k))
        step = k - error / (c / a - (b / a) ** 2 + 1 / k ** 2)
        step = np.where((step >= low) & (step <= high), step, np.where(np.isfinite(high), (low + high) / 2, 2 * k))
        settled = np.abs(step - k)[fit] <= 1e-10 * k[fit]
        if settled.all():
            break
        k = np.where(fit, step, k)
    else:
        if fit.any():
            raise ValueError(f"a resampled Weibull fit did not settle in {MAX_STEPS} steps")
    if not fit.any():
        return np.zeros((3, 0))
    shape = k[fit]
    scale = np.exp(mean[fit]) * (a[fit] / n[fit]) ** (1 / shape)
    return np.stack([shape, scale, scale * np.array([math.gamma(1 + 1 / s) for s in shape])])


def severity_interval(sample: DataFrame, fitted: DataFrame, value: str = "intensity", seed: int = 36,
                      resamples: int = RESAMPLES) -> DataFrame:
    """95% bootstrap intervals of the fitted shape, scale and expected severity.

    ``fitted`` is the fit to the whole sample. Limits are rounded to 9 decimals, so that the
    order of summation doesn't show."""
    fits, estimate = resampled_fits(sample, value, seed, resamples), fitted.first()
    rows = []
    for name, values in zip(("shape", "scale", "expected_severity"), fits):
        lower, upper = (round(float(v), 9) for v in np.percentile(values, [2.5, 97.5])) if len(values) else (None, None)
        rows.append((name, estimate[name], lower, upper, len(values)))
    return sample.sparkSession.createDataFrame(
        rows, "parameter string, estimate double, lower double, upper double, resamples long")
