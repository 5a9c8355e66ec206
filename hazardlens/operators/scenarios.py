"""Compound-Poisson loss scenarios per county and their summary.

Each county gets ``trials`` scenario years. In a year the number of severe
episodes N is Poisson with the county's rate, and the loss is the sum of N
Weibull severities (0 when N is 0).

Randomness is counter-based: every uniform is a SplitMix64 hash of (county key,
trial, draw), where the county key is Spark's ``xxhash64`` of (seed, county). The
same seed therefore gives the same rows under any partitioning and after any task
retry. Draw 0 picks N by inverting the Poisson distribution function (built in
log space, so large rates do not underflow); draws 1..N give Weibull severities
by inversion.

The counties' rate table is small; it is hash-partitioned by county and each
task expands its counties' trials with NumPy. ``annual_loss`` runs the same
kernel and summarises each county inside the task, so the 10,000 trials per
county are never shuffled.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_TRIALS = 10_000
DEFAULT_SEED = 36
# Scenario rows aimed at per task.
ROWS_PER_PARTITION = 2_000_000
# Severities drawn at a time, so that a county with a high rate needs no more memory.
DRAWS_PER_BLOCK = 2_000_000

# SplitMix64 increment and multipliers (Steele, Lea and Flood, 2014).
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MUL1 = np.uint64(0xBF58476D1CE4E5B9)
_MUL2 = np.uint64(0x94D049BB133111EB)

SCENARIO_SCHEMA = "county_fips string, trial int, n_events long, loss double"
SUMMARY_SCHEMA = ("county_fips string, expected_annual_loss double, var_95 double, var_99 double, "
                  "std_dev double")


def _mix(z: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        z = z + _GAMMA
        z = (z ^ (z >> np.uint64(30))) * _MUL1
        z = (z ^ (z >> np.uint64(27))) * _MUL2
    return z ^ (z >> np.uint64(31))


def _unit(z: np.ndarray) -> np.ndarray:
    """Uniform in (0, 1) from the top 53 bits."""
    return ((z >> np.uint64(11)).astype(np.float64) + 0.5) / float(2 ** 53)


def poisson_cdf(rate: float) -> np.ndarray:
    """P(N <= n) for n = 0..nmax, far enough into the tail that the remaining mass
    is below double precision."""
    nmax = int(math.ceil(rate + 12 * math.sqrt(rate) + 20))
    n = np.arange(nmax + 1, dtype=np.float64)
    log_fact = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, nmax + 1, dtype=np.float64)))])
    return np.cumsum(np.exp(-rate + n * math.log(rate) - log_fact))


def simulate_county(key: int, rate: float, shape: float, scale: float, trials: int):
    """(n_events, loss) arrays of one county's scenario years."""
    trial = np.arange(trials, dtype=np.uint64)
    with np.errstate(over="ignore"):
        base = _mix(np.uint64(key & 0xFFFFFFFFFFFFFFFF) ^ (trial * _MUL1))
    if not rate or rate <= 0 or not math.isfinite(rate):
        return np.zeros(trials, dtype=np.int64), np.zeros(trials)
    n = np.searchsorted(poisson_cdf(rate), _unit(_mix(base)), side="left").astype(np.int64)
    total = int(n.sum())
    loss = np.zeros(trials)
    ends = np.cumsum(n)
    for low in range(0, total, DRAWS_PER_BLOCK):
        at = np.arange(low, min(low + DRAWS_PER_BLOCK, total))
        owner = np.searchsorted(ends, at, side="right")
        draw = (at - (ends[owner] - n[owner]) + 1).astype(np.uint64)
        with np.errstate(over="ignore"):
            u = _unit(_mix(base[owner] + draw * _GAMMA))
        sev = scale * np.power(-np.log(u), 1.0 / shape)
        loss += np.bincount(owner, weights=sev, minlength=trials)
    return n, loss


def _keyed_rates(rates: DataFrame, key: str, rate: str, seed: int, trials: int) -> DataFrame:
    spark = rates.sparkSession
    counties = rates.select(F.col(key).alias("county_fips"), F.col(rate).cast("double").alias("rate"),
                            F.xxhash64(F.lit(seed), F.col(key)).alias("key"))
    n = counties.count()
    parts = max(spark.sparkContext.defaultParallelism, min(20_000, math.ceil(n * trials / ROWS_PER_PARTITION)))
    return counties.repartition(parts, "county_fips")


def loss_scenarios(rates: DataFrame, shape: float | None, scale: float | None, trials: int = DEFAULT_TRIALS,
                   seed: int = DEFAULT_SEED, key: str = "county_fips", rate: str = "lambda_hat") -> DataFrame:
    """One row per county and trial: county_fips, trial, n_events, loss.

    Without a severity fit (``shape`` is null) years have the same events and a null loss."""
    def expand(batches):
        for pdf in batches:
            for county, r, k in zip(pdf["county_fips"], pdf["rate"], pdf["key"]):
                n, loss = simulate_county(int(k), float(r), shape or 1.0, scale or 1.0, trials)
                yield pd.DataFrame({"county_fips": county, "trial": np.arange(trials, dtype=np.int32),
                                    "n_events": n, "loss": loss if shape else None})

    return _keyed_rates(rates, key, rate, seed, trials).mapInPandas(expand, SCENARIO_SCHEMA)


def summarize_losses(loss: np.ndarray) -> tuple[float, float, float, float]:
    """Mean, 95th and 99th percentile (linear interpolation at p*(n-1)) and
    population standard deviation."""
    p95, p99 = np.percentile(loss, [95, 99])
    return float(loss.mean()), float(p95), float(p99), float(loss.std())


def annual_loss(rates: DataFrame, shape: float | None, scale: float | None, trials: int = DEFAULT_TRIALS,
                seed: int = DEFAULT_SEED, key: str = "county_fips", rate: str = "lambda_hat") -> DataFrame:
    """Per county: the summary of exactly the scenarios ``loss_scenarios`` draws,
    computed inside the task that draws them. Without a severity fit all losses are null."""
    if shape is None:
        unknown = [F.lit(None).cast("double").alias(c) for c in ("expected_annual_loss", "var_95", "var_99", "std_dev")]
        return rates.select(F.col(key).alias("county_fips"), *unknown)

    def summarize(batches):
        for pdf in batches:
            rows = []
            for county, r, k in zip(pdf["county_fips"], pdf["rate"], pdf["key"]):
                _, loss = simulate_county(int(k), float(r), shape, scale, trials)
                rows.append((county, *summarize_losses(loss)))
            yield pd.DataFrame(rows, columns=["county_fips", "expected_annual_loss", "var_95", "var_99",
                                              "std_dev"])

    return _keyed_rates(rates, key, rate, seed, trials).mapInPandas(summarize, SUMMARY_SCHEMA)


def loss_backtest(intensity: DataFrame, annual: DataFrame) -> DataFrame:
    """Per county: observed yearly intensity beside the simulated loss, and the years in
    which it exceeded the simulated 95th and 99th percentile."""
    observed = intensity.where(F.col("intensity").isNotNull()).select("county_fips", "intensity")
    return observed.join(annual, "county_fips").groupBy("county_fips").agg(
        F.count(F.lit(1)).alias("years"),
        F.avg("intensity").alias("observed_mean_loss"),
        F.first("expected_annual_loss").alias("expected_annual_loss"),
        F.count_if(F.col("intensity") > F.col("var_95")).alias("years_above_var_95"),
        F.count_if(F.col("intensity") > F.col("var_99")).alias("years_above_var_99"),
    )


def annual_loss_summary(scenarios: DataFrame) -> DataFrame:
    """Spark-side summary of a stored scenario table: mean loss, 95th and 99th
    percentiles (linear interpolation) and population standard deviation per
    county. ``var_95`` is value at risk, not a variance."""
    pct = F.percentile(F.col("loss"), F.array(F.lit(0.95), F.lit(0.99)))
    return scenarios.groupBy("county_fips").agg(
        F.avg("loss").alias("expected_annual_loss"),
        pct.alias("_p"),
        F.stddev_pop("loss").alias("std_dev"),
    ).select("county_fips", "expected_annual_loss", F.col("_p")[0].alias("var_95"),
             F.col("_p")[1].alias("var_99"), "std_dev")
