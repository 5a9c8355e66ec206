"""Approximate aggregates for large inputs: sketches instead of exact state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.functions.columns import state_of

QUANTILES = (0.25, 0.5, 0.75, 0.9)


def approx_distinct_episodes(severe: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct severe episodes per state and year."""
    return severe.groupBy(state_of("CO_FIPS").alias("state_fips"), F.col("YEAR").alias("year")).agg(
        F.approx_count_distinct("EPISODE_ID", rsd).alias("episodes"))


def approx_intensity_quantiles(sample: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and 90th percentile of positive intensity per state from a
    mergeable quantile sketch; the estimates are values of the sample whose rank
    is within n / accuracy of the exact one."""
    q = F.percentile_approx("intensity", list(QUANTILES), accuracy)
    return (
        sample.groupBy(state_of("county_fips").alias("state_fips"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("state_fips", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])])
    )
