"""Yearly losses that are exceeded once in so many years, from the exact distribution.

A state's yearly loss is a Poisson number of Weibull severities. On a grid of losses, the
Fourier transform of the yearly loss is exp(rate * (transform of one severity - 1)), so the whole
distribution takes one transform there and back. States share the severity and differ in rate.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.functions.columns import state_of

RETURN_YEARS = (50, 100, 250)
GRID = 1 << 18
#: A loss must be this many grid steps high; else the grid is made finer.
STEPS = 2000
LOSSES = "state_fips string, return_years int, loss double"


def _exceedance(rate: float, shape: float, scale: float, top: float) -> np.ndarray:
    """Chance that the yearly loss exceeds i * top / GRID, for i from 0 on.

    Severities go to the nearest grid point. The grid's upper half keeps sums that run past
    ``top`` from coming back as small losses.
    """
    edges = (np.arange(GRID + 1) - 0.5).clip(0) * (top / GRID)
    survival = np.exp(-(edges / scale) ** shape)
    severity = np.zeros(2 * GRID)
    severity[:GRID] = survival[:-1] - survival[1:]
    severity[GRID] = survival[-1]
    yearly = np.fft.irfft(np.exp(rate * (np.fft.rfft(severity) - 1)), 2 * GRID)
    return 1 - np.cumsum(yearly[:GRID])


def return_losses(rate: float, shape: float, scale: float, years=RETURN_YEARS) -> list[float]:
    """Smallest loss that is exceeded with a chance of at most 1 / years, for each of ``years``."""
    losses = []
    for period in years:
        if not rate or -math.expm1(-rate) <= 1 / period:
            losses.append(0.0)
            continue
        # High enough that hardly any year holds a single severity above it, or that many usual ones.
        top = scale * math.log(1e6 * period * max(rate, 1)) ** (1 / shape) + 2 * rate * scale * math.gamma(1 + 1 / shape)
        while True:
            at = int(np.argmax(_exceedance(rate, shape, scale, top) <= 1 / period))
            if at >= STEPS:
                break
            # Higher severities are lumped at the top, where they still exceed the loss in question.
            top = max(at + 1, 2) * top / GRID * 16
        losses.append(at * top / GRID)
    return losses


def state_return_periods(freq: DataFrame, shape: float | None, scale: float | None) -> DataFrame:
    """Loss per state and return period, and for the nation with a null state.

    Without a severity fit losses are null.
    """
    rates = (freq.withColumn("state_fips", state_of("county_fips")).rollup("state_fips")
             .agg(F.sum("lambda_hat").alias("rate"), F.grouping("state_fips").alias("nation"))
             .where("nation = 1 OR state_fips IS NOT NULL").where("rate IS NOT NULL"))

    def losses(batches):
        for rows in batches:
            for state, rate in zip(rows["state_fips"], rows["rate"]):
                found = return_losses(rate, shape, scale) if shape else [None] * len(RETURN_YEARS)
                yield pd.DataFrame({"state_fips": state, "return_years": RETURN_YEARS, "loss": found})

    return rates.select("state_fips", "rate").repartition("state_fips").mapInPandas(losses, LOSSES)
